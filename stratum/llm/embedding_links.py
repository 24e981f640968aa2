"""Near-duplicate embeddings through a pivot-permutation index.

Some vectors of the table serve as pivots. Every vector is described by the pivots nearest
to it, and stands in the inverted list of each. Similar vectors see the same pivots near by,
so only vectors that share several of their pivots are compared, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.links import compare_groups, none_shared_before, summarise
from stratum.session import read_table

#: Nearest pivots that describe a vector, and how many of these similar vectors share.
NEAREST, SHARED = 8, 3
#: Vectors to choose pivots from: twice the square root of their number, within these bounds.
PIVOTS = (128, 16_384)
#: No two pivots have a cosine of this or more. Otherwise a large group of similar vectors would
#: hold many pivots, and which of them are nearest to a member would be down to noise.
APART = 0.8
#: Vectors of one list that a task compares with as many others.
BLOCK = 1024


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.array(vectors.to_pylist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def thinned(rows: np.ndarray) -> np.ndarray:
    """The rows, in their order, without those too similar to one that stays."""
    kept = rows[:0]
    for start in range(0, len(rows), BLOCK):
        part = rows[start : start + BLOCK]
        part = part[(part @ kept.T < APART).all(axis=1)]
        close, own = part @ part.T >= APART, []
        for i in range(len(part)):
            if not close[i, own].any():
                own.append(i)
        kept = np.concatenate([kept, part[own]])
    return kept


def usable(vector: str) -> F.Column:
    """Whether a vector has a direction: components, all finite, and not all zero."""
    finite = F.forall(vector, lambda v: F.coalesce((v == v) & (F.abs(v) < float("inf")), F.lit(False)) & ~F.isnan(v))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest_pivots(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """``vectors`` with column ``near``, the numbers of their nearest pivots. Vectors of a length
    without pivots share the one number that stands for their length. Pivots are numbered
    through all lengths, so vectors of different lengths share no number."""
    starts = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist()))

    @F.arrow_udf("array<long>")
    def near(embedding: pa.Array) -> pa.Array:
        lengths = embedding.value_lengths().to_numpy(zero_copy_only=False)
        out: list = [[-int(n)] * (n not in pivots) for n in lengths]
        for n in set(lengths.tolist()) & pivots.keys():
            at = np.flatnonzero(lengths == n)
            similar = unit_rows(embedding.take(pa.array(at))) @ pivots[n].T
            k = min(NEAREST, similar.shape[1])
            for i, own in zip(at, np.argpartition(-similar, k - 1, axis=1)[:, :k], strict=True):
                out[i] = (own + starts[n]).tolist()
        return pa.array(out, pa.list_(pa.int64()))

    return vectors.withColumn("near", near("embedding"))


def link_embeddings(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """For every row: ``vec_id``, ``n_links`` (other rows with a cosine of ``threshold`` or more),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that is its own).

    Equal vectors count as one with copies, and are compared once. Vectors that are null, empty,
    zero or not finite throughout link with nothing; so do rows without an id, and vectors of
    different lengths. Other columns are not read.
    """
    vectors = vectors.select("vec_id", "embedding")
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
    classes = good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    count = min(max(PIVOTS[0], math.ceil(2 * math.sqrt(good.count()))), PIVOTS[1])
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(count).select("embedding").toArrow()["embedding"]
    by_length: dict[int, list] = {}
    for row in sample.to_pylist():
        by_length.setdefault(len(row), []).append(row)
    pivots = {n: thinned(unit_rows(pa.array(rows))) for n, rows in by_length.items()}
    pivots = {n: rows for n, rows in pivots.items() if len(rows) > 2 * NEAREST}

    def compare(left: pa.Table, right: pa.Table, group: int) -> np.ndarray:
        near = [side["near"].to_pylist() for side in (left, right)]
        first = none_shared_before(*near, group)
        if group >= 0:
            marks = [np.zeros((len(side), count), np.float32) for side in near]
            for mark, side in zip(marks, near, strict=True):
                np.put_along_axis(mark, np.array(side), 1, axis=1)
            first &= marks[0] @ marks[1].T >= SHARED
        x, y = unit_rows(left["embedding"]), unit_rows(right["embedding"])
        i, j = np.nonzero(first)
        linked = np.zeros(first.shape, bool)
        for part in range(0, len(i), 1 << 16):
            a, b = i[part : part + (1 << 16)], j[part : part + (1 << 16)]
            linked[a, b] = np.einsum("ij,ij->i", x[a], y[b]) >= threshold
        return linked

    items = nearest_pivots(classes, pivots)
    members = items.select(F.explode("near").alias("group"), "id", "copies")
    found = compare_groups(members, items.drop("copies"), compare, BLOCK)
    linked = summarise(classes, found, "embedding-links").select("embedding", "n_links", "component")
    joined = vectors.join(linked.withColumnRenamed("embedding", "same"), (F.col("embedding") == F.col("same")) & F.col("vec_id").isNotNull(), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component.eqNullSafe(F.col("vec_id"))).alias("kept"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_embeddings(read_table(spark, sf_dir, "embeddings"))
