"""Links between similar rows: comparing groups in blocks, and following links.

An index puts rows into groups, such that similar rows share a group. A group can hold a
large part of all rows, so it is never compared as a whole: its rows are dealt into blocks,
and each task compares two blocks. A task returns no pairs. It returns, for each row with
links, how many there are and the smallest id that these links lead to, which is enough to
count links and to find out which rows are connected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.stages import written

FOUND = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def none_shared_before(left: list[list[int]], right: list[list[int]], group: int) -> np.ndarray:
    """For each pair of rows, whether they share no group below ``group``.

    Two rows can meet in several groups; only the first of these counts their link.
    """
    below = [[[g for g in groups if g < group] for groups in side] for side in (left, right)]
    known = sorted({g for g in sum(below[0], [])} & {g for g in sum(below[1], [])})
    if not known:
        return np.ones((len(left), len(right)), bool)
    marks = [np.zeros((len(side), len(known)), np.float32) for side in below]
    at = {g: i for i, g in enumerate(known)}
    for mark, side in zip(marks, below, strict=True):
        for i, groups in enumerate(side):
            mark[i, [at[g] for g in groups if g in at]] = 1
    return marks[0] @ marks[1].T == 0


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links lead to, from every row of both blocks."""
    most = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right[None, :], most).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], most).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def compare_groups(
    members: DataFrame, items: DataFrame, compare: Callable[[pa.Table, pa.Table, int], np.ndarray], block: int
) -> DataFrame:
    """Compare the rows of each group with each other: ``id``, ``links`` and ``root``.

    ``members`` has ``group``, ``id`` and ``copies``, how many rows an id stands for; ``items``
    has ``id`` and what ``compare`` reads. ``compare`` gets two blocks of at most about
    ``block`` rows and the group, and returns which rows of one are linked with which of the
    other. An id has one result row for every two blocks in which it has links.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n"))
    places = members.join(sizes.where("n > 1"), "group").groupBy("id", "copies").agg(F.collect_list(F.struct("group", "blocks")).alias("places"))
    placed = items.join(places, "id").withColumn("groups", F.col("places.group")).withColumn("place", F.explode("places")).drop("places")
    own = F.pmod(F.xxhash64("id", "place.group"), "place.blocks").cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)))
    dealt = placed.select("*", F.col("place.group").alias("group"), F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        group, a, b = (k.as_py() for k in key)
        own = rows["own"].to_numpy()
        left = rows.take(np.flatnonzero(own == a))
        right = left if a == b else rows.take(np.flatnonzero(own == b))
        if not len(left) or not len(right) or len(rows) < 2:
            return FOUND.empty_table()
        linked = compare(left, right, group)
        if a == b:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return FOUND.empty_table()
        ids = [side["id"].to_numpy() for side in (left, right)]
        roots = _roots(linked, *ids)
        copies = [side["copies"].to_numpy() for side in (left, right)]
        out = [np.stack([ids[0], linked @ copies[1], roots[0]])]
        if a != b:
            out.append(np.stack([ids[1], copies[0] @ linked, roots[1]]))
        found = np.concatenate(out, axis=1)
        return pa.table(list(found[:, found[1] > 0]), schema=FOUND)

    return dealt.drop("place", "other").groupBy("group", "a", "b").applyInArrow(run, "id long, links long, root long")


def connected(edges: DataFrame, name: str) -> DataFrame:
    """The smallest id that each id is connected with: ``id`` and ``component``.

    ``edges`` has ``id`` and ``root``. In turns, every id hands its larger neighbours, then its
    smaller ones, to the smallest id it knows, until each component is a star around its
    smallest id. Every turn is written to the shared folder, so no turn depends on executors
    that ran earlier ones. Ids without an edge to another id have no row.
    """
    seen = None
    edges = edges.where("id != root").select(F.greatest("id", "root").alias("u"), F.least("id", "root").alias("v")).distinct()
    while True:
        edges = written(edges, name)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        handed = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = handed.union(least).where("u != v").distinct()


def summarise(classes: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """``classes`` (``id``, ``copies`` and more) with ``n_links``, the rows other than itself
    that a row of the class is linked with, and ``component``, the smallest id connected with it."""
    found = written(found, name)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected(found.select("id", "root"), name)
    joined = classes.join(links, "id", "left").join(components, "id", "left")
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    return joined.withColumn("n_links", n_links).withColumn("component", F.coalesce("component", "id")).drop("links")
