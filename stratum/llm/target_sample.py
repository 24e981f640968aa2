"""Drawing documents that read like a target text, by importance resampling.

Runs of one to three words fall into buckets by their CRC-32. How much more common a bucket
is in the target than in the corpus is its gain, and the gains of all its runs weigh a
document. Adding random noise of a Gumbel distribution to the weights and keeping the highest
draws documents without replacement, with odds in proportion to their weights.

Texts are cut into words and numbered by Arrow. A run of words is a pair, of a shorter run and
a word, so only numbers are combined, and each different pair of a batch is hashed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.llm.checksums import Endings
from stratum.llm.parts import parts
from stratum.llm.stages import written
from stratum.session import read_table

#: Buckets of word runs, and the longest run in words.
BUCKETS, LONGEST = 10_000, 3
#: What parts words: ASCII other than digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def run_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, then two, then three: the text that each run stands in, and its
    bucket. Repeats count."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    owners, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    owners, words = owners.filter(real).to_numpy(), words.filter(real).dictionary_encode()
    ids, names = words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.binary()).to_pylist()
    endings = Endings([b" " + name for name in names])
    at, runs, checksums = np.arange(len(ids)), ids, Endings(names).checksums
    for length in range(1, LONGEST + 1):
        yield owners[at], (checksums % BUCKETS)[runs]
        longer = at < len(ids) - length
        longer[longer] = owners[at[longer]] == owners[at[longer] + length]
        at = at[longer]
        pairs = pa.array(runs[longer] * len(names) + ids[at + length]).dictionary_encode()
        runs, pairs = pairs.indices.to_numpy().astype(np.int64), pairs.dictionary.to_numpy()
        checksums = endings.after(checksums[pairs // max(len(names), 1)], pairs % max(len(names), 1))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many word runs of column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            texts = batch["text"].fill_null("")
            for part in parts(texts):
                for _, buckets in run_buckets(texts[part]):
                    counts += np.bincount(buckets, minlength=BUCKETS)
        filled = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": filled, "n": counts[filled]})

    counts = np.zeros(BUCKETS, np.int64)
    # One row for each bucket reaches the driver, whatever the size of the table.
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much more common it is in the target,
    rounded down. Every bucket counts one run more than it has."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weight_column(gains: np.ndarray, text: Column) -> Column:
    """``words``, ``runs`` and ``weight`` of each text, as a struct."""
    fields = ["words", "runs", "weight"]

    @F.arrow_udf("struct<words: long, runs: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        found = np.zeros((3, len(texts)), np.int64)
        for part in parts(texts):
            words, runs, weights = found[:, part]
            for length, (owners, buckets) in enumerate(run_buckets(texts[part])):
                n = np.bincount(owners, minlength=len(runs))
                words += n * (length == 0)
                runs += n
                sums, ends = np.concatenate([[0], np.cumsum(gains[buckets])]), np.cumsum(n)
                weights += sums[ends] - sums[ends - n]
        return pa.StructArray.from_arrays(list(map(pa.array, found)), fields)

    return weigh(text)


def numbered(rows: DataFrame, *order: Column, name: str) -> DataFrame:
    """``rows`` with column ``place``, their places from 1 in this order.

    Tasks sort ranges of the rows and number their own; how many rows lie in earlier ranges is
    a running sum with one row for each task.
    """
    placed = written(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), name)
    task, own = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("task", F.coalesce(earlier, F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), task == F.col("task")).withColumn("place", F.col("start") + own + 1).drop("task", "start")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weigh all documents by their likeness to the texts of ``target``, and draw some.

    Returns a row for every row of ``docs``: ``doc_id``, ``n_features`` (its runs of one to three
    words), ``weight``, ``score`` (weight and noise) and ``rank``, from 1 for the highest score;
    null for those not drawn. Only documents with ``least_words`` words take part, and
    ``percent`` of them, rounded down, are drawn; the smaller id wins a tie. Null and empty
    texts have no runs, weight 0 and no rank. The noise depends on the seed and the id alone, so
    a repeated run draws the same documents; rows that repeat an id share their noise, and a
    missing id counts as empty. An empty target makes all buckets that the corpus uses less
    welcome. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    found = docs.select("doc_id", weight_column(gains, F.col("text")).alias("found")).select("doc_id", "found.*")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    takes_part = F.col("words") >= least_words
    scored = written(found.select("doc_id", F.col("runs").alias("n_features"), "weight", score.alias("score"), takes_part.alias("takes_part")), "target-weights")
    drawn = scored.where("takes_part").count() * percent // 100
    placed = numbered(scored, F.desc("takes_part"), F.desc("score"), F.asc("doc_id"), name="target-ranks")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def target_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw documents that read like the benchmark."""
    return draw_like(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
