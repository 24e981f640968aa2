"""Mixing sources to target weights.

A mix takes a set number of words from each source. Every document gets a random key from
a hash of its id; in the order of these keys the source is a reproducible shuffle, and the
mix takes it from the front until the source's budget is used up, going through the source
again where the budget exceeds it.

How many words stand before a document is a prefix sum over its source. To keep a source
of any size off a single task, keys are cut into ranges: sums over ranges give the words
before each range, and a window inside the range adds the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.session import read_table

#: Sources, in the order of their names, weigh these shares, repeating.
WEIGHTS = (3, 1, 2)
#: Key ranges of a source, as bits. One range is one window, so it bounds what a task sorts.
RANGE_BITS = 12
#: White space that parts words.
SPACE = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """How many words a text has; none for null."""
    one_letter_words = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.regexp_replace(one_letter_words, SPACE + "+", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, at_most: float) -> DataFrame:
    """The words to take from each source: ``source``, ``source_size`` and ``target``.

    Targets share ``share`` times all words by weight, but stop at ``at_most`` times their
    source; what a source cannot give goes to the others by weight. So each target is the
    lesser of its cap and of its weight times a common level. With sources in the order
    in which they reach their caps, the level follows from running sums.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weighed = sizes.select("*", F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank % len(WEIGHTS) + 1).cast("int")).alias("weight"))
    capped = weighed.select("*", (F.col("source_size") * at_most).alias("cap"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weights = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The first source that stays under its cap sets the level for itself and all after it.
    levels = capped.select("*", (rest / weights).alias("level"))
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)
    return levels.select("source", "source_size", F.least("cap", F.coalesce(open_level["level"] * F.col("weight"), "cap")).alias("target"))


def plan_mix(docs: DataFrame, share: float = 1.5, at_most: float = 2.0) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``, where
    repeats count. A source yields its whole target, rounded down: whole passes over all its
    documents, then documents in the order of their keys, the last of them in part.
    Documents without a source form a source of their own. Rows that repeat an id and a
    size share a key and are interchangeable. Null and empty texts have no words to take.
    """
    key = F.xxhash64(F.coalesce(F.col("doc_id"), F.xxhash64("text")), F.lit(7))
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key"))
    sized = sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), share, at_most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    starts = starts.withColumnsRenamed({"source": "of", "range": "in"})
    placed = sized.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.floor("target") - passes * F.col("source_size")
    partly = F.greatest(F.lit(0), F.least("size", left - before))
    taken = (passes * F.col("size") + partly).cast("long")
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixture_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: what it takes from each."""
    return plan_mix(read_table(spark, sf_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def mix(docs: DataFrame, share: float = 1.5, at_most: float = 2.0) -> DataFrame:
    """The mixed documents, with the columns of ``docs``: one row for each time that the mix
    takes a document. Where a budget ends inside a document, the document is taken whole if at
    least half of it fits, else left out, so no text is cut. Null and empty texts are not taken;
    repeated rows are taken alike.
    """
    plan = plan_mix(docs, share, at_most).groupBy("doc_id", "size").agg(F.max("taken").alias("taken"))
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0).cast("int")
    name = next(n for n in (f"times{i or ''}" for i in range(len(docs.columns) + 1)) if n not in docs.columns)
    plan = plan.groupBy(F.struct("doc_id").alias("of")).agg(F.collect_list(F.struct("size", times.alias("times"))).alias(name))
    rows = docs.join(plan, F.struct(docs["doc_id"]).eqNullSafe(plan["of"]))
    # Words are counted again only where rows of several sizes share an id.
    size = word_count(docs["text"])
    own = F.when(F.size(name) == 1, F.col(name)[0]["times"]).otherwise(F.filter(name, lambda found: found["size"] == size)[0]["times"])
    return rows.withColumn(name, own).where(F.col(name) > 0).withColumn(name, F.explode(F.sequence(F.lit(1), F.col(name)))).select(docs.columns)
