"""Visitor feed: two independent upsert consumers (names and visits) and a
per-batch CSV export, all kept current by Structured Streaming.

Documents arrive as JSON text. A document's id is its ``id`` member as a whole
number (a JSON integer or digit text, spaces ignored); documents that do not parse
or lack such an id are quarantined. Within and across batches the document with
the highest ``seq`` wins for an id, so the tables do not depend on how the feed is
cut into batches.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.functions import json as J
from stratum.functions.temporal import ymd_date
from stratum.streaming import jobs

FEED_SCHEMA = "seq long, arrived_at timestamp_ntz, var string"
NAMES_SCHEMA = "id long, first_name string, last_name string, seq long"
VISITS_SCHEMA = "id long, dt date, seq long"


def documents(batch: DataFrame) -> DataFrame:
    """Feed rows with their parsed fields and the reason to quarantine them, if any."""
    v = J.parse("var", lenient=False)
    docs = batch.select("seq", "arrived_at", "var", v.alias("v"))
    vid = J.whole_strict("v", "$.id")
    visit_text = J.text("v", "$.visit_dt")
    return docs.select(
        "seq",
        "arrived_at",
        "var",
        vid.alias("id"),
        J.text("v", "$.fname").alias("first_name"),
        J.text("v", "$.lname").alias("last_name"),
        ymd_date(visit_text, padded=True).alias("dt"),
        F.when(F.col("v").isNull(), F.lit("not_json")).when(vid.isNull(), F.lit("no_id")).alias("problem"),
    )


def _split(docs: DataFrame, extra_problem=None) -> tuple[DataFrame, DataFrame]:
    problem = F.col("problem")
    if extra_problem is not None:
        problem = F.coalesce(problem, extra_problem)
    docs = docs.withColumn("problem", problem)
    bad = docs.where(F.col("problem").isNotNull()).select("seq", "arrived_at", "var", "problem")
    return docs.where(F.col("problem").isNull()), bad


def prepare_names(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid name rows of a batch, and its quarantined documents."""
    good, bad = _split(documents(batch))
    return good.select("id", "first_name", "last_name", "seq"), bad


def prepare_visits(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid visit rows of a batch (a yyyy-mm-dd visit date), and the quarantined rest."""
    good, bad = _split(documents(batch), F.when(F.col("dt").isNull(), F.lit("bad_visit_dt")))
    return good.select("id", "dt", "seq"), bad


def start_names_upsert(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: Optional[Mapping] = None
) -> StreamingQuery:
    """Consumer that keeps names(id, first_name, last_name) current."""
    return jobs.start_upsert(
        stream, prepare_names, table_path, ["id"], ["seq"], ["first_name", "last_name"], checkpoint, trigger
    )


def names(spark: SparkSession, table_path: str) -> DataFrame:
    """The names table."""
    return jobs.upsert_table(spark, table_path, ["id"], ["seq"], ["first_name", "last_name"], NAMES_SCHEMA)


def compact_names(spark: SparkSession, table_path: str):
    """Fold the names table's batches into a snapshot."""
    return jobs.compact_upsert_table(spark, table_path, ["id"], ["seq"], ["first_name", "last_name"], NAMES_SCHEMA)


def start_visits_upsert(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: Optional[Mapping] = None
) -> StreamingQuery:
    """Consumer that keeps visits(id, dt) current."""
    return jobs.start_upsert(stream, prepare_visits, table_path, ["id"], ["seq"], ["dt"], checkpoint, trigger)


def visits(spark: SparkSession, table_path: str) -> DataFrame:
    """The visits table."""
    return jobs.upsert_table(spark, table_path, ["id"], ["seq"], ["dt"], VISITS_SCHEMA)


def quarantine_report(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """The documents that each consumer set aside, with the reason.

    ``tables`` maps a consumer's name to the path of the table it keeps.
    """
    parts = [
        jobs.quarantined(spark, path).select(
            F.lit(consumer).alias("consumer"),
            "seq",
            F.col("arrived_at").cast("timestamp").alias("arrived_at"),
            "var",
            F.col("problem").alias("reason"),
        )
        for consumer, path in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def start_feed_unload(
    stream: DataFrame, out_path: str, checkpoint: str, trigger: Optional[Mapping] = None
) -> StreamingQuery:
    """Consumer that exports each batch of landed rows as CSV."""
    return jobs.start_unload(stream.select("seq", "arrived_at", "var"), out_path, checkpoint, trigger)


def feed_unloaded(spark: SparkSession, out_path: str) -> DataFrame:
    """All exported rows read back."""
    rows = jobs.unloaded(spark, out_path, FEED_SCHEMA)
    return rows.select("seq", F.col("arrived_at").cast("timestamp").alias("arrived_at"), "var")
