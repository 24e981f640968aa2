"""Device documents: the typed events table, batch-by-batch deduplicating inserts,
key checks, parse validation, document deduplication and recursive paths.

Landing rows hold raw JSON text. Documents are parsed leniently (numbers with
leading zeros are accepted); text that still does not parse yields no events.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stratum.functions import json as J
from stratum.operators.flatten import explode_array, flatten
from stratum.operators.mutate import insert_new_keys, insert_new_rows, key_violations
from stratum.session import read_table, work_dir
from stratum.sources.tables import save_table

# The eight readings under each event's ``v`` object, matched with this exact case.
READINGS = ("ACHZ", "ACV", "DCA", "DCV", "ENJR", "ERRS", "MXEC", "TMPI")

# The 15 value columns of the events table, in order; (device_type, rv) is its
# declared primary key.
EVENT_VALUE_COLUMNS = [
    "device_type",
    "version",
    "f",
    "rv",
    "t",
    *[r.lower() for r in READINGS],
    "vd",
    "z",
]
EVENT_KEY = ["device_type", "rv"]
EVENT_COLUMNS = ["doc_id", "idx", *EVENT_VALUE_COLUMNS]


def _docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "device_docs")


def events_with_batch(docs: DataFrame) -> DataFrame:
    """One typed row per element of ``events`` of every landing row, with its batch.

    Numbers that are kept as text, such as a version, stay as written.
    """
    parsed = docs.select("doc_id", "batch_id", J.parse(J.numbers_as_texts("src")).alias("v"))
    parsed = parsed.withColumns({"device_type": J.text("v", "$.device_type"), "version": J.text("v", "$.version")})
    rows = explode_array(parsed, J.array_of("v", "$.events"), pos="idx", value="e")
    e = F.col("e")
    return rows.select(
        "batch_id",
        "doc_id",
        F.col("idx").cast("int").alias("idx"),
        "device_type",
        "version",
        J.whole(e, "$.f").alias("f"),
        J.text(e, "$.rv").alias("rv"),
        J.whole(e, "$.t").alias("t"),
        *[J.whole(e, f"$.v.{r}").alias(r.lower()) for r in READINGS],
        J.whole(e, "$.vd").alias("vd"),
        J.whole(e, "$.z").alias("z"),
    )


def events(docs: DataFrame) -> DataFrame:
    """The events table: one typed row per event of every landed document."""
    return events_with_batch(docs).select(*EVENT_COLUMNS)


def device_events_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create or replace the events table from every landed document."""
    path = f"{work_dir(spark, 'device_events')}/events"
    return save_table(events(_docs(spark, sf_dir)), path)


def _repeated(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values of ``cols`` that come in several batches, each with the first of these.

    A value with a NULL equals no other, so it never repeats.
    """
    comparable = rows.where(" and ".join(f"`{c}` is not null" for c in cols))
    batches = comparable.groupBy(*cols).agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))
    return batches.where("first_batch < last_batch").drop("last_batch")


def load_batches(
    spark: SparkSession,
    events_by_batch: DataFrame,
    target_path: str,
    select_new: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
    cols: Sequence[str],
) -> DataFrame:
    """Append each arriving batch's new rows to the table at ``target_path``, in order.

    ``select_new(existing, batch, cols)`` picks the rows of a batch that equal no existing row in
    ``cols``. The first batch that holds a value puts it into the table, so values that come in
    several batches are found once, and each batch is compared with those that came before it,
    not with the whole table. Each batch is written to its own
    partition, replacing an earlier run of the same batch, so rerunning a batch
    appends nothing new. Batches run in ascending order; only their ids reach the
    driver.
    """
    batch_ids = [r[0] for r in events_by_batch.select("batch_id").distinct().orderBy("batch_id").collect()]
    rows = events_by_batch.select("batch_id", *cols)
    try:
        loaded = spark.read.schema(events_by_batch.schema).parquet(target_path)
        rows = rows.unionByName(loaded.where(~F.col("batch_id").isin(batch_ids)).select("batch_id", *cols))
    except AnalysisException:
        pass  # the first load
    repeated = save_table(_repeated(rows, cols), f"{work_dir(spark, 'repeated_values')}/values")
    for b in batch_ids:
        batch = events_by_batch.where(F.col("batch_id") == b).drop("batch_id")
        existing = repeated.where(F.col("first_batch") < b)
        select_new(existing, batch, cols).write.mode("overwrite").parquet(f"{target_path}/batch_id={b}")
    return spark.read.parquet(target_path).select(*EVENT_COLUMNS)


def device_events_insert_new_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed batches, appending events whose key is not yet in the table."""
    path = f"{work_dir(spark, 'device_events_new_keys')}/events"
    arrived = save_table(events_with_batch(_docs(spark, sf_dir)), f"{path}_arrived")
    return load_batches(spark, arrived, path, insert_new_keys, EVENT_KEY)


def device_events_insert_new_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed batches, appending events that differ from every row."""
    path = f"{work_dir(spark, 'device_events_new_rows')}/events"
    arrived = save_table(events_with_batch(_docs(spark, sf_dir)), f"{path}_arrived")
    return load_batches(spark, arrived, path, insert_new_rows, EVENT_VALUE_COLUMNS)


def device_event_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of the events table that break its declared key (device_type, rv)."""
    return key_violations(events(_docs(spark, sf_dir)), EVENT_KEY)


def parse_report(docs: DataFrame) -> DataFrame:
    """Per landing row: strict JSON (ok), JSON only with leading zeros (lenient), or bad."""
    lenient = J.parse(F.col("src"))
    status = F.when(J.is_one_value("src", lenient=False), "ok").when(J.is_one_value("src"), "lenient").otherwise("bad")
    return docs.select(
        "doc_id",
        "batch_id",
        status.alias("status"),
        F.when(status != "bad", J.size_of(lenient, "$.events")).alias("event_count"),
        "src",
    )


def device_doc_parse_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validation status of every landed document; bad rows are kept aside with their text."""
    report = save_table(parse_report(_docs(spark, sf_dir)), f"{work_dir(spark, 'device_parse')}/report")
    report.where(F.col("status") == "bad").select("doc_id", "batch_id", "src").write.mode(
        "overwrite"
    ).parquet(f"{work_dir(spark, 'device_parse')}/bad_documents")
    return report.select("doc_id", "batch_id", "status", "event_count")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per distinct parsed document: first doc_id, copies and batches.

    Documents compare by parsed value (key order, white space and number notation
    do not matter) through their canonical text, grouped by its SHA-256 so the
    shuffle moves 32 bytes per row instead of the document. The aggregation is
    partial on the map side, so a document landed many times costs one row per
    task.
    """
    parsed = docs.select("doc_id", "batch_id", J.parse(F.col("src")).alias("v")).where(F.col("v").isNotNull())
    return parsed.groupBy(F.sha2(J.canonical(F.col("v")), 256).alias("_doc")).agg(
        F.min("doc_id").alias("first_doc_id"),
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("batch_id").alias("batches"),
    ).drop("_doc")


def distinct_device_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated landed documents removed, comparing parsed JSON."""
    return distinct_documents(_docs(spark, sf_dir))


def doc_paths(docs: DataFrame) -> DataFrame:
    """Every descendant value of every document with its path."""
    parsed = docs.select("doc_id", J.parse(F.col("src")).alias("v"))
    rows = flatten(parsed, "v", recursive=True, mode="both", alias="f")
    return rows.select(
        "doc_id",
        F.col("f.path").alias("path"),
        F.col("f.key").alias("key"),
        F.col("f.index").alias("idx"),
        J.json_text(F.col("f.value")).alias("value"),
    )


def device_doc_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursive flatten of every landed device document."""
    return doc_paths(_docs(spark, sf_dir))


def daily_readings(events: DataFrame) -> DataFrame:
    """Events, errors and the mean AC voltage per device type and UTC day of ``z``.

    An event that was landed again is equal in all columns and counts once.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("z") / 86_400_000).cast("int"))
    once = events.where("z is not null").select(*EVENT_VALUE_COLUMNS).distinct()
    return once.groupBy("device_type", day.alias("day")).agg(
        F.count("*").alias("events"), F.sum("errs").cast("long").alias("errs"), F.avg("acv").alias("avg_acv")
    )


def device_daily_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily summary of all landed device readings."""
    return daily_readings(events(_docs(spark, sf_dir)))
