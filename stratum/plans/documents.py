"""Document exports and splits: nested city Parquet to flat Parquet, landing documents
to JSON files, and oversized customer documents to one row per event.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.session import read_table, work_dir
from stratum.sources import export as X
from stratum.sources.tables import save_table


def load_cities(city_groups: DataFrame) -> DataFrame:
    """Cities table: continent, country name, and the city list kept as a document."""
    return city_groups.select(
        "continent",
        F.col("country.name").alias("country"),
        F.to_variant_object(F.col("country.city")).alias("city"),
    )


def city_rows(cities: DataFrame) -> DataFrame:
    """One row per element of each country's city list (a NULL element gives NULL)."""
    rows = cities.select(
        "continent", "country", F.explode(J.array_of("city")).alias("c")
    )
    return rows.select("continent", "country", J.text("c").alias("city"))


def cities_flatten_unload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load nested city Parquet, export one row per city to Parquet, read it back."""
    base = work_dir(spark, "cities")
    cities = save_table(load_cities(read_table(spark, sf_dir, "city_groups")), f"{base}/cities")
    X.unload_parquet(city_rows(cities), f"{base}/export/cities")
    return spark.read.parquet(f"{base}/export/cities")


def landing_json_export(
    spark: SparkSession, sf_dir: str, compression: Optional[str] = "gzip"
) -> DataFrame:
    """Export the landing documents as JSON lines and read the lines back."""
    docs = read_table(spark, sf_dir, "staging_docs").select(J.parse(F.col("raw")).alias("v"))
    path = f"{work_dir(spark, 'landing_export')}/docs"
    X.unload_json(docs, F.col("v"), path, compression)
    return X.read_json_lines(spark, path)


# Customer documents are read with a typed schema: each event is a variant of its own, so a
# document of any size is split without building one large variant value.
CUSTOMER_SCHEMA = (
    "ID string, CustomerDetails struct<RegistrationDate: string, FirstName: string, "
    "LastName: string, Events: array<variant>>"
)


SESSION_SCHEMA = "array<struct<CustomerDetails: struct<Events: array<struct<Type: string, Time: string, EventID: string>>>>>"


def split_events(docs: DataFrame) -> DataFrame:
    """One row per event of each customer document, beside the customer's header.

    The document text is dropped right after parsing, and the events of one large
    document are spread over tasks by event id before they are written.
    """
    d = F.from_json("doc", CUSTOMER_SCHEMA)
    headers = docs.select(
        d["ID"].alias("id"),
        d["CustomerDetails"]["RegistrationDate"].alias("registration_date"),
        d["CustomerDetails"]["FirstName"].alias("first_name"),
        d["CustomerDetails"]["LastName"].alias("last_name"),
        d["CustomerDetails"]["Events"].alias("events"),
    )
    rows = headers.select(
        "id", "registration_date", "first_name", "last_name", F.explode("events").alias("event")
    ).select(
        "id",
        "registration_date",
        "first_name",
        "last_name",
        J.json_text("event").alias("event"),
        J.text("event", "$.EventID").alias("event_id"),
    )
    return rows.hint("rebalance", "event_id")


def customer_events_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split every staged customer document into rows per event and write the table."""
    path = f"{work_dir(spark, 'customer_events')}/events"
    return save_table(split_events(read_table(spark, sf_dir, "customer_docs")), path)


def sessions(docs: DataFrame) -> DataFrame:
    """The sessions in customer documents, one row for each login.

    Events are ordered by time, then id. A session ends with the next logout, or stays open
    and reaches up to the next login. Texts that are not one JSON document have no events.
    """
    # As the first of two elements, a document is followed by nothing else.
    parsed = F.from_json(F.concat(F.lit("["), "doc", F.lit(",{}]")), SESSION_SCHEMA, {"allowSingleQuotes": "false"})
    customer = docs.select("doc_id", parsed.alias("d")).where(F.size("d") == 2)
    events = customer.select("doc_id", F.inline(F.col("d")[0]["CustomerDetails"]["Events"])).where(
        F.col("Time").rlike(J.WHOLE_NUMBER_TEXT)
    )
    kind = F.upper("Type")
    order = Window.partitionBy("doc_id").orderBy("time", "event_id")
    placed = events.select(
        "doc_id", F.col("Time").try_cast("bigint").alias("time"), F.col("EventID").alias("event_id"),
        (kind == "LOGIN").alias("login"), (kind == "LOGOUT").alias("logout"),
    ).select("*", F.row_number().over(order).alias("at"), F.count_if("login").over(order).alias("session"))
    ended = F.min(F.when(F.col("logout"), F.struct("at", "time")))
    found = placed.where("session > 0").groupBy("doc_id", "session").agg(
        F.min(F.struct("at", "time", "event_id")).alias("first"), ended.alias("end"), F.max("at").alias("last")
    )
    return found.select(
        "doc_id",
        F.col("first.event_id").alias("login_event_id"),
        F.col("first.time").alias("started_at"),
        F.col("end.time").alias("ended_at"),
        (F.coalesce("end.at", "last") - F.col("first.at") + 1).cast("bigint").alias("events"),
    )


def customer_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sessions table of current and archived customer documents."""
    docs = [read_table(spark, sf_dir, name).select("doc_id", "doc") for name in ("customer_docs", "customer_archive")]
    return save_table(sessions(docs[0].union(docs[1])), f"{work_dir(spark, 'customer_sessions')}/sessions")


def stamp_ids(docs: DataFrame, path: str) -> DataFrame:
    """Give every landing row a random UUID and write the result once.

    UUIDs change on every evaluation, so the stamped rows are written and read
    back: later reads, joins and retries all see the same id.
    """
    return save_table(docs.select(F.expr("uuid()").alias("row_id"), "*"), path)


def landing_row_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landing document stamped with a stable UUID."""
    path = f"{work_dir(spark, 'landing_ids')}/stamped"
    return stamp_ids(read_table(spark, sf_dir, "staging_docs"), path).select("row_id", "seq")
