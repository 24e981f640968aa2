"""Favourite places: a table kept current from landed documents, and alerts on new listings.

A document names one subject and the neighbourhoods, schools and buildings it follows. The
document that landed last holds for its subject, however the feed is cut into batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.functions import json as J
from stratum.session import read_table
from stratum.sources import export as X
from stratum.streaming import batches as B
from stratum.streaming import jobs

FEED_SCHEMA = "seq long, arrived_at timestamp_ntz, raw string"
TABLE_SCHEMA = (
    "subject_id string, neighborhood_ids array<long>, school_ids array<long>, building_ids array<long>, seq long"
)
#: Columns of the table, and the members of a document that they come from.
PLACES = {"neighborhood_ids": "$.neighborhoodIds", "school_ids": "$.schoolIds", "building_ids": "$.buildingIds"}


def _whole_numbers(path: str) -> Column:
    """The whole numbers at ``path``; a single value counts as an array of one."""
    values = J.to_array(F.when(~J.is_json_null("v", path), J.get("v", path)))
    whole = F.filter(values, lambda e: F.schema_of_variant(e) == "BIGINT")
    return F.transform(whole, lambda e: F.try_variant_get(e, "$", "bigint"))


def prepare(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The favourites in a batch of documents, and the documents that name no subject."""
    parsed = J.parse("raw", lenient=False)
    docs = batch.select("seq", "raw", parsed.alias("v"))
    is_text = F.schema_of_variant(J.get("v", "$.subjectId")) == "STRING"
    docs = docs.withColumn("subject_id", F.when(is_text, J.text("v", "$.subjectId")))
    places = [_whole_numbers(path).alias(name) for name, path in PLACES.items()]
    good = docs.where("subject_id is not null").select("subject_id", *places, "seq")
    return good, docs.where("subject_id is null").select("seq", "raw")


def start_merge(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: Mapping | None = None
) -> StreamingQuery:
    """Consumer that merges each batch of documents into the favourites table."""
    return jobs.start_upsert(stream, prepare, table_path, ["subject_id"], ["seq"], list(PLACES), checkpoint, trigger)


def favorites(spark: SparkSession, table_path: str) -> DataFrame:
    """The favourites table: one row per subject."""
    return jobs.upsert_table(spark, table_path, ["subject_id"], ["seq"], list(PLACES), TABLE_SCHEMA)


def export(table: DataFrame, path: str) -> None:
    """Write the table as gzip JSON, one document per subject."""
    X.unload_json(table, F.struct("subject_id", *PLACES), path)


def latest_favorites(docs: DataFrame) -> DataFrame:
    """The favourites table that merging all of ``docs`` leads to, in one pass."""
    return B.latest_by_key(prepare(docs)[0], ["subject_id"], ["seq"], list(PLACES)).drop("seq")


#: Kinds of place that a subject can follow, in the order in which a match counts.
KINDS = ("neighborhood", "school", "building")


def _by_place(rows: DataFrame, key: str, places: Mapping[str, Column]) -> DataFrame:
    """One row for each different place of a key, with the kind of place and beside all places of the key."""
    none = F.array().cast("array<bigint>")
    given = rows.select(key, *[F.array_compact(F.coalesce(places[k], none)).alias(k) for k in KINDS])
    # Rows that repeat a key add up.
    own = given.groupBy(key).agg(*[F.array_distinct(F.flatten(F.collect_list(k))).alias(k) for k in KINDS])

    def of_kind(kind: str) -> Column:
        return F.transform(kind, lambda i: F.struct(F.lit(kind).alias("kind"), i.alias("place")))

    return own.select(key, F.struct(*KINDS).alias(f"{key}_places"), F.inline(F.concat(*map(of_kind, KINDS))))


def alerts(table: DataFrame, listings: DataFrame) -> DataFrame:
    """Every subject that follows a place of a listing, and by which kinds of place.

    Both sides become rows by place and meet in one equi-join, so a place with many
    followers can be split when the join runs. Each row has all places of its subject or
    listing, so a pair is told from the first place that it shares. The alerts, far more than
    the subjects and listings, are never grouped and no task holds them.
    """
    followed = _by_place(table, "subject_id", {k: F.col(f"{k}_ids") for k in KINDS})
    listed = _by_place(
        listings,
        "listing_id",
        {
            "neighborhood": F.array("neighborhood_id"),
            "school": F.col("school_ids"),
            "building": F.array("building_id"),
        },
    )
    shared = {k: F.array_intersect(F.col("subject_id_places")[k], F.col("listing_id_places")[k]) for k in KINDS}
    pairs = followed.join(listed, ["kind", "place"]).select("subject_id", "listing_id", "kind", "place", *[v.alias(k) for k, v in shared.items()])
    is_first = F.coalesce(*[F.when(F.size(k) > 0, (F.col("kind") == k) & (F.col("place") == F.get(k, F.lit(0)))) for k in KINDS])
    flags = [(F.size(k) > 0).alias(f"by_{k}") for k in KINDS]
    return pairs.where(is_first).select("subject_id", "listing_id", *flags)


def favorite_listing_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whom to alert about each new listing."""
    table = latest_favorites(read_table(spark, sf_dir, "favorite_docs"))
    return alerts(table, read_table(spark, sf_dir, "new_listings"))
