"""Property listings: flatten agents and listings, flag member listings, and build the
per-state feed of the newest listings as JSON objects.

The source table holds one row per delivered property, with ``agents`` and
``primary_listings`` as raw JSON text. Equal ``property_id`` values are byte-for-byte
copies, so every per-property fact can be computed per row with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.operators.flatten import explode_array
from stratum.operators.relational import any_true, ordered_array, top_n_per_group
from stratum.session import read_table, work_dir
from stratum.sources import export as X

# States left out of the feed.
EXCLUDED_STATE = 254

# Agent roles whose member agents make a listing a member listing.
MEMBER_ROLES = (1, 3)

# Listing timestamps are ISO-8601 UTC text such as 2024-04-17T18:02:44Z.
LIST_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "property_detail")


def list_date(listing: Column) -> Column:
    """``listDate`` of a listing as an instant."""
    return F.try_to_timestamp(J.text(listing, "$.listDate"), F.lit(LIST_DATE_FORMAT))


def listing_rows(properties: DataFrame) -> DataFrame:
    """One typed row per element of ``primary_listings``."""
    df = properties.select(
        "property_id", "state_id", J.parse(F.col("primary_listings")).alias("pl")
    )
    rows = explode_array(df, F.col("pl"), pos="idx", value="l")
    l = F.col("l")
    return rows.select(
        "property_id",
        "state_id",
        F.col("idx").cast("int").alias("idx"),
        J.whole(l, "$.listingId").alias("listing_id"),
        J.whole(l, "$.price").alias("price"),
        list_date(l).alias("list_date"),
        J.boolean(l, "$.isForSale").alias("is_for_sale"),
        J.boolean(l, "$.isForRent").alias("is_for_rent"),
    )


def property_listing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every property's listings, one typed row per listing."""
    return listing_rows(_properties(spark, sf_dir))


def agent_rows(properties: DataFrame) -> DataFrame:
    """One row per agent of every group of ``agents`` (groups, then agents)."""
    df = properties.select("property_id", J.parse(F.col("agents")).alias("ag"))
    groups = explode_array(df, F.col("ag"), pos="group_idx", value="g")
    agents = explode_array(
        groups.select("property_id", "group_idx", "g", J.array_of(F.col("g"), "$.agents").alias("ga")),
        F.col("ga"),
        pos="agent_idx",
        value="a",
    )
    a = F.col("a")
    return agents.select(
        "property_id",
        F.col("group_idx").cast("int").alias("group_idx"),
        J.text(F.col("g"), "$.type").alias("group_type"),
        F.col("agent_idx").cast("int").alias("agent_idx"),
        J.whole(a, "$.agentId").alias("agent_id"),
        J.boolean(a, "$.isMember").alias("is_member"),
        J.whole(a, "$.role").alias("role"),
    )


def property_agent_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Agents flattened twice, groups then agents, one row per agent."""
    return agent_rows(_properties(spark, sf_dir))


def _member_agent(is_member: Column, role: Column) -> Column:
    return F.coalesce(is_member, F.lit(False)) & F.coalesce(role.isin(*MEMBER_ROLES), F.lit(False))


def member_flags(properties: DataFrame) -> DataFrame:
    """Per property with at least one agent: whether it is a member listing."""
    agents = agent_rows(properties)
    return agents.groupBy("property_id").agg(
        any_true(_member_agent(F.col("is_member"), F.col("role"))).alias("is_member_listing")
    )


def property_member_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag each property that has a member agent in role 1 or 3."""
    return member_flags(_properties(spark, sf_dir))


def _eligible(listing: Column) -> Column:
    return F.coalesce(J.boolean(listing, "$.isForSale"), F.lit(False)) & J.is_absent(
        listing, "$.isForRent"
    )


def state_forsale_counts_of(properties: DataFrame) -> DataFrame:
    """Eligible for-sale listings and distinct properties per state, uncut."""
    df = properties.select("property_id", "state_id", J.parse(F.col("primary_listings")).alias("pl"))
    rows = explode_array(df, F.col("pl"), pos="idx", value="l").where(_eligible(F.col("l")))
    return rows.groupBy("state_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("property_id").alias("properties"),
    )


def state_forsale_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count eligible for-sale listings and distinct properties per state."""
    return state_forsale_counts_of(_properties(spark, sf_dir))


def _row_agent_facts(agents: Column) -> tuple[Column, Column]:
    """Per row: (whether any group has an agent, whether one is a member agent).

    Both stop at the first match, so most rows read only their first group.
    """
    per_group = F.transform(J.array_of(agents), lambda g: J.array_of(g, "$.agents"))
    has_agent = F.exists(per_group, lambda a: F.coalesce(F.size(a) > 0, F.lit(False)))
    member = F.exists(
        per_group,
        lambda a: F.coalesce(
            F.exists(a, lambda x: _member_agent(J.boolean(x, "$.isMember"), J.whole(x, "$.role"))),
            F.lit(False),
        ),
    )
    return F.coalesce(has_agent, F.lit(False)), member


def newest_listings(properties: DataFrame, n: int = 1000) -> DataFrame:
    """For each state, its newest ``n`` eligible for-sale listings as JSON objects.

    A property counts only if it has at least one agent; a listing is eligible when
    it is for sale, has no ``isForRent`` member, and its state is known and not
    excluded. Listings are ranked newest first (missing dates last) and each object
    carries its property's fields and that one listing. One row per state, ordered
    by state: ``objectkey``, ``jsondata`` (objects in rank order) and ``objectcount``.
    """
    ag = J.parse(F.col("agents"))
    has_agent, member = _row_agent_facts(ag)
    base = (
        properties.where(F.col("state_id").isNotNull() & (F.col("state_id") != EXCLUDED_STATE))
        .select(
            "*",
            has_agent.alias("_has_agent"),
            member.alias("_member"),
            J.parse(F.col("primary_listings")).alias("_pl"),
            J.parse(F.col("builders")).alias("_builders"),
        )
        .where(F.col("_has_agent"))
    )
    listings = explode_array(base, F.col("_pl"), pos="_idx", value="_l").where(_eligible(F.col("_l")))
    listings = listings.withColumn("_date", list_date(F.col("_l")))
    ranked = top_n_per_group(
        listings,
        ["state_id"],
        [F.col("_date").desc_nulls_last(), F.col("property_id"), F.col("_idx")],
        n,
        rank_col="_rank",
    )
    obj = J.object_json(
        F.col("property_id").alias("propertyId"),
        F.col("city"),
        F.col("state"),
        F.col("zip_code").alias("zipCode"),
        F.col("full_street_address").alias("fullStreetAddress"),
        F.col("street_name").alias("streetName"),
        F.col("street_number").alias("streetNumber"),
        F.col("street_suffix").alias("streetSuffix"),
        F.col("street_dir_prefix").alias("streetDirPrefix"),
        F.col("street_dir_suffix").alias("streetDirSuffix"),
        F.col("unit_number").alias("unitNumber"),
        F.col("building_name").alias("buildingName"),
        F.col("_builders").alias("builders"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("_member").alias("isMemberListing"),
        F.array(F.col("_l")).alias("primaryListings"),
    )
    out = ranked.groupBy("state_id").agg(
        ordered_array(F.col("_rank"), obj).alias("jsondata"),
        F.count(F.lit(1)).alias("objectcount"),
    )
    return out.orderBy("state_id").select(
        F.col("state_id").cast("string").alias("objectkey"), "jsondata", "objectcount"
    )


def newest_listings_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sitemap feed: each state's newest 1,000 eligible for-sale listings."""
    return newest_listings(_properties(spark, sf_dir), n=1000)


# Default routing fields of the sitemap export.
SITEMAP_FILE_EXTENSION = "json.gz"
SITEMAP_RECORDS_PER_FILE = 16


def sitemap_envelope_export_to(
    spark: SparkSession,
    source_table: str,
    sitemap_name: str,
    destination_path: str,
    structure_path_length: float,
    storage_type: int,
    out_path: str,
) -> DataFrame:
    """Wrap each row of the table named ``source_table`` in a routing envelope and
    export them as gzip JSON lines over several files, replacing earlier output.

    Returns the envelopes read back: key, number of data items and routing fields.
    """
    source = spark.table(source_table)
    env = X.envelopes(
        source,
        F.col("objectkey"),
        F.transform(F.col("jsondata"), lambda s: F.parse_json(s)),
        sitemap_name,
        destination_path,
        structure_path_length,
        storage_type,
        SITEMAP_FILE_EXTENSION,
    )
    X.unload_envelopes(env, out_path, max_records_per_file=SITEMAP_RECORDS_PER_FILE)
    back = spark.read.text(out_path).select(J.parse(F.col("value")).alias("e"))
    e = F.col("e")
    return back.select(
        J.text(e, "$.Key").alias("key"),
        J.size_of(e, "$.Data").cast("bigint").alias("data_items"),
        J.text(e, "$.SitemapName").alias("sitemap_name"),
        J.text(e, "$.DestinationPath").alias("destination_path"),
        J.text(e, "$.FileExtension").alias("file_extension"),
        J.get(e, "$.StructurePathLength", "double").alias("structure_path_length"),
        J.whole(e, "$.StorageType").alias("storage_type"),
    )


def sitemap_envelope_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the newest-listings feed by name and export it in routing envelopes."""
    newest_listings_by_state(spark, sf_dir).createOrReplaceTempView("newest_listings")
    out = f"{work_dir(spark, 'sitemap')}/sitemap"
    return sitemap_envelope_export_to(
        spark, "newest_listings", "listings", "sitemaps/listings", 3, 1, out
    )
