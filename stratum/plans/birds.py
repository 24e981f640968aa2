"""Bird sightings: a join view of two changelogs and its change stream.

Birds are keyed (one row per id); sightings have no key, so equal rows are separate
copies and a DELETE removes one copy. The view joins current birds to current
sightings; its change stream is derived from the changes of both inputs by the
counting algorithm, touching only changed rows and the rows they join with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators import changes as C
from stratum.session import read_table, work_dir
from stratum.sources.tables import save_table
from stratum.streaming import batches as B

BIRD_KEY = ["id"]
BIRD_PAYLOAD = ["common", "class"]
SIGHTING_COLS = ["d", "loc", "b_id", "c"]
SIGHTING_KEY = ["b_id"]

# The view's column list, in order, for the joined columns below.
VIEW_COLUMNS = ["id", "common_name", "classification", "date", "location", "count"]
JOINED_COLUMNS = ["id", "common", "class", "d", "loc", "c"]


def _copies(n) -> F.Column:
    return F.explode(F.array_repeat(F.lit(1), n.cast("int")))


def sightings_view_at(birds_log: DataFrame, sightings_log: DataFrame, version: int) -> DataFrame:
    """The view at ``version``: one row per sighting copy of a present bird."""
    birds = C.state_at(birds_log, BIRD_KEY, BIRD_PAYLOAD, version)
    sightings = C.bag_copies_at(sightings_log, SIGHTING_COLS, version)
    joined = birds.join(sightings, birds["id"] == sightings["b_id"], "inner")
    rows = joined.select(*JOINED_COLUMNS, _copies(F.col("copies")).alias("_one"))
    return rows.select(*JOINED_COLUMNS).toDF(*VIEW_COLUMNS)


def bird_sightings_view(spark: SparkSession, sf_dir: str, version: int = 60) -> DataFrame:
    """Current birds joined to current sightings, with the view's column names."""
    view = sightings_view_at(
        C.with_arrival(read_table(spark, sf_dir, "bird_log")), read_table(spark, sf_dir, "sighting_log"), version
    )
    view.createOrReplaceTempView("bird_sightings")
    return view


def sighting_snapshot_diff(spark: SparkSession, sf_dir: str, start: int = 30, end: int = 60) -> DataFrame:
    """What changed between two written snapshots of the sightings, which have no key."""
    log, base = read_table(spark, sf_dir, "sighting_log"), work_dir(spark, "sighting_snapshots")
    copies = {v: C.bag_copies_at(log, SIGHTING_COLS, v).withColumn("_one", _copies(F.col("copies"))) for v in (start, end)}
    old, new = (save_table(rows.select(*SIGHTING_COLS), f"{base}/sightings_v{v}") for v, rows in copies.items())
    return C.bag_diff(old, new)


def sightings_view_changes(
    birds_log: DataFrame, sightings_log: DataFrame, start: int, end: int
) -> DataFrame:
    """Net changes of the view from ``start`` to ``end``: rows with action and copies."""
    delta = C.join_view_changes(
        birds_log, BIRD_KEY, BIRD_PAYLOAD, sightings_log, SIGHTING_COLS, SIGHTING_KEY, start, end
    )
    out = delta.select(
        *JOINED_COLUMNS,
        F.when(F.col("weight") > 0, F.lit(C.INSERT)).otherwise(F.lit(C.DELETE)).alias("action"),
        F.abs(F.col("weight")).cast("bigint").alias("copies"),
    )
    return out.toDF(*VIEW_COLUMNS, "action", "copies")


def bird_sightings_changes(spark: SparkSession, sf_dir: str, start: int = 30, end: int = 60) -> DataFrame:
    """The change stream of the bird sightings view between two versions."""
    return sightings_view_changes(
        C.with_arrival(read_table(spark, sf_dir, "bird_log")), read_table(spark, sf_dir, "sighting_log"), start, end
    )


class SightingTotals:
    """Sightings and birds counted per bird id, kept current from the view's change stream.

    Each read takes the changes since the last committed version and writes what they add
    to the totals, or take away, under the version it read to. Only the commit marker that
    follows makes them count, so a read that fails and runs again is applied once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.rows_path, self.commits_path = f"{path}/rows", f"{path}/_commits"

    def version(self) -> int:
        """The version up to which changes are applied; 0 before the first read."""
        return B.committed(self.spark, self.commits_path).agg(F.max(B.BATCH_COLUMN)).first()[0] or 0

    def consume(self, birds_log: DataFrame, sightings_log: DataFrame, upto: int) -> None:
        """Apply the changes after ``version()`` up to ``upto``, if there are any versions between."""
        since = self.version()
        if upto <= since:
            return
        changes = sightings_view_changes(birds_log, sightings_log, since, upto)
        signed = F.when(F.col("action") == C.INSERT, F.col("copies")).otherwise(-F.col("copies"))
        added = changes.groupBy("id").agg(
            F.sum(signed).alias("sightings"), F.sum(signed * F.coalesce("count", F.lit(0))).alias("birds")
        )
        B.write_batch(added, self.rows_path, upto)
        B.commit(self.spark, self.commits_path, upto)

    def table(self) -> DataFrame:
        """The totals of every bird that has sightings."""
        rows = B.read_committed(
            self.spark, self.rows_path, self.commits_path, "id long, sightings long, birds long"
        )
        return rows.groupBy("id").agg(F.sum("sightings").alias("sightings"), F.sum("birds").alias("birds")).where(
            "sightings > 0"
        )


def bird_totals_from_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sighting totals per bird after three reads of the view's change stream."""
    totals = SightingTotals(spark, work_dir(spark, "bird_totals"))
    birds_log = C.with_arrival(read_table(spark, sf_dir, "bird_log"))
    for version in (20, 40, 60):
        totals.consume(birds_log, read_table(spark, sf_dir, "sighting_log"), version)
    return totals.table()
