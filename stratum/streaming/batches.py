"""Tables written one micro-batch at a time, with commit markers.

``foreachBatch`` may run a batch again after a failure. Every batch therefore
writes its output under its own batch folder, replacing an earlier attempt, and
then writes a commit marker. Readers see only committed batches, so

* a replayed batch rewrites the same output and never duplicates it, and
* several tables fed by one batch become visible together: a reader never sees
  one batch in one table but not in another.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch"


def batch_path(table_path: str, batch_id: int) -> str:
    """Folder of one batch's output in a batch-written table."""
    return f"{table_path}/{BATCH_COLUMN}={int(batch_id)}"


def write_batch(df: DataFrame, table_path: str, batch_id: int, fmt: str = "parquet", **options) -> None:
    """Write one batch's rows, replacing an earlier attempt of the same batch."""
    w = df.write.mode("overwrite").format(fmt)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(batch_path(table_path, batch_id))


def commit(spark: SparkSession, commits_path: str, batch_id: int) -> None:
    """Mark ``batch_id`` committed, after all of its outputs were written."""
    marker = spark.createDataFrame([(int(batch_id),)], "committed long")
    marker.coalesce(1).write.mode("overwrite").parquet(batch_path(commits_path, batch_id))


def committed(spark: SparkSession, commits_path: str) -> DataFrame:
    """Ids of the committed batches."""
    try:
        return spark.read.parquet(commits_path).select(F.col(BATCH_COLUMN).cast("bigint").alias(BATCH_COLUMN))
    except AnalysisException:
        return spark.createDataFrame([], f"{BATCH_COLUMN} bigint")


def read_committed(
    spark: SparkSession,
    table_path: str,
    commits_path: str,
    schema: str | None = None,
    commits: DataFrame | None = None,
) -> DataFrame:
    """Rows of the committed batches of a batch-written Parquet table.

    The join on the batch column prunes the folders of uncommitted batches. Pass
    the same ``commits`` (from ``committed``, listed once when created) to the
    reads of several tables fed by one stream to see them at one point in time.
    """
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
        rows = reader.parquet(table_path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    if commits is None:
        commits = committed(spark, commits_path)
    return rows.join(commits, BATCH_COLUMN, "left_semi")


def latest_by_key(rows: DataFrame, key: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key, the payload of the row with the highest ``order``.

    ``max_by`` is aggregated partially on the map side, so a hot key costs one
    row per task before the shuffle.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    image = F.struct(*[F.col(c) for c in [*payload, *order]])
    best = rows.groupBy(*key).agg(F.max_by(image, ordering).alias("_best"))
    return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in [*payload, *order]])


SNAPSHOTS = "_snapshots"
SNAPSHOT_COLUMN = "upto"


def latest_snapshot(spark: SparkSession, table_path: str) -> int | None:
    """The last batch folded into a snapshot of the table, or None."""
    try:
        marks = spark.read.parquet(f"{table_path}/{SNAPSHOTS}/_done")
    except AnalysisException:
        return None
    upto = marks.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    return None if upto is None else int(upto)


def read_state(
    spark: SparkSession, table_path: str, commits_path: str, schema: str
) -> DataFrame:
    """Rows of a batch-written table: its latest snapshot plus the committed batches
    written after it. Only the folders of these batches are listed and read, so the cost
    grows with the batches since the last snapshot, not with the table's whole history."""
    upto = latest_snapshot(spark, table_path)
    commits = committed(spark, commits_path)
    if upto is not None:
        commits = commits.where(F.col(BATCH_COLUMN) > upto)
    recent = [batch_path(table_path, r[0]) for r in commits.distinct().collect()]
    with_batch = f"{schema}, {BATCH_COLUMN} bigint"
    if recent:
        rows = spark.read.schema(with_batch).option("basePath", table_path).parquet(*recent)
    else:
        rows = spark.createDataFrame([], with_batch)
    if upto is None:
        return rows
    snap = spark.read.schema(schema).parquet(f"{table_path}/{SNAPSHOTS}/{SNAPSHOT_COLUMN}={upto}")
    return snap.withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint")).unionByName(rows)


def write_snapshot(spark: SparkSession, table_path: str, state: DataFrame, upto: int) -> None:
    """Store ``state`` as the table's contents up to batch ``upto``, then mark it done.

    Earlier batches stay where they are; readers simply stop reading them.
    """
    state.write.mode("overwrite").parquet(f"{table_path}/{SNAPSHOTS}/{SNAPSHOT_COLUMN}={upto}")
    done = spark.createDataFrame([(int(upto),)], f"{SNAPSHOT_COLUMN} long")
    done.coalesce(1).write.mode("append").parquet(f"{table_path}/{SNAPSHOTS}/_done")
