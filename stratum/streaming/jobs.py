"""Structured Streaming jobs: upserts, fan-out to two tables, per-batch exports and a
changelog consumer.

Each job is a ``foreachBatch`` query with its own checkpoint, so several consumers
of one source advance independently, and a restarted query resumes at the first
unconsumed batch. Outputs are batch-written tables (see ``batches``): a replayed
batch rewrites its own output, and the checkpoint commits only after the writes.
The default trigger runs once a minute and does nothing while no rows are pending.
"""

from __future__ import annotations

from typing import Callable, Mapping, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum.operators import changes as C
from stratum.sources import export as X
from stratum.streaming import batches as B

EVERY_MINUTE = {"processingTime": "1 minute"}
#: Batches after which an upsert job folds its table into a new snapshot.
FOLD_EVERY = 32


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Optional[Mapping] = None,
    name: Optional[str] = None,
) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or EVERY_MINUTE))
    if name:
        w = w.queryName(name)
    return w.start()


def start_upsert(
    stream: DataFrame,
    prepare: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    table_path: str,
    key: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    checkpoint: str,
    trigger: Optional[Mapping] = None,
    name: Optional[str] = None,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Keep a keyed table current from a stream of documents.

    ``prepare(batch)`` returns the batch's valid rows and its quarantined rows; the
    batch is read once and kept while both are written. Each batch keeps, per key, the row with the highest ``order`` and writes those
    rows as its batch of the table; quarantined rows go beside it. The table is
    read with ``upsert_table``, which keeps the highest ``order`` per key over all
    committed batches, so the result does not depend on batch boundaries.

    After every ``fold_every`` batches the job folds them into a snapshot, so a read costs
    the table and fewer than ``fold_every`` batches, however long the job runs. A fold writes
    the whole table; choose a larger number where batches are tiny beside it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        batch.persist()
        try:
            valid, quarantined = prepare(batch)
            winners = B.latest_by_key(valid, key, order, payload)
            B.write_batch(winners, f"{table_path}/rows", batch_id)
            B.write_batch(quarantined, f"{table_path}/quarantine", batch_id)
            B.commit(spark, f"{table_path}/_commits", batch_id)
        finally:
            batch.unpersist()
        if (batch_id + 1) % fold_every == 0:
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in winners.schema)
            compact_upsert_table(spark, table_path, key, order, payload, schema)

    return _start(stream, handle, checkpoint, trigger, name)


def upsert_table(
    spark: SparkSession,
    table_path: str,
    key: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    schema: str,
) -> DataFrame:
    """The current state of an upserted table: one row per key."""
    rows = B.read_state(spark, f"{table_path}/rows", f"{table_path}/_commits", schema)
    return B.latest_by_key(rows, key, order, payload).select(*key, *payload)


def compact_upsert_table(
    spark: SparkSession,
    table_path: str,
    key: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    schema: str,
) -> Optional[int]:
    """Fold every committed batch into a snapshot of the current state.

    Upsert jobs call this by themselves; call it to fold earlier. Later reads start from the
    snapshot; returns the last batch folded in, or None when nothing is committed. A batch that
    is already folded in is not folded again, so a replay leaves the snapshot alone. Safe to run beside the streaming query: batches
    committed after the snapshot's batch are read on top of it.
    """
    commits = B.committed(spark, f"{table_path}/_commits")
    upto = commits.agg(F.max(B.BATCH_COLUMN)).first()[0]
    if upto is None or upto == B.latest_snapshot(spark, f"{table_path}/rows"):
        return upto
    rows = B.read_state(spark, f"{table_path}/rows", f"{table_path}/_commits", schema)
    state = B.latest_by_key(rows.where(F.col(B.BATCH_COLUMN) <= upto), key, order, payload)
    B.write_snapshot(spark, f"{table_path}/rows", state.select(*key, *payload, *order), int(upto))
    return int(upto)


def quarantined(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows set aside by an upsert job."""
    return B.read_committed(spark, f"{table_path}/quarantine", f"{table_path}/_commits")


def start_fan_out(
    stream: DataFrame,
    outputs: Mapping[str, tuple[Callable[[DataFrame], DataFrame], str]],
    commits_path: str,
    checkpoint: str,
    trigger: Optional[Mapping] = None,
    name: Optional[str] = None,
) -> StreamingQuery:
    """Feed several tables from each batch, read once.

    ``outputs`` maps a name to (build, table path). The batch is persisted, every
    table gets its rows for the batch, then one commit marker makes them visible
    together; the stream's offset advances only after that.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        try:
            for build, path in outputs.values():
                B.write_batch(build(batch), path, batch_id)
            B.commit(batch.sparkSession, commits_path, batch_id)
        finally:
            batch.unpersist()

    return _start(stream, handle, checkpoint, trigger, name)


def start_refresh(
    spark: SparkSession, refresh: Callable[[], None], checkpoint: str, trigger: Optional[Mapping] = None
) -> StreamingQuery:
    """Call ``refresh``, such as that of a file table, at every trigger."""
    clock = spark.readStream.format("rate").load()
    return _start(clock, lambda _, batch_id: refresh(), checkpoint, trigger)


def start_unload(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: Optional[Mapping] = None,
    name: Optional[str] = None,
) -> StreamingQuery:
    """Export each batch of new rows as CSV into its own folder.

    A replayed batch replaces its folder; a trigger with nothing pending writes
    nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        X.unload_csv(batch, B.batch_path(out_path, batch_id))

    return _start(stream, handle, checkpoint, trigger, name)


def unloaded(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """Every exported CSV batch read back."""
    return X.read_csv(spark, f"{out_path}/{B.BATCH_COLUMN}=*", schema)


def start_changelog_copy(
    stream: DataFrame,
    key: Sequence[str],
    payload: Sequence[str],
    copy_path: str,
    checkpoint: str,
    trigger: Optional[Mapping] = None,
    name: Optional[str] = None,
) -> StreamingQuery:
    """Apply a changelog stream to a downstream copy, batch by batch.

    A batch holds whole versions. Per key, the batch's last record (by version,
    DELETE before INSERT, then the greatest payload) is written as the batch's change; the copy keeps each
    key's last change over all committed batches and holds the key if that is an
    INSERT. Replaying a batch rewrites the same change, so no version is applied
    twice.
    """
    image = F.struct(F.col(C.ACTION).alias("action"), *[F.col(c) for c in payload], F.col(C.VERSION))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        last = batch.groupBy(*key).agg(F.max_by(image, F.struct(C.record_order(), *payload)).alias("_l"))
        rows = last.select(
            *key,
            *[F.col(f"_l.{c}").alias(c) for c in payload],
            F.col("_l.action").alias(C.ACTION),
            F.col(f"_l.{C.VERSION}").alias(C.VERSION),
        )
        B.write_batch(rows, f"{copy_path}/changes", batch_id)
        B.commit(batch.sparkSession, f"{copy_path}/_commits", batch_id)

    return _start(stream, handle, checkpoint, trigger, name)


def changelog_copy(
    spark: SparkSession, copy_path: str, key: Sequence[str], payload: Sequence[str], schema: str
) -> DataFrame:
    """The downstream copy: keys whose last applied change is an INSERT."""
    changes = B.read_committed(spark, f"{copy_path}/changes", f"{copy_path}/_commits", schema)
    return C.state_at(changes, key, payload, version=2**62)


def applied_version(spark: SparkSession, copy_path: str, schema: str) -> int:
    """The highest changelog version applied to the copy (0 before any batch)."""
    changes = B.read_committed(spark, f"{copy_path}/changes", f"{copy_path}/_commits", schema)
    v = changes.agg(F.max(C.VERSION)).first()[0]
    return int(v) if v is not None else 0


def pending_changes(
    spark: SparkSession,
    changelog: DataFrame,
    copy_path: str,
    key: Sequence[str],
    payload: Sequence[str],
    schema: str,
) -> DataFrame:
    """Peek: net changes not yet applied to the copy. Reading does not consume them."""
    start = applied_version(spark, copy_path, schema)
    end = changelog.agg(F.max(C.VERSION)).first()[0] or start
    return C.net_changes(changelog, key, payload, start, int(end))
