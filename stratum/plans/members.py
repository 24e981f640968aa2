"""Members: change feeds of the members changelog, consuming reads, merges, updates,
deletes, constraint checks, a registered function and a lateral join.

The members table is kept as a changelog (``member_log``); its state at a version is
derived with one aggregation per id. Jobs that change the table write its next state
as a new table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.functions.temporal import days_between
from stratum.functions.udfs import register_add_one
from stratum.operators import changes as C
from stratum.operators.mutate import delete_where, merge, update_where, violations
from stratum.streaming import jobs
from stratum.session import read_table, work_dir
from stratum.sources.tables import save_table
from stratum.streaming.offsets import ConsumerOffset

KEY = ["id"]
PAYLOAD = ["name", "fee"]
CURRENT = 60

# Trial rules: members who signed up more than TRIAL_DAYS days before TRIAL_END
# are charged TRIAL_FEE; paying members later get RAISE added.
TRIAL_END = "2018-08-15"
TRIAL_DAYS = 30
TRIAL_FEE = 90
RAISE = 15

# Declared column limits of the members table.
ID_DIGITS = 8
NAME_MAX_CHARS = 255
FEE_DIGITS = 3


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "member_log")


def members_at(log: DataFrame, version: int = CURRENT) -> DataFrame:
    """The members table (id, name, fee) at ``version``."""
    return C.state_at(log, KEY, PAYLOAD, version)


def net(log: DataFrame, start: int, end: int) -> DataFrame:
    """Net change of the members table from ``start`` to ``end``."""
    return C.net_changes(log, KEY, PAYLOAD, start, end)


def member_changes_net(spark: SparkSession, sf_dir: str, start: int = 30, end: int = 60) -> DataFrame:
    """The standard change stream of members between two versions."""
    return net(_log(spark, sf_dir), start, end)


def member_snapshot_diff(spark: SparkSession, sf_dir: str, start: int = 30, end: int = 60) -> DataFrame:
    """Inserts, deletes and update pairs between two written snapshots, keyed by id."""
    log = _log(spark, sf_dir)
    base = work_dir(spark, "member_snapshots")
    old = save_table(members_at(log, start), f"{base}/members_v{start}")
    new = save_table(members_at(log, end), f"{base}/members_v{end}")
    return C.snapshot_diff(old, new, KEY, PAYLOAD)


class MemberChangeReader:
    """A consumer of the members change stream with a committed offset.

    ``read(pin)`` returns the changes from the offset up to ``pin`` and leaves the
    offset alone; ``commit(pin)`` advances it. Changes after ``pin`` wait for the
    next read, as inside a transaction pinned at its start.
    """

    def __init__(self, spark: SparkSession, log: DataFrame, offsets_path: str, start: int = 0):
        self.log = log
        self.offset = ConsumerOffset(spark, offsets_path, start)

    def read(self, pin: int) -> DataFrame:
        """Net changes from the committed offset to ``pin``; the offset stays."""
        return net(self.log, self.offset.get(), pin)

    def commit(self, pin: int) -> None:
        """Advance the committed offset to ``pin``."""
        self.offset.commit(pin)


def pinned_read(reader: MemberChangeReader, pin: int, path: str) -> DataFrame:
    """One transaction: write the changes up to ``pin`` to ``path``, then commit the offset.

    If the write fails, the offset stays and the next read returns the same changes.
    """
    rows = save_table(reader.read(pin), path)
    reader.commit(pin)
    return rows


def member_changes_pinned(
    spark: SparkSession, sf_dir: str, offset: int = 40, pin: int = 50
) -> DataFrame:
    """The read of a transaction pinned at ``pin`` by a consumer at ``offset``."""
    reader = MemberChangeReader(spark, _log(spark, sf_dir), work_dir(spark, "member_offsets"), start=offset)
    return pinned_read(reader, pin, f"{work_dir(spark, 'member_changes')}/read_to={pin}")


def member_changes_two_consumers(
    spark: SparkSession, sf_dir: str, paces: tuple[tuple[str, tuple[int, ...]], ...] = (("fast", (10, 20, 30, 40, 50, 60)), ("slow", (30, 60)))
) -> DataFrame:
    """What two consumers of the change stream see, each reading at its own pace from its own offset."""
    log, base = _log(spark, sf_dir), work_dir(spark, "member_consumers")
    for consumer, pins in paces:
        reader = MemberChangeReader(spark, log, f"{base}/offsets/{consumer}")
        for pin in pins:
            pinned_read(reader, pin, f"{base}/seen/consumer={consumer}/read_to={pin}")
    seen = spark.read.parquet(f"{base}/seen")
    return seen.select("consumer", F.col("read_to").cast("long").alias("read_to"), "id", "name", "fee", "action", "is_update")


def history(log: DataFrame) -> DataFrame:
    """Which values each member had, from which version to which.

    A version's records are settled first, so a window holds at most one row per version
    of a member. A stretch ends with other values or a removal; the current one is open.
    """
    present = F.max(F.when(F.col("_action") == C.INSERT, F.struct(*PAYLOAD)))
    settled = log.groupBy("id", "_version").agg(present.alias("now"))
    order = Window.partitionBy("id").orderBy("_version")
    changed = settled.withColumn("before", F.lag("now").over(order)).where(~F.col("now").eqNullSafe(F.col("before")))
    ended = changed.withColumn("valid_to", F.lead("_version").over(order)).where("now is not null")
    return ended.select("id", "now.name", "now.fee", F.col("_version").alias("valid_from"), "valid_to")


def member_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The history table of all members, written and read back."""
    return save_table(history(_log(spark, sf_dir)), f"{work_dir(spark, 'member_history')}/members")


def member_changes_append_only(spark: SparkSession, sf_dir: str, start: int = 0, end: int = 60) -> DataFrame:
    """The append-only change stream: original inserts only."""
    return C.append_only(_log(spark, sf_dir), KEY, start, end).select("id", "name", "fee", "_version")


def apply_inserts(
    spark: SparkSession, reader: MemberChangeReader, prod_path: str, pin: int
) -> None:
    """One consuming read: append the feed's INSERT rows to the production table.

    The rows go to a folder named after the read's end version, so a repeated read
    rewrites the same rows; the offset is committed only after the write.
    """
    start = reader.offset.get()
    if pin <= start:
        return
    rows = C.inserts_of(reader.read(pin), ["id", "name", "fee"])
    rows.write.mode("overwrite").parquet(f"{prod_path}/read_to={pin}")
    reader.commit(pin)


def members_prod_apply_inserts(
    spark: SparkSession, sf_dir: str, reads: tuple[int, ...] = (30, 60)
) -> DataFrame:
    """members_prod after consuming reads that each append the feed's inserts."""
    base = work_dir(spark, "members_prod")
    reader = MemberChangeReader(spark, _log(spark, sf_dir), f"{base}/_offsets")
    for pin in reads:
        apply_inserts(spark, reader, f"{base}/members_prod", pin)
    return spark.read.parquet(f"{base}/members_prod").select("id", "name", "fee")


def trial_merge(members: DataFrame, signups: DataFrame) -> DataFrame:
    """Charge the trial fee to members with a sign-up long enough before the trial end."""
    qualifying = (
        signups.where(days_between(TRIAL_END, F.col("dt")) < -TRIAL_DAYS).select("id").distinct()
    )
    return merge(members, qualifying, KEY, update={"fee": F.lit(TRIAL_FEE).cast("bigint")})


def member_fee_trial_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The members table after the trial-fee merge."""
    base = work_dir(spark, "members_trial")
    members = save_table(members_at(_log(spark, sf_dir)), f"{base}/members_v0")
    merged = trial_merge(members, read_table(spark, sf_dir, "signups"))
    return save_table(merged, f"{base}/members_v1")


def fee_raise(members: DataFrame) -> DataFrame:
    """Every paying member's fee raised by ``RAISE``."""
    return update_where(members, F.col("fee") > 0, {"fee": F.col("fee") + RAISE})


def member_fee_raise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The members table after the trial merge and the fee raise."""
    merged = member_fee_trial_merge(spark, sf_dir)
    base = work_dir(spark, "members_raise")
    return save_table(fee_raise(merged), f"{base}/members_v2")


def member_delete_where(spark: SparkSession, sf_dir: str, threshold: int = 500) -> DataFrame:
    """The members table without members whose fee exceeds ``threshold``."""
    base = work_dir(spark, "members_delete")
    remaining = delete_where(members_at(_log(spark, sf_dir)), F.col("fee") > threshold)
    return save_table(remaining, f"{base}/members_v1")


def _digits_exceed(c: Column, digits: int) -> Column:
    return F.abs(c) >= 10**digits


def constraint_violations(members: DataFrame) -> DataFrame:
    """Rows that break the declared constraints, one row per row and rule."""
    return violations(
        members,
        KEY,
        {
            "id_null": F.col("id").isNull(),
            "id_digits": _digits_exceed(F.col("id"), ID_DIGITS),
            "name_length": F.char_length("name") > NAME_MAX_CHARS,
            "fee_digits": _digits_exceed(F.col("fee"), FEE_DIGITS),
        },
    )


def member_constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report members that break the declared, unenforced constraints."""
    return constraint_violations(members_at(_log(spark, sf_dir)))


def fee_add_one_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the registered ``add_one`` function to every current member's fee, in SQL."""
    register_add_one(spark, "add_one")
    members_at(_log(spark, sf_dir)).createOrReplaceTempView("members")
    return spark.sql("SELECT id, add_one(fee) AS fee_plus_one FROM members")


def signup_lateral(members: DataFrame, signups: DataFrame) -> DataFrame:
    """Each member joined to its sign-ups through a correlated lateral subquery."""
    m = members.alias("m")
    sub = signups.alias("s").where(F.col("s.id") == F.col("m.id").outer()).select(F.col("s.dt").alias("dt"))
    return m.lateralJoin(sub, how="inner").select("m.id", "m.name", "m.fee", "dt")


def member_signup_lateral(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current members with each of their sign-ups."""
    return signup_lateral(members_at(_log(spark, sf_dir)), read_table(spark, sf_dir, "signups"))


def context_view_changes_of(
    log: DataFrame,
    start: int,
    end: int,
    reader: Column | None = None,
    read_at: Column | None = None,
) -> DataFrame:
    """Changes of a view of (id, name) that stamps the reader and the read time.

    Changes are computed on the projected columns first and stamped afterwards, so
    a fee change or the clock never shows up as a change. ``reader`` and ``read_at``
    default to the current user and time of the read.
    """
    feed = C.net_changes(log, KEY, ["name"], start, end)
    return feed.select(
        "id",
        "name",
        "action",
        (reader if reader is not None else F.current_user()).alias("reader"),
        (read_at if read_at is not None else F.current_timestamp()).alias("read_at"),
    )


def context_view_changes(spark: SparkSession, sf_dir: str, start: int = 0, end: int = 60) -> DataFrame:
    """Change stream of the stamped members view from ``start`` to ``end``."""
    return context_view_changes_of(_log(spark, sf_dir), start, end)


COPY_SCHEMA = "id long, name string, fee long, _action string, _version long"


def start_member_copy(stream: DataFrame, copy_path: str, checkpoint: str, trigger=None):
    """Consumer that applies the members changelog stream to a downstream copy."""
    return jobs.start_changelog_copy(stream, KEY, PAYLOAD, copy_path, checkpoint, trigger)


def member_copy(spark: SparkSession, copy_path: str) -> DataFrame:
    """The downstream copy of members."""
    return jobs.changelog_copy(spark, copy_path, KEY, PAYLOAD, COPY_SCHEMA)


def member_pending(spark: SparkSession, log: DataFrame, copy_path: str) -> DataFrame:
    """Peek at the changes not yet applied to the copy, without consuming them."""
    return jobs.pending_changes(spark, log, copy_path, KEY, PAYLOAD, COPY_SCHEMA)
