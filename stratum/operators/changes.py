"""Change feeds over changelogs and snapshots.

A changelog holds the key, the payload, ``_version`` and ``_action`` (``INSERT`` or
``DELETE``); an update is a DELETE of the old image and an INSERT of the new one in
the same version. Within a version a DELETE comes before an INSERT.

The state of a key at version ``v`` is its last record up to ``v``; the key is
present if that record is an INSERT. Repeated records therefore change nothing.
All feeds here are computed with one aggregation per key (``max_by``), which Spark
pre-aggregates on the map side, so a key that holds a large share of the records
does not land whole in one task.

A change feed has the payload, ``action`` and ``is_update``.

When a log breaks the one-change-per-version rule and holds two records of one
key with the same version and action, the record stored last wins: logs read with
``with_arrival`` carry their file position in ``_arrival``, the final tie-breaker. In
other logs the record with the greatest payload wins, NULL being lowest.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION = "_version"
ACTION = "_action"
INSERT = "INSERT"
DELETE = "DELETE"


ARRIVAL = "_arrival"


def with_arrival(log: DataFrame) -> DataFrame:
    """A changelog read from files, with each record's file and position in the file.

    Must be applied to the DataFrame returned by the reader, which exposes the
    file metadata.
    """
    return log.withColumn(ARRIVAL, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))


def record_order(version: str = VERSION, action: str = ACTION, arrival: bool = False) -> Column:
    """Sort key of changelog records: version, then DELETE before INSERT, then
    (with ``arrival``) the position the record was stored at."""
    parts = [F.col(version), F.when(F.col(action) == DELETE, 0).otherwise(1)]
    if arrival:
        parts.append(F.col(ARRIVAL))
    return F.struct(*parts)


def _order_of(log: DataFrame, version: str, action: str, payload: Sequence[str] = ()) -> Column:
    if ARRIVAL in log.columns:
        return record_order(version, action, True)
    return F.struct(record_order(version, action), *[F.col(c) for c in payload])


def _image(action: str, payload: Sequence[str]) -> Column:
    return F.struct(F.col(action).alias("action"), *[F.col(c).alias(c) for c in payload])


def state_at(
    log: DataFrame,
    key: Sequence[str],
    payload: Sequence[str],
    version: int,
    *,
    version_col: str = VERSION,
    action_col: str = ACTION,
) -> DataFrame:
    """Rows present at ``version``: per key, the payload of its last record if an INSERT."""
    last = (
        log.where(F.col(version_col) <= version)
        .groupBy(*key)
        .agg(F.max_by(_image(action_col, payload), _order_of(log, version_col, action_col, payload)).alias("_last"))
    )
    return last.where(F.col("_last.action") == INSERT).select(
        *key, *[F.col(f"_last.{c}").alias(c) for c in payload]
    )


def _same(old: Column, new: Column, payload: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [old[c].eqNullSafe(new[c]) for c in payload])


def _feed_rows(
    df: DataFrame,
    key: Sequence[str],
    payload: Sequence[str],
    old: Column,
    new: Column,
    old_present: Column,
    new_present: Column,
) -> DataFrame:
    """Turn per-key old and new images into DELETE / INSERT rows."""
    both = old_present & new_present
    changed = ~(both & _same(old, new, payload))
    delete = F.when(
        old_present & changed,
        F.struct(
            *[old[c].alias(c) for c in payload],
            F.lit(DELETE).alias("action"),
            new_present.alias("is_update"),
        ),
    )
    insert = F.when(
        new_present & changed,
        F.struct(
            *[new[c].alias(c) for c in payload],
            F.lit(INSERT).alias("action"),
            old_present.alias("is_update"),
        ),
    )
    rows = df.select(*key, F.explode(F.filter(F.array(delete, insert), lambda r: r.isNotNull())).alias("_r"))
    return rows.select(*key, *[F.col(f"_r.{c}").alias(c) for c in payload], "_r.action", "_r.is_update")


def net_changes(
    log: DataFrame,
    key: Sequence[str],
    payload: Sequence[str],
    start: int,
    end: int,
    *,
    version_col: str = VERSION,
    action_col: str = ACTION,
) -> DataFrame:
    """The net change from version ``start`` to ``end``, as a standard stream shows it.

    Per key: only in the new state, an INSERT; only in the old, a DELETE; in both
    with a different payload (NULL equals NULL), a DELETE of the old and an INSERT
    of the new image, both flagged ``is_update``. Old and new images come from one
    aggregation over the log, so there is no self-join.
    """
    order = _order_of(log, version_col, action_col, payload)
    img = _image(action_col, payload)
    per_key = (
        log.where(F.col(version_col) <= end)
        .groupBy(*key)
        .agg(
            F.max_by(img, F.when(F.col(version_col) <= start, order)).alias("_old"),
            F.max_by(img, order).alias("_new"),
            F.max(version_col).alias("_last_version"),
        )
        .where(F.col("_last_version") > start)
    )
    old, new = F.col("_old"), F.col("_new")
    return _feed_rows(
        per_key,
        key,
        payload,
        old,
        new,
        F.coalesce(old["action"] == INSERT, F.lit(False)),
        F.coalesce(new["action"] == INSERT, F.lit(False)),
    )


def snapshot_diff(old: DataFrame, new: DataFrame, key: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Inserts, deletes and update pairs between two snapshots keyed by ``key``."""
    o = old.select(*key, F.struct(*payload).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(*key, F.struct(*payload).alias("_new"), F.lit(True).alias("_in_new"))
    joined = o.join(n, list(key), "full_outer")
    return _feed_rows(
        joined,
        key,
        payload,
        F.col("_old"),
        F.col("_new"),
        F.coalesce(F.col("_in_old"), F.lit(False)),
        F.coalesce(F.col("_in_new"), F.lit(False)),
    )


def append_only(
    log: DataFrame,
    key: Sequence[str],
    start: int,
    end: int,
    *,
    version_col: str = VERSION,
    action_col: str = ACTION,
) -> DataFrame:
    """Original inserts in (``start``, ``end``]: INSERT records that are not the new
    image of an update, with their values as inserted. Repeated records count once.
    """
    window = log.drop(ARRIVAL).where((F.col(version_col) > start) & (F.col(version_col) <= end))
    inserts = window.where(F.col(action_col) == INSERT)
    deletes = window.where(F.col(action_col) == DELETE).select(*key, version_col)
    return inserts.join(deletes, [*key, version_col], "left_anti").drop(action_col).dropDuplicates()


def inserts_of(feed: DataFrame, payload_cols: Sequence[str]) -> DataFrame:
    """The INSERT records of a change feed (new images of updates included)."""
    return feed.where(F.col("action") == INSERT).select(*payload_cols)


def bag_copies_at(
    log: DataFrame, row_cols: Sequence[str], version: int, *, version_col: str = VERSION, action_col: str = ACTION
) -> DataFrame:
    """Copies of each distinct row of a keyless changelog at ``version``.

    Equal rows are separate copies: an INSERT adds one and a DELETE removes one.
    Rows whose count is not positive are absent. NULLs group together.
    """
    sign = F.when(F.col(action_col) == INSERT, 1).otherwise(-1)
    return (
        log.drop(ARRIVAL).where(F.col(version_col) <= version)
        .groupBy(*row_cols)
        .agg(F.sum(sign).alias("copies"))
        .where(F.col("copies") > 0)
    )


def bag_copies_between(
    log: DataFrame,
    row_cols: Sequence[str],
    start: int,
    end: int,
    *,
    version_col: str = VERSION,
    action_col: str = ACTION,
) -> DataFrame:
    """Copies of each distinct row of a keyless changelog at both versions: ``copies_old`` and
    ``copies_new``. Rows absent at both are left out. The log is read once."""
    sign = F.when(F.col(action_col) == INSERT, 1).otherwise(-1)
    per_row = (
        log.where(F.col(version_col) <= end)
        .groupBy(*row_cols)
        .agg(
            F.sum(F.when(F.col(version_col) <= start, sign).otherwise(0)).alias("_n_old"),
            F.sum(sign).alias("_n_new"),
        )
    )
    old = F.greatest(F.col("_n_old"), F.lit(0))
    new = F.greatest(F.col("_n_new"), F.lit(0))
    return per_row.select(*row_cols, old.alias("copies_old"), new.alias("copies_new")).where("copies_old > 0 or copies_new > 0")


def keyed_images(
    log: DataFrame, key: Sequence[str], payload: Sequence[str], start: int, end: int, *, version_col: str = VERSION, action_col: str = ACTION
) -> DataFrame:
    """Per key, its rows at both versions: ``old`` and ``new``, structs of the payload, NULL where
    the key is absent. Keys absent at both are left out. The log is read once."""
    order, image = _order_of(log, version_col, action_col, payload), _image(action_col, payload)
    last = log.where(F.col(version_col) <= end).groupBy(*key).agg(
        F.max_by(image, F.when(F.col(version_col) <= start, order)).alias("old"), F.max_by(image, order).alias("new")
    )
    present = {c: F.when(F.col(f"{c}.action") == INSERT, F.struct(*[F.col(f"{c}.{p}") for p in payload])).alias(c) for c in ("old", "new")}
    return last.select(*key, *present.values()).where("old is not null or new is not null")


def bag_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns one snapshot into another, for tables without a key.

    Equal rows are separate copies. Returns each distinct row whose number of copies differs, with
    ``action`` (``INSERT`` if ``new`` has more of it, ``DELETE`` if fewer) and ``copies``, the difference.
    NULLs are equal. Every copy counts 1 or -1, and tasks add these up before they are shuffled,
    so a row with very many copies is no more work than others.
    """
    cols = [F.col(f"`{c}`") for c in old.columns]
    signed = new.select(*cols, F.lit(1).alias("_sign")).unionAll(old.select(*cols, F.lit(-1).alias("_sign")))
    differ = signed.groupBy(*cols).agg(F.sum("_sign").alias("_n")).where("_n != 0")
    return differ.select(*cols, F.when(F.col("_n") > 0, INSERT).otherwise(DELETE).alias("action"), F.abs("_n").alias("copies"))


#: Parts that the rows of one key are dealt into where a keyed table meets a keyless one.
SALTS = 16


def join_view_changes(
    keyed_log: DataFrame,
    key: Sequence[str],
    keyed_payload: Sequence[str],
    bag_log: DataFrame,
    bag_cols: Sequence[str],
    bag_key: Sequence[str],
    start: int,
    end: int,
) -> DataFrame:
    """Net changes of the inner join of a keyed table and a keyless table.

    One aggregation of each log gives its rows at both versions. They meet in one join, which
    therefore knows how often a joined row stood in the view before, and how often it does now.
    The keyless rows of a key are dealt into ``SALTS`` parts, each joined with a copy of the
    keyed row, so a key with a large share of all rows is spread over tasks.

    Returns the joined columns and ``weight`` (positive: copies inserted;
    negative: copies deleted).
    """
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    keyed = keyed_images(keyed_log, key, keyed_payload, start, end).select(*key, "old", "new", salt)
    own = F.pmod(F.xxhash64(*bag_cols), F.lit(SALTS)).cast("int").alias("_part")
    bag = bag_copies_between(bag_log, bag_cols, start, end).select(*bag_cols, "copies_old", "copies_new", own)
    on = [keyed[a] == bag[b] for a, b in zip(key, bag_key)] + [F.col("_salt") == F.col("_part")]
    before, after = F.when(F.col("old").isNotNull(), -F.col("copies_old")), F.when(F.col("new").isNotNull(), F.col("copies_new"))
    before, after = F.coalesce(before, F.lit(0)), F.coalesce(after, F.lit(0))
    same = F.col("old").eqNullSafe(F.col("new"))
    # An unchanged keyed row gives one joined row, a changed one gives its old and its new one.
    images = F.when(same, F.array(F.struct(F.col("new").alias("row"), (before + after).alias("weight")))).otherwise(
        F.array(F.struct(F.col("old").alias("row"), before.alias("weight")), F.struct(F.col("new").alias("row"), after.alias("weight")))
    )
    joined = keyed.join(bag, reduce(lambda a, b: a & b, on)).select(*key, *bag_cols, F.explode(images).alias("_image"))
    rows = [F.col(f"_image.row.{c}").alias(c) for c in keyed_payload]
    return joined.where("_image.weight != 0").select(*key, *rows, *bag_cols, F.col("_image.weight").alias("weight"))
