"""Dates, timestamps with offsets, nanosecond text and calendar arithmetic.

Spark has wall-clock timestamps (``timestamp_ntz``) and instants (``timestamp``),
but no type that keeps a written offset and no nanoseconds. A timestamp with an
offset is therefore a struct of the written wall clock, the offset in minutes, the
instant, and the fraction digits as written. Every result here is computed from
explicit zones, never from the session zone, so a job gives the same answer
wherever it runs.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

# Day-month-year text with one- or two-digit day and month and a four-digit year.
DMY_TEXT = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
# Year-month-day text, zero padding optional.
YMD_LOOSE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Year-month-day text, zero padded.
YMD_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# ISO-like timestamp text: date, 'T' or space, time, up to nine fractional digits,
# then optionally Z or a +hh:mm / -hh:mm offset (a space before it is allowed).
OFFSET_TS_TEXT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]{1,9}))? ?(Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?$"
)

UTC = "UTC"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dmy_date(text: ColumnOrName) -> Column:
    """Day-month-year text (``4-12-1970``, ``18-04-2011``) as a date, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DMY_TEXT), F.try_to_date(t, "d-M-yyyy"))


def ymd_date(text: ColumnOrName, padded: bool = False) -> Column:
    """Year-month-day text as a date, else NULL; impossible days give NULL."""
    t = _col(text)
    return F.when(t.rlike(YMD_TEXT if padded else YMD_LOOSE_TEXT), F.try_to_date(t, "y-M-d"))


def offset_timestamp(text: ColumnOrName, default_zone: str) -> Column:
    """Parse ISO-like text with an optional offset into a struct.

    Fields: ``wall`` (the written wall clock, ``timestamp_ntz``, microseconds),
    ``zone`` (the written offset as ``+hh:mm``, or ``default_zone`` when none was
    written), ``offset_minutes``, ``utc_wall`` (the instant's UTC wall clock),
    ``instant`` (``timestamp``) and ``fraction`` (the nine-digit fraction as
    written). Text that does not parse gives NULL fields.

    No field sits inside a conditional, so Spark computes the shared parts (the
    match, the wall clock, the zone) once per row.
    """
    t = _col(text)

    def g(i: int) -> Column:
        return F.regexp_extract(t, OFFSET_TS_TEXT, i)

    def num(i: int) -> Column:
        return g(i).try_cast("int")

    frac = F.rpad(g(7), 9, "0")
    seconds = F.concat(g(6), F.lit("."), F.substring(frac, 1, 6)).try_cast("decimal(8,6)")
    wall = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), seconds)
    written = g(8)
    zone = F.when(wall.isNull(), F.lit(None).cast("string")).when(written == "", F.lit(default_zone)).when(
        written == "Z", F.lit("+00:00")
    ).otherwise(written)
    utc_wall = F.convert_timezone(zone, F.lit(UTC), wall)
    return F.struct(
        wall.alias("wall"),
        zone.alias("zone"),
        F.timestamp_diff("MINUTE", utc_wall, wall).cast("int").alias("offset_minutes"),
        utc_wall.alias("utc_wall"),
        F.try_make_timestamp(num(1), num(2), num(3), num(4), num(5), seconds, zone).alias("instant"),
        F.when(wall.isNotNull(), frac).alias("fraction"),
    )


def wall_in_zone(ts: Column, zone: str) -> Column:
    """Wall clock of a parsed offset timestamp as seen in ``zone``."""
    return F.convert_timezone(F.lit(UTC), F.lit(zone), ts["utc_wall"])


def offset_text(minutes: Column) -> Column:
    """An offset in minutes as ``+hh:mm`` or ``-hh:mm``."""
    a = F.abs(minutes)
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(
        sign,
        F.lpad((a / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((a % 60).cast("string"), 2, "0"),
    )


def nine_digit_text(wall: Column, fraction: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.fffffffff`` from a wall clock and nine fraction digits."""
    return F.concat(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), F.lit("."), fraction)


def offset_of_zone(ts: Column, zone: str) -> Column:
    """Offset in minutes of ``zone`` at the instant of a parsed offset timestamp."""
    return F.timestamp_diff("MINUTE", ts["utc_wall"], wall_in_zone(ts, zone)).cast("int")


def hour_in_zone(ts: Column, zone: str) -> Column:
    """Hour of the instant as seen in ``zone``."""
    return F.hour(wall_in_zone(ts, zone))


def shift_seconds(instant: Column, seconds: int) -> Column:
    """An instant moved by a number of seconds."""
    return instant + F.make_dt_interval(secs=F.lit(seconds))


def shift_months(d: Column, years: int = 0, months: int = 0) -> Column:
    """A date moved by calendar years and months; past a month's end gives its last day."""
    return F.add_months(d, years * 12 + months)


def days_between(start: Union[Column, str], end: Column) -> Column:
    """Signed days from ``start`` to ``end`` (later ``end`` is positive)."""
    s = F.lit(start).cast("date") if isinstance(start, str) else start
    return F.datediff(end, s)
