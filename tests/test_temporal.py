"""Timestamps with offsets, zones, nanoseconds and calendar shifts."""

import datetime

from pyspark.sql import functions as F

from stratum.functions import temporal as T

LA, NY = "America/Los_Angeles", "America/New_York"


def _ts(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return df.select("i", T.offset_timestamp("s", LA).alias("ts")).orderBy("i")


def test_hours_by_type_and_zone_do_not_depend_on_the_session_zone(spark):
    texts = ("2024-01-01 16:00:00", "2024-01-02T16:00:00+00:00")
    expected = [(16, 16, 19, 16), (16, 8, 11, 16)]
    for zone in ("UTC", "Asia/Tokyo", LA):
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = _ts(spark, *texts).select(
            F.hour("ts.wall"), T.hour_in_zone(F.col("ts"), LA), T.hour_in_zone(F.col("ts"), NY), F.hour("ts.wall")
        ).collect()
        assert [tuple(r) for r in rows] == expected
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_instants_compare_across_offsets(spark):
    rows = _ts(spark, "2024-06-01T00:00:00Z", "2024-06-01T01:00:00+01:00", "2024-06-01T00:00:00-07:00").select(
        "ts.instant", "ts.offset_minutes"
    ).collect()
    assert rows[0][0] == rows[1][0] != rows[2][0]
    assert [r[1] for r in rows] == [0, 60, -420]


def test_nine_fraction_digits_survive(spark):
    r = _ts(spark, "2024-11-27T16:28:25.991182180-03:30").select(
        T.nine_digit_text(F.col("ts.wall"), F.col("ts.fraction")),
        T.offset_text(F.col("ts.offset_minutes")),
    ).first()
    assert tuple(r) == ("2024-11-27 16:28:25.991182180", "-03:30")


def test_unparsable_text_gives_null(spark):
    rows = _ts(spark, "2024-13-01T00:00:00Z", "not a time", None, "2024-02-30 10:00:00").collect()
    assert all(r.ts is None or all(v is None for v in r.ts) for r in rows)


def test_calendar_shifts_clamp_to_month_end(spark):
    df = spark.createDataFrame([(datetime.date(2018, 4, 30),), (datetime.date(2018, 8, 31),)], "d date")
    rows = df.select(T.shift_months(F.col("d"), years=-1, months=-2), T.shift_months(F.col("d"), months=6)).collect()
    assert rows[0][0] == datetime.date(2017, 2, 28)
    assert rows[1][1] == datetime.date(2019, 2, 28)


def test_day_first_and_loose_year_first_dates(spark):
    df = spark.createDataFrame([("4-12-1970", "2017-9-22"), ("31-02-2011", "2017-02-30"), ("1984-03-24", "x")], "a string, b string")
    rows = df.select(T.dmy_date("a"), T.ymd_date("b")).collect()
    assert tuple(rows[0]) == (datetime.date(1970, 12, 4), datetime.date(2017, 9, 22))
    assert tuple(rows[1]) == (None, None)
    assert tuple(rows[2]) == (None, None)
