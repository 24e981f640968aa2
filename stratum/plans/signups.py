"""Sign-up dates: day shifts, calendar shifts and distance from the trial end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.temporal import days_between, shift_months
from stratum.session import read_table

# Date the trial period ends.
TRIAL_END = "2018-08-15"


def date_shifts(signups: DataFrame, months: int = 6) -> DataFrame:
    """Per dated sign-up: +90 days, -1 year 2 months, +``months`` months, and the
    signed days from the trial end. Calendar shifts past a month's end take its last day."""
    dt = F.col("dt")
    return signups.where(dt.isNotNull()).select(
        "id",
        "dt",
        F.date_add(dt, 90).alias("plus_90_days"),
        shift_months(dt, years=-1, months=-2).alias("minus_1y2m"),
        shift_months(dt, months=months).alias("plus_m_months"),
        days_between(TRIAL_END, dt).alias("days_from_trial_end"),
    )


def signup_date_shifts(spark: SparkSession, sf_dir: str, months: int = 6) -> DataFrame:
    """Sign-up dates shifted by days and calendar months."""
    return date_shifts(read_table(spark, sf_dir, "signups"), months)
