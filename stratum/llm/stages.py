"""Jobs in stages, each written to the shared folder before the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratum.session import work_dir
from stratum.sources.tables import save_table

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new folder of the shared folder, read back.

    The shuffle files behind it are removed once it is written: nothing reads them again, and
    they would otherwise fill the executors' disks until the whole job ends.
    """
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        return save_table(df, work_dir(spark, name))
    finally:
        spark.conf.set(_CLEANUP, before)
