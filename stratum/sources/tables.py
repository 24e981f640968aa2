"""Writing and reading back Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing it, and read it back.

    Reading the written table cuts the lineage, so later steps start from storage
    and survive the loss of the executors that computed it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)
