"""Consumer offsets of change feeds, kept as a small table on shared storage.

A consumer reads the changes after its committed version. Reading leaves the offset
alone; only ``commit`` advances it, so a failed consumer reads the same changes again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class ConsumerOffset:
    """The committed version of one consumer, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, start: int = 0):
        self.spark = spark
        self.path = path
        self.start = start

    def get(self) -> int:
        """The last committed version (``start`` before the first commit)."""
        try:
            row = self.spark.read.json(self.path).agg(F.max("version").alias("v")).first()
        except AnalysisException:
            return self.start
        return self.start if row is None or row["v"] is None else int(row["v"])

    def commit(self, version: int) -> None:
        """Record that every change up to ``version`` has been consumed."""
        df = self.spark.createDataFrame([(int(version),)], "version long")
        df.coalesce(1).write.mode("append").json(self.path)
