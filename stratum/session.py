"""Where jobs keep the tables and checkpoints they write.

Jobs write intermediate and output tables under the cluster's shared folder named by
``spark.checkpoint.dir``. Only a local session without that setting gets a temporary
folder of its own, so tests and notebooks run without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="stratum-")
    spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to this run of job ``name``."""
    return f"{shared_dir(spark)}/stratum/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, sf_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in the folder ``sf_dir``."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read the Parquet table ``name`` stored in the folder ``sf_dir``."""
    return spark.read.parquet(table_path(spark, sf_dir, name))
