"""Typed user functions registered for SQL.

Python functions run on Arrow batches (``arrow_udf``): values cross to Python as
whole columns, with exact 64-bit integers and NULLs kept as NULLs. Functions are
built inside factories so that they travel to the executors by value and need no
installed copy of this package there.
"""

from __future__ import annotations

from typing import Callable

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def make_add_one() -> Callable[[pa.Array], pa.Array]:
    """A function that adds one to each whole number; NULL stays NULL."""

    def add_one(values: pa.Array) -> pa.Array:
        import pyarrow.compute as pc

        return pc.add(values, 1)

    return add_one


def register_scalar(spark: SparkSession, name: str, fn, return_type: str):
    """Register an Arrow-batched Python function under ``name`` for SQL and code."""
    udf = F.arrow_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def register_add_one(spark: SparkSession, name: str = "add_one"):
    """Register ``add_one(long) -> long``."""
    return register_scalar(spark, name, make_add_one(), "long")
