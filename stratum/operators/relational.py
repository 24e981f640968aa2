"""Relational building blocks that the jobs share: top-N per group and ordered arrays."""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.functions import json as J

ColumnOrName = Union[Column, str]


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order_by``, numbered from 1.

    The ``row_number() <= n`` filter is planned as a window group limit, which also
    cuts each group to ``n`` rows before the shuffle, so a group holding a large
    share of the rows sends only ``n`` rows per map task over the network.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def ordered_array(order: Column, value: Column) -> Column:
    """Aggregate: the group's ``value``s as an array sorted by ``order``.

    Only for groups whose size is already bounded, such as the output of
    ``top_n_per_group``.
    """
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("o"), value.alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def any_true(cond: Column) -> Column:
    """Aggregate: whether any row meets ``cond``; never NULL, even for NULL inputs."""
    return F.coalesce(F.bool_or(F.coalesce(cond, F.lit(False))), F.lit(False))


def values(spark, rows, n_columns: int | None = None) -> DataFrame:
    """Literal rows as a relation with positional names ``column1``, ``column2``, ..."""
    rows = [tuple(r) for r in rows]
    n = n_columns or (len(rows[0]) if rows else 0)
    return spark.createDataFrame(rows).toDF(*[f"column{i + 1}" for i in range(n)])


def generate_ids(spark, n: int, partitions: int | None = None) -> DataFrame:
    """``n`` rows, each with a random 36-character UUID, generated in parallel.

    UUIDs are random on every evaluation; write the result before reusing it.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    return spark.range(0, n, 1, parts).select(F.expr("uuid()").alias("id"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, also for rows holding variants, which Spark cannot compare.

    Variant columns are compared through their canonical text; of equal documents, one is kept.
    """
    from pyspark.sql.types import VariantType

    variants = [f.name for f in df.schema.fields if isinstance(f.dataType, VariantType)]
    if not variants:
        return df.distinct()
    keys = [J.canonical(f"`{c}`").alias(f"_{i}") if c in variants else F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(df.columns)]
    rows = df.select(*keys, F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"))
    return rows.groupBy(*[f"_{i}" for i in range(len(keys))]).agg(F.first("_row").alias("_row")).select("_row.*")
