"""Table writes as DataFrame transforms: update, delete, merge, conditional inserts
and constraint reports.

Plain Parquet tables cannot be updated in place, so each operation returns the
table's next state; the caller writes it to a new location. Every operation is one
projection or one join, planned by Catalyst like any other query.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on the rows where ``cond`` holds.

    All assignments read the old values, as in SQL. A NULL condition leaves the row
    unchanged.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.select(
        *[
            (F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c))
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove the rows where ``cond`` holds; a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    *,
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    order_by: Column | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on the key columns ``on``.

    ``update`` maps target columns to expressions over ``s.<col>`` (source) and
    ``t.<col>`` (target), applied to matched rows. ``insert`` maps target columns
    to expressions over ``s.<col>`` for source keys absent from the target; without
    it, unmatched source rows are ignored.

    A key repeated in the source must be resolved: with ``order_by`` the source row
    with the highest order wins; without it the merge fails, because the result
    would depend on row order.
    """
    src_cols = [c for c in source.columns if c not in on]
    if order_by is not None:
        src = source.groupBy(*on).agg(
            F.max_by(F.struct(*[F.col(c) for c in src_cols]), order_by).alias("_s")
        ).select(*on, *[F.col(f"_s.{c}").alias(c) for c in src_cols])
    else:
        counted = source.groupBy(*on).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.first(c).alias(c) for c in src_cols],
        )
        once = F.when(
            F.col("_n") > 1, F.raise_error(F.lit("merge: a key occurs more than once in the source"))
        ).otherwise(F.lit(True))
        src = counted.where(once).drop("_n")
    t = target.withColumn("_t_present", F.lit(True)).alias("t")
    s = src.withColumn("_s_present", F.lit(True)).alias("s")
    how = "full_outer" if insert else "left"
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in on])
    joined = t.join(s, cond, how)
    matched = F.coalesce(F.col("t._t_present"), F.lit(False)) & F.coalesce(F.col("s._s_present"), F.lit(False))
    only_source = F.col("t._t_present").isNull()
    out = []
    for c in target.columns:
        if c in on:
            value = F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")) if insert else F.col(f"t.{c}")
        else:
            value = F.col(f"t.{c}")
            if update and c in update:
                value = F.when(matched, update[c]).otherwise(value)
            if insert:
                value = F.when(only_source, insert.get(c, F.lit(None))).otherwise(value)
        out.append(value.alias(c))
    return joined.select(*out)


def insert_new_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key has no equal in ``target`` (NOT EXISTS).

    A NULL key part never matches, so such rows are always new. Rows of one batch
    are not checked against each other.
    """
    return batch.join(target.select(*keys), list(keys), "left_anti")


def insert_new_rows(target: DataFrame, batch: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` that differ from every ``target`` row in one of ``cols``.

    Equality is SQL equality, so a row with a NULL in any compared column is new.
    """
    return batch.join(target.select(*cols), list(cols), "left_anti")


def violations(df: DataFrame, key: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """One row per row and broken rule: the key columns and ``rule``.

    ``rules`` maps rule names to conditions that hold when a row breaks the rule;
    a NULL condition breaks nothing. All rules are checked in one pass.
    """
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return df.select(*key, F.explode(broken).alias("rule"))


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Primary-key report: keys held by more than one row, and keys with a NULL part.

    One row per key value: the key, ``problem`` (``duplicate`` or ``null_key``) and
    ``rows``. NULL parts group together; a key with a NULL part is reported as
    ``null_key`` only, whatever its count.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return counts.select(
        *key,
        F.when(has_null, F.lit("null_key")).when(F.col("rows") > 1, F.lit("duplicate")).alias("problem"),
        "rows",
    ).where(F.col("problem").isNotNull())


def conform(df: DataFrame, schema, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape rows for insertion into a table with ``schema`` (a StructType or DDL).

    Columns are matched by name; each is converted to the target type (variants
    and text through ``try_variant_get`` / ``try_cast``, an object cast to text
    gives its JSON). Target columns missing from ``df`` take their default from
    ``defaults`` or NULL.
    """
    from pyspark.sql.types import StructType, VariantType

    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    defaults = defaults or {}
    source_types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in schema.fields:
        if f.name in source_types:
            c = F.col(f.name)
            if isinstance(source_types[f.name], VariantType) and not isinstance(f.dataType, VariantType):
                c = F.try_variant_get(c, "$", f.dataType.simpleString())
            elif source_types[f.name] != f.dataType:
                c = c.try_cast(f.dataType)
        else:
            c = defaults.get(f.name, F.lit(None)).cast(f.dataType)
        out.append(c.alias(f.name))
    return df.select(*out)


def by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename ``df``'s columns to ``columns`` by position, as an INSERT without names does."""
    if len(df.columns) != len(columns):
        raise ValueError(f"expected {len(columns)} columns, got {len(df.columns)}")
    return df.toDF(*columns)
