"""Flatten: turn the arrays and objects inside documents into rows.

``flatten`` adds one struct column per call with the fields

* ``key``   member name, NULL for array elements
* ``index`` element position (0-based), NULL for object members
* ``path``  location from the flattened input, e.g. ``events[0].v.ACHZ`` or
            ``java['issuer name']``
* ``value`` the member or element as a variant
* ``this``  the collection that was expanded

Each row's entries are computed with higher-order functions and expanded by a
single generator, so a call adds no shuffle and no join. Chaining calls with different
aliases gives the per-row cross product of sibling collections.

A recursive flatten goes down ``LEVELS`` levels at a time: every child emits itself followed by its own
descendants, in one expression. Collections that are still closed there are written to the
shared folder and are the next round's input. So the plan does not grow with the depth of the
documents, and only deep ones take part in further rounds.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.session import work_dir
from stratum.sources.tables import save_table

MODES = ("object", "array", "both")

# Member names that print as plain ``a.b`` path steps; others print as ``['a b']``.
PLAIN_NAME = r"^[A-Za-z0-9_]+$"

ENTRY_TYPE = "struct<key:string,index:int,path:string,value:variant,closed:boolean>"

#: Levels of a document that one round of a recursive flatten expands.
LEVELS = 6


def _member_path(parent: Column, name: Column) -> Column:
    plain = name.rlike(PLAIN_NAME)
    quoted = F.concat(F.lit("['"), name, F.lit("']"))
    dotted = F.when(parent == F.lit(""), name).otherwise(F.concat(parent, F.lit("."), name))
    return F.when(plain, dotted).otherwise(F.concat(parent, quoted))


def _element_path(parent: Column, i: Column) -> Column:
    return F.concat(parent, F.lit("["), i.cast("string"), F.lit("]"))


def _empty() -> Column:
    return F.array().cast(f"array<{ENTRY_TYPE}>")


def _is_open(value: Column, mode: str) -> Column:
    """Whether ``value`` is a collection that ``mode`` expands, and has entries."""
    sizes = [F.size(J.object_of(value))] * (mode != "array") + [F.size(J.array_of(value))] * (mode != "object")
    return F.coalesce(*[F.when(size >= 0, size) for size in sizes], F.lit(0)) > 0


def _children(parent_path: Column, value: Column, mode: str, last: bool) -> Column:
    """The entries one level below ``value`` (an empty array for scalars). On the ``last`` level of a
    round, ``closed`` marks collections left to expand."""
    parts = []

    def closed(entry: Column) -> Column:
        return (_is_open(entry, mode) if last else F.lit(False)).alias("closed")

    if mode in ("object", "both"):
        members = F.map_entries(J.object_of(value))
        parts.append(
            F.transform(
                members,
                lambda e: F.struct(
                    e["key"].alias("key"),
                    F.lit(None).cast("int").alias("index"),
                    _member_path(parent_path, e["key"]).alias("path"),
                    e["value"].alias("value"),
                    closed(e["value"]),
                ),
            )
        )
    if mode in ("array", "both"):
        parts.append(
            F.transform(
                J.array_of(value),
                lambda x, i: F.struct(
                    F.lit(None).cast("string").alias("key"),
                    i.alias("index"),
                    _element_path(parent_path, i).alias("path"),
                    x.alias("value"),
                    closed(x),
                ),
            )
        )
    return F.coalesce(*parts, _empty())


def _descendants(path: Column, value: Column, mode: str, depth: int) -> Column:
    """All entries below ``value`` to ``depth`` levels, each followed by its own
    descendants."""
    kids = _children(path, value, mode, depth == 1)
    if depth == 1:
        return kids
    return F.flatten(
        F.transform(kids, lambda c: F.concat(F.array(c), _descendants(c["path"], c["value"], mode, depth - 1)))
    )


def _reaches(value: Column, mode: str, levels: int) -> Column:
    """Whether a collection with entries lies ``levels`` levels below ``value``."""
    if not levels:
        return _is_open(value, mode)
    below = [F.map_values(J.object_of(value))] * (mode != "array") + [J.array_of(value)] * (mode != "object")
    return F.coalesce(F.exists(F.coalesce(*below), lambda item: _reaches(item, mode, levels - 1)), F.lit(False))


def _path_to_jsonpath(path: str) -> str:
    if path.startswith("$"):
        return path
    if path.startswith("["):
        return "$" + path
    return "$." + path


def flatten(
    df: DataFrame,
    input: Union[Column, str],
    *,
    path: str | None = None,
    outer: bool = False,
    recursive: bool = False,
    mode: str = "both",
    alias: str = "f",
) -> DataFrame:
    """Expand the collection in ``input`` (optionally at ``path``) into rows.

    ``input`` is a variant column, or a typed array, map or struct, which is
    converted to a variant. ``outer`` keeps rows whose collection is missing or
    empty, with NULL entry fields. ``recursive`` also emits every descendant,
    descending into objects, arrays or both as ``mode`` says, at any depth.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    src = F.col(input) if isinstance(input, str) else input
    if not _is_variant(df, src):
        src = F.to_variant_object(src)
    this = J.get(src, _path_to_jsonpath(path), "variant") if path else src
    names = [f"__{alias}_{part}" for part in ("this", "path", "value", "e")]
    this_col, path_col, value_col, entry = map(F.col, names)
    keep = [F.col(f"`{c}`") for c in df.columns]
    closed = df.select(*keep, this.alias(names[0]), F.lit(path or "").alias(names[1]), this.alias(names[2]))

    def expanded(rows: DataFrame, explode: Callable[[Column], Column]) -> DataFrame:
        entries = _descendants(path_col, value_col, mode, LEVELS) if recursive else _children(path_col, value_col, mode, False)
        return rows.select(*keep, this_col, explode(entries).alias(names[3]))

    rounds = [expanded(closed, F.explode_outer if outer else F.explode)]
    while recursive:
        deep = expanded(closed.where(_reaches(value_col, mode, LEVELS)), F.explode).where(entry["closed"])
        left = deep.select(*keep, this_col, entry["path"].alias(names[1]), entry["value"].alias(names[2]))
        closed = save_table(left, work_dir(df.sparkSession, "flatten"))
        if closed.isEmpty():
            break
        rounds.append(expanded(closed, F.explode))
    fields = F.struct(*[entry[c].alias(c) for c in ("key", "index", "path", "value")], this_col.alias("this"))
    return reduce(DataFrame.unionAll, rounds).select(*keep, fields.alias(alias))


def _is_variant(df: DataFrame, c: Column) -> bool:
    from pyspark.sql.types import VariantType

    return isinstance(df.select(c).schema.fields[0].dataType, VariantType)


def explode_array(
    df: DataFrame, array: Column, *, outer: bool = False, pos: str = "idx", value: str = "value"
) -> DataFrame:
    """One row per element of a typed or variant array, with its 0-based position."""
    if _is_variant(df, array):
        array = J.array_of(array)
    gen = F.posexplode_outer(array) if outer else F.posexplode(array)
    return df.select("*", gen.alias(pos, value))
