"""Spans found in texts: their Arrow form and the columns that summarise them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: kind, code-point range (end exclusive), the text there, and whether a plain pattern found it.
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string,plain:boolean>>"
_ARROW = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("plain", pa.bool_())]
    )
)

Span = tuple[str, int, int]


def span_column(
    text: Column, find: Callable[[str], tuple[Iterable[Span], Iterable[Span]]], kinds: tuple[str, ...]
) -> Column:
    """The spans of every text, ordered by start, kind (as listed in ``kinds``) and end.

    ``find`` returns the spans of the plain patterns and those that its method adds.
    A null text has no spans.
    """
    order = {k: i for i, k in enumerate(kinds)}

    def one(value: str) -> list[dict]:
        plain, added = find(value)
        plain = set(plain)
        found = sorted(plain | set(added), key=lambda s: (s[1], order[s[0]], s[2]))
        return [{"kind": k, "start": a, "end": b, "value": value[a:b], "plain": (k, a, b) in plain} for k, a, b in found]

    @F.arrow_udf(SPANS_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([one(t.as_py() or "") for t in texts], _ARROW)

    return spans(text)


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_and_digest(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """How many plain spans there are of each kind, their SHA-256, and all spans as text."""
    plain = F.filter(spans, lambda s: s["plain"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [*map(count, kinds), F.sha2(listed(plain), 256).alias("base_sha256"), listed(spans).alias("spans")]
