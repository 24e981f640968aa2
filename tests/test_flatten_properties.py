"""Property test: recursive flatten equals a plain traversal on random documents."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.operators.flatten import flatten

KEYS = st.sampled_from(["a", "b_1", "C", "x y", "k-1", "ü"])
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-1000, 1000), st.text("abc ", max_size=3))
DOCS = st.recursive(
    SCALARS,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(KEYS, inner, max_size=3)),
    max_leaves=12,
)


def _walk(v, base, mode):
    children = []
    if isinstance(v, dict) and mode in ("object", "both"):
        for k, x in v.items():
            p = (f"{base}.{k}" if base else k) if re.fullmatch(r"[A-Za-z0-9_]+", k) else f"{base}['{k}']"
            children.append((p, k, None, x))
    if isinstance(v, list) and mode in ("array", "both"):
        children = [(f"{base}[{i}]", None, i, x) for i, x in enumerate(v)]
    for p, k, i, x in children:
        yield p, k, i, json.dumps(x, sort_keys=True)
        yield from _walk(x, p, mode)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DOCS, min_size=1, max_size=15), st.sampled_from(["both", "object", "array"]))
def test_recursive_flatten_equals_a_traversal(spark, docs, mode):
    rows = [(i, json.dumps(d)) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "i int, s string").select("i", J.parse("s").alias("v"))
    out = flatten(df, "v", recursive=True, mode=mode).select(
        "i", "f.path", "f.key", "f.index", J.json_text(F.col("f.value")).alias("value")
    )
    got = sorted((r.i, r.path, r.key, r["index"], json.dumps(json.loads(r.value), sort_keys=True)) for r in out.collect())
    want = sorted((i, *e) for i, d in enumerate(docs) for e in _walk(d, "", mode))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    assert [g[4] for g in got] == [w[4] for w in want]
