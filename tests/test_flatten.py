"""Flatten: arrays, objects, positions, outer, paths, recursion, modes and siblings."""

import json

import pytest
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.operators.flatten import explode_array, flatten


def _docs(spark, *texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    return df.select("i", J.parse("s").alias("v"))


def test_arrays_of_one_two_and_three_elements_give_six_rows(spark):
    df = spark.createDataFrame(
        [(1, ["a"]), (2, ["b", "c"]), (3, ["d", "e", "f"])], "id int, certifications array<string>"
    )
    rows = flatten(df, "certifications").select("id", "f.index", J.text(F.col("f.value"))).collect()
    assert len(rows) == 6
    assert sorted((r[0], r[1]) for r in rows) == [(1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)]


def test_object_members_keep_keys_with_spaces(spark):
    df = spark.createDataFrame(
        [(1, {"cloud cert": "x"}), (2, {"a": "1", "b b": "2"})], "id int, certifications map<string,string>"
    )
    rows = flatten(df, "certifications").select("id", "f.key", "f.index", "f.path").collect()
    assert sorted((r[0], r[1]) for r in rows) == [(1, "cloud cert"), (2, "a"), (2, "b b")]
    assert all(r[2] is None for r in rows)
    assert sorted(r[3] for r in rows) == ["['b b']", "['cloud cert']", "a"]


def test_outer_keeps_parents_without_elements(spark):
    df = _docs(spark, '{"p":[1,2]}', '{"p":[]}', '{"p":null}', "{}", '{"p":7}')
    inner = flatten(df, J.get("v", "$.p")).count()
    outer = flatten(df, J.get("v", "$.p"), outer=True)
    assert inner == 2
    assert outer.count() == 6
    assert outer.where(F.col("f.value").isNull()).select("i").distinct().count() == 4


def test_path_is_relative_to_the_input(spark):
    df = _docs(spark, '{"java":{"associate":{"score":1},"issuer name":"B","levels":[1]}}', '{"python":{}}')
    rows = flatten(df, "v", path="java").select("i", "f.key", "f.path").collect()
    assert sorted((r[1], r[2]) for r in rows) == [
        ("associate", "java.associate"),
        ("issuer name", "java['issuer name']"),
        ("levels", "java.levels"),
    ]


def test_recursive_object_mode_emits_arrays_without_expanding_them(spark):
    df = _docs(spark, '{"a":{"b":{"c":1},"l":[{"x":1}]}}')
    paths = sorted(
        r[0] for r in flatten(df, "v", recursive=True, mode="object").select("f.path").collect()
    )
    assert paths == ["a", "a.b", "a.b.c", "a.l"]


def test_recursive_both_modes_reaches_every_descendant(spark):
    df = _docs(spark, '{"events":[{"v":{"A":1}}],"t":"x"}', "3", "truncated {")
    paths = sorted(r[0] for r in flatten(df, "v", recursive=True).select("f.path").collect())
    assert paths == ["events", "events[0]", "events[0].v", "events[0].v.A", "t"]


def test_array_mode_ignores_objects(spark):
    df = _docs(spark, '{"a":[1,[2]]}', "[[1,2],{\"k\":1}]")
    rows = flatten(df, "v", recursive=True, mode="array").select("i", "f.path").collect()
    assert sorted((r[0], r[1]) for r in rows) == [(1, "[0]"), (1, "[0][0]"), (1, "[0][1]"), (1, "[1]")]


def _walk(value, path=""):
    """Paths of all descendants, by plain recursion."""
    entries = value.items() if isinstance(value, dict) else enumerate(value) if isinstance(value, list) else ()
    for name, item in entries:
        at = f"{path}[{name}]" if isinstance(value, list) else f"{path}.{name}" if path else name
        yield at
        yield from _walk(item, at)


@pytest.mark.parametrize("depth", [6, 7, 60, 400])
def test_documents_of_any_depth(spark, depth):
    """A deep document is read to its end and leaves the others as they are."""
    document = [1, {"b": []}]
    for i in range(depth - 1):
        document = {"a": document, "n": i} if i % 2 else [i, document]
    texts = [json.dumps(document), '{"a":1,"b":[2,{}]}', "7"]
    rows = flatten(_docs(spark, *texts), "v", recursive=True).select("i", "f.path").collect()
    assert sorted(map(tuple, rows)) == sorted((i, path) for i, text in enumerate(texts) for path in _walk(json.loads(text)))


def test_modes_hold_at_any_depth(spark):
    df = _docs(spark, '{"a b":{"a":' * 20 + "[[1]]" + "}}" * 20, "[" * 30 + '{"k":[1]}' + "]" * 30)
    paths = {mode: flatten(df, "v", recursive=True, mode=mode, outer=True).select("i", "f.path").collect() for mode in ("object", "array")}
    for i, mode in enumerate(("object", "array")):
        found = {r["path"] for r in paths[mode] if r["i"] == i}
        assert len(found) == (40, 30)[i] and [r["path"] for r in paths[mode] if r["i"] != i] == [None]


def test_sibling_collections_cross_per_row_without_a_cartesian_product(spark):
    df = _docs(spark, '{"s":[1,2,3],"c":["x","y"]}', '{"s":[1],"c":[]}')
    out = flatten(flatten(df, J.get("v", "$.s"), alias="s"), J.get("v", "$.c"), alias="c")
    assert out.count() == 6
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan


def test_explode_array_positions(spark):
    df = _docs(spark, '{"a":["x","y"]}', '{"a":[]}')
    rows = explode_array(df, J.array_of("v", "$.a"), outer=True, pos="idx", value="e").select("i", "idx").collect()
    assert sorted((r[0], r[1] if r[1] is not None else -1) for r in rows) == [(0, 0), (0, 1), (1, -1)]
