"""Reading JSON documents with variants: lenient parsing, paths, casts, odd values."""

from pyspark.sql import functions as F

from stratum.functions import json as J


def _docs(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")


def test_lenient_parse_accepts_leading_zeros_and_strict_does_not(spark):
    df = _docs(spark, '{"a":0123}', '{"a":1}', "truncated {", "", None)
    rows = df.select(
        "i",
        J.parse("s").isNotNull().alias("lenient"),
        J.parse("s", lenient=False).isNotNull().alias("strict"),
        J.whole(J.parse("s"), "$.a").alias("a"),
    ).orderBy("i").collect()
    assert [(r.lenient, r.strict, r.a) for r in rows] == [
        (True, False, 123),
        (True, True, 1),
        (False, False, None),
        (False, False, None),
        (False, False, None),
    ]


def test_whole_numbers_round_half_up_and_accept_text(spark):
    df = _docs(spark, '{"n":3.5,"t":"3.5","m":-2.5,"x":"abc","big":8067652211589,"sp":" 12 "}')
    v = J.parse("s")
    r = df.select(
        J.whole(v, "$.n"), J.whole(v, "$.t"), J.whole(v, "$.m"), J.whole(v, "$.x"),
        J.whole(v, "$.big"), J.whole(v, "$.sp"), J.whole(v, "$.missing"),
    ).first()
    assert tuple(r) == (4, 4, -3, None, 8067652211589, 12, None)


def test_whole_strict_rejects_fractions(spark):
    df = _docs(spark, '{"id":" 100000"}', '{"id":7}', '{"id":"7.5"}', '{"id":"x"}', "{}")
    got = [r[0] for r in df.orderBy("i").select(J.whole_strict(J.parse("s"), "$.id")).collect()]
    assert got == [100000, 7, None, None, None]


def test_absent_member_differs_from_json_null(spark):
    df = _docs(spark, '{"a":null}', "{}")
    rows = df.orderBy("i").select(J.is_absent(J.parse("s"), "$.a"), J.is_json_null(J.parse("s"), "$.a")).collect()
    assert [tuple(r) for r in rows] == [(False, True), (True, False)]


def test_text_keeps_strings_and_renders_other_values_as_json(spark):
    df = _docs(spark, '{"s":"x","n":3.2,"o":{"b":1,"a":[1,"y"]},"z":null}')
    v = J.parse("s")
    r = df.select(J.text(v, "$.s"), J.text(v, "$.n"), J.text(v, "$.o"), J.text(v, "$.z")).first()
    assert tuple(r) == ("x", "3.2", '{"a":[1,"y"],"b":1}', None)


def test_canonical_text_ignores_key_order_and_spacing(spark):
    df = _docs(spark, '{"b": 1, "a": [1.0, 2]}', '{"a":[1,2],"b":1}', '{"a":[1,2],"b":"1"}')
    got = [r[0] for r in df.orderBy("i").select(J.canonical(J.parse("s"))).collect()]
    assert got[0] == got[1] != got[2]


def test_sizes_positions_and_plucks(spark):
    df = _docs(spark, '{"a":[{"y":1},{"y":"2.5"},{}]}', '{"a":[]}', '{"a":{"y":1}}', "{}")
    v = J.parse("s")
    rows = df.orderBy("i").select(
        J.size_of(v, "$.a"), J.pluck(v, "$.a", "$.y", "decimal(38,0)"), J.text(v, "$.a[5].y")
    ).collect()
    assert rows[0][0] == 3 and [x if x is None else int(x) for x in rows[0][1]] == [1, 3, None]
    assert rows[1][0] == 0 and rows[1][1] == []
    assert rows[2][0] is None and rows[2][1] is None
    assert rows[3][0] is None and rows[0][2] is None


def test_to_array_and_null_safe_contains(spark):
    df = _docs(spark, "[1,null]", "5", None)
    v = J.parse("s")
    rows = df.orderBy("i").select(
        F.size(J.to_array(v)).alias("n"),
        J.contains(F.array(F.lit(1), F.lit(None).cast("int")), F.lit(2)).alias("miss"),
    ).collect()
    assert [r.n for r in rows] == [2, 1, None]
    assert all(r.miss is False for r in rows)


def test_object_json_omits_nulls_and_nests_documents(spark):
    df = spark.createDataFrame([(1, None, '{"k":[1,2]}')], "a int, b string, d string")
    out = df.select(J.object_json(F.col("a"), F.col("b"), J.parse("d").alias("d"))).first()[0]
    assert out == '{"a":1,"d":{"k":[1,2]}}'


def test_canonical_numbers_compare_by_value_and_texts_exactly(spark):
    same = ['{"a":[1,10.5]}', '{"a":[1.0,10.50]}', '{"a":[1e0,105e-1]}']
    other = ['{"a":["1.0",10.5]}', '{"a":["1",10.5]}', '{"a":["\\"1.0",10.5]}']
    df = spark.createDataFrame(list(enumerate(same + other)), "i int, s string").orderBy("i")
    got = [r[0] for r in df.select(J.canonical(J.parse("s"))).collect()]
    assert len(set(got[:3])) == 1 and len(set(got)) == 4
