"""Property tests: merge and conditional inserts against plain Python on random rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratum.operators import mutate as M

IDS = st.integers(0, 8)
NAMES = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.dictionaries(IDS, NAMES, max_size=6),
    st.lists(st.tuples(IDS, NAMES, st.integers(0, 50)), max_size=10, unique_by=lambda t: (t[0], t[2])),
)
def test_upsert_equals_dict_update(spark, target, source):
    t = spark.createDataFrame(list(target.items()) or [(0, None)], "id long, name string")
    if not target:
        t = t.where(F.lit(False))
    s = spark.createDataFrame(source or [(0, None, 0)], "id long, name string, seq long")
    if not source:
        s = s.where(F.lit(False))
    out = M.merge(t, s, ["id"], update={"name": F.col("s.name")}, insert={"name": F.col("s.name")}, order_by=F.col("seq"))
    want = dict(target)
    for i, n, _ in sorted(source, key=lambda r: r[2]):
        want[i] = n
    assert sorted(map(tuple, out.collect()), key=str) == sorted(want.items(), key=str)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, NAMES), max_size=8), st.lists(st.tuples(NAMES, NAMES), max_size=8))
def test_insert_new_keys_equals_not_exists(spark, target, batch):
    schema = "k1 string, k2 string"
    t = spark.createDataFrame(target or [("x", "x")], schema)
    if not target:
        t = t.where(F.lit(False))
    b = spark.createDataFrame(batch or [("x", "x")], schema)
    if not batch:
        b = b.where(F.lit(False))
    got = sorted(map(tuple, M.insert_new_keys(t, b, ["k1", "k2"]).collect()), key=str)
    keys = {r for r in target if None not in r}
    want = sorted((r for r in batch if None in r or r not in keys), key=str)
    assert got == want
