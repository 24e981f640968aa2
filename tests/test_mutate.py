"""Table writes: update, delete, merge, conditional inserts and constraint reports."""

import pytest
from pyspark.sql import functions as F

from stratum.operators import mutate as M

MEMBERS = "id long, name string, fee long"


def _members(spark):
    return spark.createDataFrame([(1, "a", 0), (2, "b", 90), (3, "c", None), (4, "d", -5)], MEMBERS)


def test_update_reads_old_values_and_null_condition_keeps_row(spark):
    out = M.update_where(_members(spark), F.col("fee") > 0, {"fee": F.col("fee") + 15, "name": F.col("fee").cast("string")})
    assert sorted(map(tuple, out.collect()), key=lambda r: r[0]) == [
        (1, "a", 0), (2, "90", 105), (3, "c", None), (4, "d", -5)
    ]


def test_delete_keeps_rows_whose_condition_is_null(spark):
    out = M.delete_where(_members(spark), F.col("fee") > 50)
    assert sorted(r.id for r in out.collect()) == [1, 3, 4]


def test_merge_update_ignores_unmatched_and_repeated_source_keys(spark):
    src = spark.createDataFrame([(1,), (9,)], "id long")
    out = M.merge(_members(spark), src, ["id"], update={"fee": F.lit(90).cast("bigint")})
    assert sorted((r.id, r.fee) for r in out.collect()) == [(1, 90), (2, 90), (3, None), (4, -5)]


def test_merge_upsert_with_order_takes_the_latest_source_row(spark):
    src = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (7, "n", 1)], "id long, name string, seq long")
    out = M.merge(
        _members(spark).select("id", "name"), src, ["id"],
        update={"name": F.col("s.name")}, insert={"name": F.col("s.name")}, order_by=F.col("seq"),
    )
    assert sorted(map(tuple, out.collect())) == [(1, "y"), (2, "b"), (3, "c"), (4, "d"), (7, "n")]


def test_merge_without_order_rejects_repeated_source_keys(spark):
    src = spark.createDataFrame([(1, "x"), (1, "y")], "id long, name string")
    with pytest.raises(Exception):
        M.merge(_members(spark).select("id", "name"), src, ["id"], update={"name": F.col("s.name")}).collect()


def test_insert_new_keys_never_matches_null_parts_and_keeps_batch_duplicates(spark):
    target = spark.createDataFrame([("a", "1"), (None, "2")], "k1 string, k2 string")
    batch = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "1"), (None, "2")], "k1 string, k2 string")
    out = M.insert_new_keys(target, batch, ["k1", "k2"])
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("b", "1"), ("b", "1"), (None, "2")], key=str)


def test_violations_report_each_rule(spark):
    df = spark.createDataFrame([(1, "x" * 300, 5), (123456789, "ok", 1000), (None, None, None)], MEMBERS)
    out = M.violations(df, ["id"], {
        "id_null": F.col("id").isNull(),
        "name_length": F.length("name") > 255,
        "fee_digits": F.abs("fee") > 999,
    })
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "name_length"), (123456789, "fee_digits"), (None, "id_null")], key=str
    )


def test_key_violations_group_nulls_together(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", None), ("a", None), ("b", "2")], "t string, rv string")
    out = sorted(map(tuple, M.key_violations(df, ["t", "rv"]).collect()), key=str)
    assert out == sorted([("a", "1", "duplicate", 2), ("a", None, "null_key", 2)], key=str)
