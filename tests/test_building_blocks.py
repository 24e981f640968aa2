"""Small building blocks: literal rows, generated ids, variant-safe distinct,
conforming rows to a table, positional inserts and in-place scans."""

import re

import pytest
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.operators import mutate as M
from stratum.operators import relational as R
from stratum.sources.tables import append_table, save_table


def test_values_use_positional_names(spark):
    df = R.values(spark, [(1, "a"), (2, "b")])
    assert df.columns == ["column1", "column2"] and df.count() == 2


def test_generated_ids_are_unique_uuids(spark):
    ids = [r.id for r in R.generate_ids(spark, 2000, partitions=4).collect()]
    assert len(ids) == len(set(ids)) == 2000
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i) for i in ids)


def test_distinct_rows_with_variants(spark):
    df = spark.createDataFrame([(1, '{"a":1,"b":2}'), (1, '{"b":2, "a":1.0}'), (1, '{"a":2}')], "k int, s string")
    out = R.distinct_rows(df.select("k", J.parse("s").alias("v")))
    assert out.count() == 2


def test_conform_casts_fills_defaults_and_keeps_json_text(spark):
    df = spark.createDataFrame([('{"n":"35","o":{"x":1}}',)], "s string").select(J.parse("s").alias("v"))
    df = df.select(J.get("v", "$.n").alias("n"), J.get("v", "$.o").alias("o"))
    out = M.conform(df, "n decimal(38,0), o string, kind string", {"kind": F.lit("Residential")}).first()
    assert (int(out.n), out.o, out.kind) == (35, '{"x":1}', "Residential")


def test_positional_insert_and_append(spark, scratch):
    target = save_table(spark.createDataFrame([(1, "a")], "id long, name string"), f"{scratch}/t")
    append_table(M.by_position(spark.createDataFrame([(2, "b")], "x long, y string"), target.columns), f"{scratch}/t")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        M.by_position(spark.createDataFrame([(1,)], "x long"), ["id", "name"])


def test_landing_ids_are_stable_and_unique(spark, small):
    from stratum.plans import documents

    df = documents.landing_row_ids(spark, small)
    first = sorted(map(tuple, df.collect()))
    assert first == sorted(map(tuple, df.collect()))
    assert len({r[0] for r in first}) == len(first) == spark.read.parquet(f"{small}/staging_docs.parquet").count()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_exported_arrays_read_back_equal(spark, scratch, compression):
    from stratum.sources import export as X

    readings = spark.range(40).select(
        F.col("id").alias("sensor"),
        F.when(F.col("id") % 3 > 0, F.sequence(F.lit(1), F.col("id") % 3)).otherwise(F.array().cast("array<bigint>")).alias("levels"),
        F.when(F.col("id") % 5 > 0, F.array(F.lit("é \"q\""), F.col("id").cast("string"))).alias("notes"),
    )
    X.unload_json(readings, J.parse(J.object_json(*map(F.col, readings.columns))), f"{scratch}/readings", compression)
    back = X.read_json_lines(spark, f"{scratch}/readings").select(F.from_json("doc", readings.schema).alias("r")).select("r.*")
    assert back.exceptAll(readings).isEmpty() and back.count() == 40


def test_csv_export_round_trips_text_and_microseconds(spark, scratch):
    import datetime

    from stratum.sources import export as X

    # Rows made up for the test, with quotes, separators and line breaks in text.
    t = datetime.datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [(1, t, 'a "quoted", text'), (2, t, "two\nlines"), (3, None, None)]
    df = spark.createDataFrame(rows, "seq long, at timestamp_ntz, var string")
    for compression in (None, "gzip"):
        out = f"{scratch}/csv_{compression}"
        X.unload_csv(df, out, compression)
        back = sorted(map(tuple, X.read_csv(spark, out, "seq long, at timestamp_ntz, var string").collect()), key=str)
        assert back == sorted(rows, key=str)
