"""Member history, consumers at their own pace, file lines and daily readings against plain Python."""

import os
from collections import defaultdict

import pytest

from stratum.functions import json as J
from stratum.plans import devices, members

LOG = "id long, name string, fee long, _version long, _action string"
RECORDS = [
    (1, "a", 5, 1, "INSERT"), (1, "a", 5, 1, "INSERT"), (1, "a", 5, 3, "DELETE"), (1, "a", 5, 3, "INSERT"),
    (1, "b", None, 7, "INSERT"), (1, "b", None, 9, "DELETE"), (1, "b", None, 12, "INSERT"),
    (2, None, 1, 2, "INSERT"), (2, "z", None, 2, "INSERT"), (2, "z", 0, 2, "INSERT"), (3, "x", 1, 4, "DELETE"),
]


def test_history_of_members(spark):
    rows = members.history(spark.createDataFrame(RECORDS, LOG)).collect()
    assert sorted(map(tuple, rows), key=lambda r: (r[0], r[3])) == [(1, "a", 5, 1, 7), (1, "b", None, 7, 9), (1, "b", None, 12, None), (2, "z", 0, 2, None)]


def test_open_stretches_are_the_current_members(spark, medium):
    log = spark.read.parquet(f"{medium}/member_log.parquet")
    current = members.history(log).where("valid_to is null").select("id", "name", "fee")
    state = members.members_at(log)
    assert current.exceptAll(state).isEmpty() and state.exceptAll(current).isEmpty()


def test_consumers_end_in_the_same_state(spark, medium):
    seen, states = members.member_changes_two_consumers(spark, medium).collect(), defaultdict(dict)
    for r in sorted(seen, key=lambda r: (r["read_to"], r["action"])):
        own = states[r["consumer"]]
        if r["action"] == "DELETE":
            assert own.pop(r["id"]) == (r["name"], r["fee"])
        else:
            own[r["id"]] = (r["name"], r["fee"])
    want = {r["id"]: (r["name"], r["fee"]) for r in members.members_at(spark.read.parquet(f"{medium}/member_log.parquet")).collect()}
    assert states == {"fast": want, "slow": want}


def test_a_failed_read_is_repeated(spark, scratch):
    reader = members.MemberChangeReader(spark, spark.createDataFrame(RECORDS, LOG), f"{scratch}/offsets")
    with pytest.raises(Exception):
        members.pinned_read(reader, 5, "unknown-store://nowhere/x")
    assert members.pinned_read(reader, 5, f"{scratch}/x").count() == 2


def test_single_json_values(spark):
    texts = {'{"a":1}': "ok", ' [1] ': "ok", '{"a":1} x': "bad", "{'a':1}": "bad", '{"a":012}': "lenient", "": "bad", "1 2": "bad", "NaN": "bad", "null": "ok"}
    docs = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "doc_id long, batch_id long, src string")
    assert {r["src"]: r["status"] for r in devices.parse_report(docs).collect()} == texts


def test_types_of_json_values(spark):
    df = spark.createDataFrame([('{"t":true,"s":"true","n":1}',)], "s string").select(J.parse("s").alias("v"))
    got = df.select(*[J.boolean("v", f"$.{k}") for k in "tsn"], J.whole("v", "$.t"), J.whole("v", "$.n")).first()
    assert tuple(got) == (True, None, None, None, 1)


def test_daily_readings_count_an_event_once(spark, medium):
    got = {(r["device_type"], str(r["day"])): r["events"] for r in devices.device_daily_readings(spark, medium).collect()}
    from datetime import datetime, timezone

    rows = {tuple(r) for r in devices.device_events_table(spark, medium).select(*devices.EVENT_VALUE_COLUMNS).collect()}
    want, z, kind = defaultdict(int), devices.EVENT_VALUE_COLUMNS.index("z"), devices.EVENT_VALUE_COLUMNS.index("device_type")
    for r in rows:
        if r[z] is not None:
            want[r[kind], str(datetime.fromtimestamp(r[z] / 1000, timezone.utc).date())] += 1
    assert got == want


def test_impossible_offsets_do_not_parse(spark):
    from stratum.functions import temporal as T

    texts = ["2024-01-02T03:04:05+19:00", "2024-01-02T03:04:05+10:75", "2024-01-02T03:04:05+18:00", "2024-01-02T03:04:05-07:30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(T.offset_timestamp("t", "UTC").alias("x")).select("x.wall", "x.offset_minutes").collect()
    assert [r["wall"] is None for r in got] == [True, True, False, False]
    assert [r["offset_minutes"] for r in got] == [None, None, 1080, -450]


def test_text_events_stay_text(spark):
    from stratum.plans import documents

    doc = '{"ID":1,"CustomerDetails":{"Events":[{"EventID":7},"hello \\"you\\"",3]}}'
    rows = documents.split_events(spark.createDataFrame([(doc,)], "doc string")).collect()
    assert sorted(r["event"] for r in rows) == ['"hello \\"you\\""', "3", '{"EventID":7}']
