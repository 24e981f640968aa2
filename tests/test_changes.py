"""Change feeds: net changes, snapshot diffs, append-only feeds and join-view changes,
checked on scenarios and against recomputation from random changelogs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from stratum.operators import changes as C

LOG = "id long, name string, _version long, _action string"


def _log(spark, rows):
    return spark.createDataFrame(rows, LOG)


def _feed(df):
    return sorted((tuple(r) for r in df.select("id", "name", "action", "is_update").collect()), key=str)


def test_insert_then_delete_vanishes_and_update_of_new_row_is_one_insert(spark):
    log = _log(spark, [
        (1, "a", 1, "INSERT"), (2, "b", 1, "INSERT"), (3, "c", 1, "INSERT"),
        (1, "a", 2, "DELETE"),
        (2, "b", 3, "DELETE"), (2, "B", 3, "INSERT"),
    ])
    assert _feed(C.net_changes(log, ["id"], ["name"], 0, 3)) == [
        (2, "B", "INSERT", False), (3, "c", "INSERT", False),
    ]


def test_update_of_consumed_row_is_a_delete_insert_pair(spark):
    log = _log(spark, [(1, "a", 1, "INSERT"), (1, "a", 2, "DELETE"), (1, "z", 2, "INSERT")])
    assert _feed(C.net_changes(log, ["id"], ["name"], 1, 2)) == [
        (1, "a", "DELETE", True), (1, "z", "INSERT", True),
    ]


def test_no_op_updates_and_repeated_records_change_nothing(spark):
    log = _log(spark, [
        (1, None, 1, "INSERT"), (1, None, 1, "INSERT"),
        (1, None, 2, "DELETE"), (1, None, 2, "INSERT"),
    ])
    assert _feed(C.net_changes(log, ["id"], ["name"], 1, 2)) == []


def test_append_only_keeps_original_inserts(spark):
    log = _log(spark, [
        (1, "a", 1, "INSERT"), (2, "b", 1, "INSERT"), (3, "c", 1, "INSERT"), (3, "c", 1, "INSERT"),
        (1, "a", 2, "DELETE"), (2, "b", 3, "DELETE"), (2, "B", 3, "INSERT"),
    ])
    got = sorted(tuple(r) for r in C.append_only(log, ["id"], 0, 3).select("id", "name", "_version").collect())
    assert got == [(1, "a", 1), (2, "b", 1), (3, "c", 1)]


def _random_log(seed, n_ids=6, versions=8):
    rnd = random.Random(seed)
    rows, present = [], {}
    for v in range(1, versions + 1):
        for i in rnd.sample(range(n_ids), rnd.randint(0, n_ids)):
            if i in present:
                rows.append((i, present[i], v, "DELETE"))
                if rnd.random() < 0.6:
                    present[i] = rnd.choice(["x", "y", None])
                    rows.append((i, present[i], v, "INSERT"))
                else:
                    del present[i]
            else:
                present[i] = rnd.choice(["x", "y", None])
                rows.append((i, present[i], v, "INSERT"))
    rows += rnd.sample(rows, len(rows) // 5)
    return rows


def test_net_changes_equal_the_diff_of_the_states(spark):
    for seed in range(4):
        log = _log(spark, _random_log(seed))
        a, b = 3, 8
        net = C.net_changes(log, ["id"], ["name"], a, b)
        diff = C.snapshot_diff(C.state_at(log, ["id"], ["name"], a), C.state_at(log, ["id"], ["name"], b), ["id"], ["name"])
        assert _feed(net) == _feed(diff)


def test_applying_the_feed_to_the_old_state_gives_the_new_state(spark):
    log = _log(spark, _random_log(11))
    old = C.state_at(log, ["id"], ["name"], 2)
    new = C.state_at(log, ["id"], ["name"], 7)
    feed = C.net_changes(log, ["id"], ["name"], 2, 7)
    deleted = feed.where(F.col("action") == "DELETE").select("id")
    applied = old.join(deleted, "id", "left_anti").unionByName(
        feed.where(F.col("action") == "INSERT").select("id", "name")
    )
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, new.collect()))


BIRDS = "id long, common string, class string, _version long, _action string"
SIGHTINGS = "d string, loc string, b_id long, c long, _version long, _action string"


def _view(birds, sightings, v):
    b = C.state_at(birds, ["id"], ["common", "class"], v)
    s = C.bag_copies_at(sightings, ["d", "loc", "b_id", "c"], v)
    return b.join(s, b["id"] == s["b_id"]).select("id", "common", "class", "d", "loc", "c", "copies")


def test_deleting_a_bird_deletes_each_of_its_sightings(spark):
    birds = spark.createDataFrame(
        [(1, "owl", "A", 1, "INSERT"), (2, "wren", "B", 1, "INSERT"), (3, "tit", "C", 1, "INSERT"),
         (4, "jay", "D", 1, "INSERT"), (1, "owl", "A", 2, "DELETE")], BIRDS)
    sightings = spark.createDataFrame(
        [("d1", "x", 1, 5, 1, "INSERT"), ("d2", "x", 1, 5, 1, "INSERT"), ("d1", "y", 2, None, 1, "INSERT"),
         ("d1", "y", 2, None, 1, "INSERT"), ("d3", "z", 3, 1, 1, "INSERT")], SIGHTINGS)
    first = C.join_view_changes(birds, ["id"], ["common", "class"], sightings, ["d", "loc", "b_id", "c"], ["b_id"], 0, 1)
    assert first.agg(F.sum("weight")).first()[0] == 5
    second = C.join_view_changes(birds, ["id"], ["common", "class"], sightings, ["d", "loc", "b_id", "c"], ["b_id"], 1, 2)
    assert sorted((r.d, r.weight) for r in second.collect()) == [("d1", -1), ("d2", -1)]


def test_join_view_changes_equal_recomputing_the_view(spark):
    rnd = random.Random(5)
    birds, sightings = [], []
    for v in range(1, 9):
        for i in range(4):
            if rnd.random() < 0.3:
                birds.append((i, "n", rnd.choice(["K", "L"]), v, rnd.choice(["INSERT", "DELETE"])))
        for _ in range(3):
            sightings.append((rnd.choice(["d1", "d2"]), "x", rnd.randrange(5), rnd.choice([1, None]), v,
                              rnd.choice(["INSERT", "INSERT", "DELETE"])))
    bdf, sdf = spark.createDataFrame(birds, BIRDS), spark.createDataFrame(sightings, SIGHTINGS)
    cols = ["id", "common", "class", "d", "loc", "c"]
    got = C.join_view_changes(bdf, ["id"], ["common", "class"], sdf, ["d", "loc", "b_id", "c"], ["b_id"], 3, 8)
    old = _view(bdf, sdf, 3).withColumn("copies", -F.col("copies"))
    want = old.unionByName(_view(bdf, sdf, 8)).groupBy(*cols).agg(F.sum("copies").alias("weight")).where("weight != 0")
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, got.select(*cols, "weight").collect()), key=key) == sorted(
        map(tuple, want.select(*cols, "weight").collect()), key=key
    )


def test_pinned_reads_advance_the_offset_only_on_commit(spark, scratch):
    from stratum.plans.members import MemberChangeReader, pinned_read

    log = spark.createDataFrame(
        [(1, "a", 0, 1, "INSERT"), (2, "b", 0, 5, "INSERT"), (1, "a", 0, 8, "DELETE")],
        "id long, name string, fee long, _version long, _action string",
    )
    reader = MemberChangeReader(spark, log, f"{scratch}/offsets", start=0)
    assert reader.read(5).count() == 2
    assert reader.read(5).count() == 2
    first = pinned_read(reader, 5, f"{scratch}/read_to_5")
    assert sorted(r.id for r in first.collect()) == [1, 2]
    assert [(r.id, r.action) for r in reader.read(8).collect()] == [(1, "DELETE")]


def test_the_record_stored_last_wins_a_same_version_tie(spark, scratch):
    rows = [(1, "first", 1, "INSERT"), (1, "second", 1, "INSERT"), (2, "x", 1, "INSERT"), (2, "x", 2, "DELETE")]
    spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{scratch}/log")
    log = C.with_arrival(spark.read.parquet(f"{scratch}/log"))
    assert [tuple(r) for r in C.state_at(log, ["id"], ["name"], 2).collect()] == [(1, "second")]
    assert _feed(C.net_changes(log, ["id"], ["name"], 0, 2)) == [(1, "second", "INSERT", False)]
    assert C.append_only(log, ["id"], 0, 2).count() == 3


def test_context_view_changes_ignore_fee_and_stamp_the_reader(spark, medium):
    import datetime as dt

    from stratum.plans import members as M
    from stratum.session import read_table

    log = C.with_arrival(read_table(spark, medium, "member_log"))
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    got = M.context_view_changes_of(log, 0, 60, F.lit("tester"), F.lit(at).cast("timestamp"))
    rows = got.collect()
    assert {(r.reader, r.read_at) for r in rows} == {("tester", at)}
    current = sorted(map(tuple, M.members_at(log, 60).select("id", "name").collect()))
    assert sorted((r.id, r.name) for r in rows) == current
    assert {r.action for r in rows} == {"INSERT"}


def test_changes_between_snapshots_without_a_key(spark):
    draw = random.Random(4)
    values = [(1, "a"), (1, None), (None, "a"), (2, "b"), (2, "B")]
    old, new = ([draw.choice(values) for _ in range(n)] for n in (40, 55))
    frames = [spark.createDataFrame(rows, "x int, `a.b` string").repartition(3) for rows in (old, new)]
    want = Counter(new)
    want.subtract(old)
    got = {(r[0], r[1]): r["copies"] * (1 if r["action"] == "INSERT" else -1) for r in C.bag_diff(*frames).collect()}
    assert got == {row: n for row, n in want.items() if n}
    back = {(r[0], r[1]): r["copies"] * (-1 if r["action"] == "INSERT" else 1) for r in C.bag_diff(*frames[::-1]).collect()}
    assert back == got and C.bag_diff(frames[0], frames[0]).isEmpty()


def test_each_log_of_a_join_view_is_read_once(spark, medium):
    from stratum.plans.birds import bird_sightings_changes

    plan = bird_sightings_changes(spark, medium)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
