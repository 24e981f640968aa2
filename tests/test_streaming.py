"""Streaming consumers: restarts, quarantine, commit visibility and exports.

Visitor documents and feed rows here are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from stratum.plans import members as M
from stratum.plans import visitors as V
from stratum.session import read_table
from stratum.streaming import batches as B
from stratum.streaming import jobs

NOW = {"availableNow": True}


def _land(spark, rows, landing, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)


def _feed_rows(start, docs):
    t = datetime.datetime(2024, 1, 1)
    return [(start + i, t, d) for i, d in enumerate(docs)]


def test_upserts_keep_the_highest_seq_across_a_restart(spark, scratch):
    landing, cp, table = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/names"
    _land(spark, _feed_rows(1, [
        '{"id":"1","fname":"A","lname":"X","visit_dt":"2024-01-01"}',
        '{"id":" 2","fname":"B","lname":null,"visit_dt":"01-02-2024"}',
        '{"id":"1","fname":"A2","lname":"X2","visit_dt":"2024-01-03"}',
        '{"fname":"no id"}',
        '{"id":"3",',
    ]), landing, V.FEED_SCHEMA)
    V.start_names_upsert(spark.readStream.schema(V.FEED_SCHEMA).parquet(landing), table, cp, NOW).awaitTermination()
    _land(spark, _feed_rows(10, ['{"id":2,"fname":"B2","visit_dt":"2024-02-02"}']), landing, V.FEED_SCHEMA)
    V.start_names_upsert(spark.readStream.schema(V.FEED_SCHEMA).parquet(landing), table, cp, NOW).awaitTermination()
    got = sorted(map(tuple, V.names(spark, table).collect()))
    assert got == [(1, "A2", "X2"), (2, "B2", None)]
    assert B.committed(spark, f"{table}/_commits").count() == 2


def test_visits_quarantine_day_first_dates(spark, scratch):
    landing, cp, table = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/visits"
    _land(spark, _feed_rows(1, [
        '{"id":"1","visit_dt":"2024-01-05"}', '{"id":"1","visit_dt":"06-01-2024"}', '{"id":"2","visit_dt":"2023-12-31"}',
    ]), landing, V.FEED_SCHEMA)
    V.start_visits_upsert(spark.readStream.schema(V.FEED_SCHEMA).parquet(landing), table, cp, NOW).awaitTermination()
    got = sorted((r.id, str(r.dt)) for r in V.visits(spark, table).collect())
    assert got == [(1, "2024-01-05"), (2, "2023-12-31")]


def test_uncommitted_batches_stay_invisible(spark, scratch):
    path, commits = f"{scratch}/t", f"{scratch}/_commits"
    B.write_batch(spark.createDataFrame([(1,)], "x long"), path, 0)
    B.commit(spark, commits, 0)
    B.write_batch(spark.createDataFrame([(2,)], "x long"), path, 1)
    assert [r.x for r in B.read_committed(spark, path, commits).collect()] == [1]
    B.write_batch(spark.createDataFrame([(2,)], "x long"), path, 1)
    B.commit(spark, commits, 1)
    assert sorted(r.x for r in B.read_committed(spark, path, commits).collect()) == [1, 2]


def test_feed_export_round_trips_text_byte_for_byte(spark, scratch):
    landing, cp, out = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/out"
    docs = ['{"a":"x, \\"y\\""}', "plain", "line\nbreak", "", None, " both ends\t ", "\n", '""', "\\", "a\\,b"]
    _land(spark, _feed_rows(1, docs), landing, V.FEED_SCHEMA)
    V.start_feed_unload(spark.readStream.schema(V.FEED_SCHEMA).parquet(landing), out, cp, NOW).awaitTermination()
    V.start_feed_unload(spark.readStream.schema(V.FEED_SCHEMA).parquet(landing), out, cp, NOW).awaitTermination()
    back = sorted((r.seq, r.var) for r in V.feed_unloaded(spark, out).collect())
    assert [v for _, v in back] == docs
    import glob

    assert len(glob.glob(f"{out}/batch=*")) == 1


def test_changelog_copy_survives_restart_and_peek_does_not_consume(spark, scratch):
    schema = "id long, name string, fee long, _version long, _action string"
    log_rows = [
        (1, "a", 0, 1, "INSERT"), (2, "b", 0, 1, "INSERT"),
        (1, "a", 0, 2, "DELETE"), (1, "a", 90, 2, "INSERT"),
        (2, "b", 0, 3, "DELETE"), (3, "c", 5, 3, "INSERT"), (3, "c", 5, 3, "INSERT"),
    ]
    landing, cp, copy = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/copy"
    log = spark.createDataFrame(log_rows, schema)
    log.where("_version <= 2").write.mode("append").parquet(landing)
    M.start_member_copy(spark.readStream.schema(schema).parquet(landing), copy, cp, NOW).awaitTermination()
    log.where("_version > 2").write.mode("append").parquet(landing)
    pending = M.member_pending(spark, spark.read.parquet(landing), copy)
    assert sorted((r.id, r.action) for r in pending.collect()) == [(2, "DELETE"), (3, "INSERT")]
    assert pending.count() == M.member_pending(spark, spark.read.parquet(landing), copy).count()
    M.start_member_copy(spark.readStream.schema(schema).parquet(landing), copy, cp, NOW).awaitTermination()
    assert sorted(map(tuple, M.member_copy(spark, copy).collect())) == [(1, "a", 90), (3, "c", 5)]


def test_the_members_copy_equals_the_table_where_records_tie(spark, data_root, scratch):
    log = read_table(spark, f"{data_root}/odd", "member_log").select("id", "name", "fee", "_version", "_action")
    log.repartition(7, "fee").write.parquet(f"{scratch}/landing")
    stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/landing")
    M.start_member_copy(stream, f"{scratch}/copy", f"{scratch}/cp", NOW).awaitTermination()
    copy, table = M.member_copy(spark, f"{scratch}/copy"), M.members_at(log)
    assert copy.count() == table.count() and copy.exceptAll(table.select(*copy.columns)).isEmpty()


def test_compaction_keeps_the_table_and_later_batches_apply_on_top(spark, scratch):
    landing, cp, table = f"{scratch}/landing", f"{scratch}/cp", f"{scratch}/names"
    _land(spark, _feed_rows(1, ['{"id":1,"fname":"A"}', '{"id":2,"fname":"B"}']), landing, V.FEED_SCHEMA)
    V.start_names_upsert(spark.readStream.schema(V.FEED_SCHEMA).parquet(landing), table, cp, NOW).awaitTermination()
    before = sorted(map(tuple, V.names(spark, table).collect()))
    assert V.compact_names(spark, table) == 0
    assert sorted(map(tuple, V.names(spark, table).collect())) == before
    _land(spark, _feed_rows(5, ['{"id":1,"fname":"A2"}', '{"id":3,"fname":"C"}']), landing, V.FEED_SCHEMA)
    V.start_names_upsert(spark.readStream.schema(V.FEED_SCHEMA).parquet(landing), table, cp, NOW).awaitTermination()
    assert sorted(map(tuple, V.names(spark, table).collect())) == [(1, "A2", None), (2, "B", None), (3, "C", None)]
    assert V.compact_names(spark, table) == 1
    assert sorted(map(tuple, V.names(spark, table).collect())) == [(1, "A2", None), (2, "B", None), (3, "C", None)]


def test_an_upsert_job_folds_its_own_batches(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/names"
    want = {}
    for seq in range(8):
        rows = [(seq, None, f'{{"id":{seq % 3},"fname":"n{seq}"}}')]
        spark.createDataFrame(rows, V.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        want[seq % 3] = f"n{seq}"
    feed = spark.readStream.schema(V.FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    keys = (["id"], ["seq"], ["first_name", "last_name"])
    jobs.start_upsert(feed, V.prepare_names, table, *keys, f"{scratch}/cp", NOW, fold_every=3).awaitTermination()
    assert {r.id: r.first_name for r in V.names(spark, table).collect()} == want
    last = B.committed(spark, f"{table}/_commits").agg(F.max("batch")).first()[0]
    folded = B.latest_snapshot(spark, f"{table}/rows")
    assert last >= 7 and folded == (last + 1) // 3 * 3 - 1
    state = B.read_state(spark, f"{table}/rows", f"{table}/_commits", V.NAMES_SCHEMA)
    folders = {f.rsplit("/", 2)[1] for f in state.inputFiles()}
    assert folders == {f"upto={folded}", *(f"batch={b}" for b in range(folded + 1, last + 1))}
