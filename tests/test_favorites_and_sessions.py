"""Favourites, listing alerts, customer sessions and sighting totals against plain Python."""

import json
from collections import defaultdict

import pytest

from stratum.operators import changes as C
from stratum.plans import birds, documents, favorites

NAMES = {"neighborhood_ids": "neighborhoodIds", "school_ids": "schoolIds", "building_ids": "buildingIds"}


def rows(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def parsed(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def ids(value):
    if value is None:
        return None
    values = value if isinstance(value, list) else [value]
    return [v for v in values if type(v) is int]


def expected_favorites(docs):
    table = {}
    for seq, raw in sorted(docs):
        doc = parsed(raw)
        if isinstance(doc, dict) and isinstance(doc.get("subjectId"), str):
            table[doc["subjectId"]] = tuple(ids(doc.get(name)) for name in NAMES.values())
    return table


def found_favorites(table):
    return {r["subject_id"]: tuple(r[name] for name in NAMES) for r in table.collect()}


def test_latest_favorites(spark, medium):
    docs = spark.read.parquet(f"{medium}/favorite_docs.parquet")
    want = expected_favorites([(r["seq"], r["raw"]) for r in docs.collect()])
    assert want and found_favorites(favorites.latest_favorites(docs)) == want


# Made-up documents with values that a subject's favourites can wrongly hold.
ODD_DOCS = [
    (1, '{"subjectId":"a","schoolIds":[1,"2",null,1.5,3,3],"buildingIds":7}'),
    (2, '{"subjectId":"b","schoolIds":null,"buildingIds":[]}'),
    (3, '{"subjectId":5,"schoolIds":[1]}'),
    (4, '{"subjectId":"b","schoolIds":[9]} x'),
    (5, '{"subjectId":"c","neighborhoodIds":"x"}'),
    (6, "[]"),
    (7, ""),
    (8, None),
    (9, '{"subjectId":" a","neighborhoodIds":[1]}'),
]


def test_odd_favorites_merged_in_batches(spark, scratch):
    docs = spark.createDataFrame(ODD_DOCS, "seq long, raw string").selectExpr(
        "seq", "timestamp_ntz'2024-01-01' as arrived_at", "raw"
    )
    for part in ("seq > 4", "seq <= 4"):
        docs.where(part).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(favorites.FEED_SCHEMA).parquet(f"{scratch}/landing")
        favorites.start_merge(stream, f"{scratch}/table", f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    table = favorites.favorites(spark, f"{scratch}/table")
    assert found_favorites(table) == expected_favorites([d for d in ODD_DOCS if d[0] != 8])
    favorites.export(table, f"{scratch}/export")
    exported = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/export").collect()]
    assert {d["subject_id"]: d.get("school_ids") for d in exported} == {"a": [1, 3, 3], "b": None, "c": None, " a": None}


def test_alerts(spark, medium):
    table = expected_favorites([(r["seq"], r["raw"]) for r in rows(spark, medium, "favorite_docs")])
    want = set()
    for r in rows(spark, medium, "new_listings"):
        own = [{r["neighborhood_id"]}, set(r["school_ids"] or ()), {r["building_id"]}]
        for subject, places in table.items():
            flags = tuple(bool((a - {None}) & set(b or ())) for a, b in zip(own, places, strict=True))
            if any(flags):
                want.add((subject, r["listing_id"], *flags))
    found = [tuple(r) for r in favorites.favorite_listing_alerts(spark, medium).collect()]
    assert len(found) == len(want) and set(found) == want


def test_alerts_are_not_grouped(spark):
    table = spark.createDataFrame(
        [("a", [1, 2, 2, None], [5, 6], None), ("b", None, [6], [1]), ("c", [], [9], [2])],
        "subject_id string, neighborhood_ids array<long>, school_ids array<long>, building_ids array<long>",
    )
    listings = spark.createDataFrame(
        [(1, 2, [6, 5, 5], None), (1, 2, [6, 5, 5], None), (1, 1, None, 1), (2, None, [None, 1], 2), (None, 1, [], None)],
        "listing_id long, neighborhood_id long, school_ids array<long>, building_id long",
    )
    found = favorites.alerts(table, listings)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", 1, True, True, False), ("a", None, True, False, False), ("b", 1, False, True, True), ("c", 2, False, False, True)
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # nothing is grouped after the join


def expected_sessions(docs):
    for doc_id, text in docs:
        details = (parsed(text) or {}).get("CustomerDetails") or {}
        events = [e for e in details.get("Events") or () if type(e["Time"]) is int]
        current = None
        for e in sorted(events, key=lambda e: (e["Time"], e["EventID"])):
            kind = e["Type"].upper()
            if kind == "LOGIN":
                if current:
                    yield tuple(current)
                current = [doc_id, e["EventID"], e["Time"], None, 0]
            if current and current[3] is None:
                current[4] += 1
                if kind == "LOGOUT":
                    current[3] = e["Time"]
        if current:
            yield tuple(current)


def test_sessions(spark, medium):
    docs = [(r["doc_id"], r["doc"]) for name in ("customer_docs", "customer_archive") for r in rows(spark, medium, name)]
    assert sorted(map(tuple, documents.customer_sessions(spark, medium).collect()), key=str) == sorted(expected_sessions(docs), key=str)


@pytest.mark.parametrize("text", [None, "", "{", "[]", '{"CustomerDetails":{"Events":[{"Type":"LOGIN","Time":1,"EventID":"e"}]}} x'])
def test_texts_without_sessions(spark, text):
    assert documents.sessions(spark.createDataFrame([(1, text)], "doc_id long, doc string")).isEmpty()


def test_totals_follow_the_view(spark, medium, scratch):
    bird_log = C.with_arrival(spark.read.parquet(f"{medium}/bird_log.parquet"))
    sighting_log = spark.read.parquet(f"{medium}/sighting_log.parquet")
    totals = birds.SightingTotals(spark, scratch)
    for version in (7, 35, 35, 60):
        # A read that starts over, with a new consumer and nothing new, changes nothing.
        totals = birds.SightingTotals(spark, scratch)
        totals.consume(bird_log, sighting_log, version)
        want = defaultdict(lambda: [0, 0])
        for r in birds.sightings_view_at(bird_log, sighting_log, version).collect():
            want[r["id"]][0] += 1
            want[r["id"]][1] += r["count"] or 0
        assert {r["id"]: [r["sightings"], r["birds"]] for r in totals.table().collect()} == want
