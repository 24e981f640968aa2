"""The newest-listings feed, checked against a brute-force computation on the
driver over the small table, and its envelope export read back."""

import json

from pyspark.sql import functions as F

from stratum.plans import listings
from stratum.session import read_table


def _brute_force(rows, n):
    by_state = {}
    for r in rows:
        if r.state_id is None or r.state_id == 254:
            continue
        groups = json.loads(r.agents) if r.agents and r.agents.strip().startswith("[") else None
        agents = [a for g in (groups or []) if isinstance(g, dict) for a in (g.get("agents") or [])]
        if not agents:
            continue
        try:
            listings_ = json.loads(r.primary_listings) if r.primary_listings else []
        except ValueError:
            continue
        for i, l in enumerate(listings_ if isinstance(listings_, list) else []):
            if l.get("isForSale") is True and "isForRent" not in l:
                by_state.setdefault(r.state_id, []).append((l.get("listDate"), r.property_id, i))
    out = {}
    for s, items in by_state.items():
        items.sort(key=lambda t: (t[0] is None, "" if t[0] is None else "".join(chr(255 - ord(c)) for c in t[0]), t[1], t[2]))
        out[str(s)] = [(p, i) for _, p, i in items[:n]]
    return out


def test_feed_matches_brute_force_with_a_cut(spark, small):
    props = read_table(spark, small, "property_detail")
    n = 5
    feed = listings.newest_listings(props, n=n).collect()
    want = _brute_force(props.collect(), n)
    assert sorted(r.objectkey for r in feed) == sorted(want)
    for r in feed:
        objs = [json.loads(s) for s in r.jsondata]
        assert r.objectcount == len(objs) == len(want[r.objectkey])
        assert [o["propertyId"] for o in objs] == [p for p, _ in want[r.objectkey]]
        assert all(len(o["primaryListings"]) == 1 for o in objs)
        assert all(None not in o.values() for o in objs)


def test_feed_is_ordered_by_state(spark, small):
    keys = [int(r.objectkey) for r in listings.newest_listings_by_state(spark, small).collect()]
    assert keys == sorted(keys)


def test_envelope_export_replaces_earlier_output(spark, small, scratch):
    listings.newest_listings_by_state(spark, small).createOrReplaceTempView("feed_for_test")
    out = f"{scratch}/sitemap"
    for _ in range(2):
        back = listings.sitemap_envelope_export_to(spark, "feed_for_test", "s", "dest", 2.5, 3, out)
        rows = back.collect()
    assert len(rows) == spark.table("feed_for_test").count()
    assert {(r.file_extension, r.structure_path_length, r.storage_type) for r in rows} == {("json.gz", 2.5, 3)}
    counts = {r.objectkey: r.objectcount for r in spark.table("feed_for_test").collect()}
    assert all(counts[r.key] == r.data_items for r in rows)
