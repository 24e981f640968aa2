"""Shard placement: even, stable when shards come or go, and the same for equal ids."""

from collections import Counter

import pytest

from stratum.llm.shards import fill_table, names, place


def test_slots_are_shared_evenly_and_stay_put():
    before, after = fill_table(names(40), 4099), fill_table(names(41), 4099)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    moved = sum(a != b and b != 40 for a, b in zip(before, after, strict=True))
    assert moved < 0.06 * 4099


@pytest.mark.parametrize("shards", [[], ["a", "a"], ["a", "b", "c", "d"]])
def test_unusable_shards_are_refused(shards):
    with pytest.raises(ValueError):
        fill_table(shards, 3)


def test_documents_are_placed_by_id(spark):
    rows = [(i % 3000, "x", 5, "old") for i in range(6000)] + [(None, f"t{i}", 5, "old") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, shard string")
    placed = place(docs, names(8))
    assert placed.columns == ["doc_id", "text", "slot", "shard"]
    got = placed.collect()
    assert len(got) == len(rows)
    assert len({(r["doc_id"], r["shard"]) for r in got if r["doc_id"] is not None}) == 3000
    assert max(Counter(r["shard"] for r in got).values()) < 1000
    assert len({r["shard"] for r in got if r["doc_id"] is None}) > 3
    assert place(docs.limit(0), names(8)).count() == 0
