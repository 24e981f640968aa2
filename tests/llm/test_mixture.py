"""Mixing: targets against repeated resharing, takes against plain prefix sums."""

from collections import Counter

import pytest

from stratum.llm.mixture import WEIGHTS, mix, plan_mix

SCHEMA = "doc_id long, text string, source string, size int, key int"


def reshared(sizes, share, at_most):
    """Targets by sharing out, capping and sharing again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(names)}
    target, free, left = dict.fromkeys(names, 0.0), set(names), share * sum(sizes.values())
    while free and left > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(free):
            if target[s] >= at_most * sizes[s]:
                left += target[s] - at_most * sizes[s]
                target[s] = at_most * sizes[s]
                free.discard(s)
    return target


def documents(spark, counts):
    rows, n = [], 0
    for source, lengths in counts.items():
        for length in lengths:
            rows.append((n, "\tw" * length + "\n", source, 0, 0))
            n += 1
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("share", [0.3, 1.0, 1.5, 1.99])
def test_targets_and_takes(spark, share):
    docs = documents(spark, {"a": [5, 9, 40], "b": [100] * 30, "c": [7], None: [3, 0, 8], "B": [50, 60], "z": [0]})
    rows = plan_mix(docs, share=share).collect()
    assert len(rows) == docs.count()
    sizes = {r["source"]: r["source_size"] for r in rows}
    want = reshared(sizes, share, 2.0)
    for source, size in sizes.items():
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == size
        assert own[0]["target"] == pytest.approx(want[source])
        assert sum(r["taken"] for r in own) == int(own[0]["target"] + 1e-9)
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in own)
        passes = int(own[0]["target"] // size) if size else 0
        assert sum(r["taken"] % r["size"] != 0 for r in own if r["size"]) <= 1
        assert all(r["taken"] >= passes * r["size"] for r in own)
    again = {r["doc_id"]: r["taken"] for r in plan_mix(docs.repartition(5), share=share).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}


def test_mixed_rows_are_whole_documents(spark):
    docs = documents(spark, {"a": [5, 9, 40, 41, 3], "b": [10] * 30, None: [3, 0, 8]})
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    times = Counter(r["doc_id"] for r in mixed.collect() if r["text"] == texts[r["doc_id"]])
    assert times.total() == mixed.count()
    assert times == {r["doc_id"]: n for r in plan_mix(docs).collect() if r["size"] and (n := int(r["taken"] / r["size"] + 0.5))}


def test_rows_that_share_an_id_are_taken_by_their_size(spark):
    rows = [(1, "a b " * n, "s", 1, 1) for n in (1, 30, 30)] + [(2, "c " * 900, "t", 1, 1), (None, "x y", "s", 1, 1), (None, "z " * 50_000, "s", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = Counter()
    for r in plan_mix(docs).collect():
        want[r["size"]] += int(r["taken"] / r["size"] + 0.5)
    assert Counter(len(r["text"].split()) for r in mix(docs).collect()) == +want


def test_odd_rows(spark):
    rows = [(1, "a b", "s", 1, 1), (1, "a b", "s", 1, 1), (None, "a", "s", 1, 1), (None, "b", None, 1, 1), (2, None, "s", 1, 1), (3, " ", "t", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert plan_mix(docs).count() == len(rows)
    assert plan_mix(docs.limit(0)).count() == 0 and mix(docs.limit(0)).count() == 0
    assert {r["text"] for r in mix(docs).collect()} <= {"a b", "a", "b"}
