"""Near-duplicate documents against the similarity of all pairs, and connected links."""

import random
from math import comb

from stratum.llm.links import connected
from stratum.llm.near_duplicates import STEP, fewest_agreements, keep_one, link_documents

SCHEMA = "doc_id long, text string, id int, row int"


def all_pairs(rows, threshold=0.8):
    sets = []
    for _, text in rows:
        words = (text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = {(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])}
    root = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return {rows[i][0]: (rows[root[i]][0], sum(i in pair for pair in links)) for i in range(len(rows))}


def test_equals_all_pairs(spark):
    draw = random.Random(5)
    words = lambda n: [draw.choice("abcdefgh") + str(draw.randrange(99)) for _ in range(n)]
    rows, base = [], [words(n) for n in (3, 12, 60, 150)]
    for doc_id in range(400):
        own = list(draw.choice(base)) if doc_id % 4 else words(draw.randrange(40))
        for _ in range(draw.randrange(4)):
            if own:
                own[draw.randrange(len(own))] = "new"
        rows.append((doc_id, " ".join(own)))
    rows += [(900, None), (901, ""), (902, "x"), (903, " x\n"), (904, "long " * 30_000 + "end")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in link_documents(docs).collect()} == all_pairs(rows)


def test_one_of_each_class_stays(spark):
    text = " ".join(map(str, range(100)))
    rows = [(1, text), (2, text + " end"), (3, "other words"), (3, "other words"), (None, text), (None, text), (4, None), (5, None)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "4", "5", "None", "None"]
    assert keep_one(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_do_not_remove_each_other(spark):
    copied, alone = " ".join(map(str, range(100))), " ".join(map(str, range(200, 300)))
    rows = [(1, copied), (7, copied + " end"), (7, alone), (7, alone), (8, "short"), (8, "other"), (9, None), (9, None)]
    kept = keep_one(spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA))
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [(1, copied), (7, alone), (8, "other"), (8, "short"), (9, "")]


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    """A pair at the threshold itself is dropped in a step less than once in 10,000 times."""
    for n, fewest in fewest_agreements(0.8):
        assert n % STEP == 0
        assert sum(comb(n, m) * 0.8**m * 0.2 ** (n - m) for m in range(fewest)) < 1e-4


def test_connected_follows_long_chains(spark):
    edges = [(i + 1, i) for i in range(10, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = connected(spark.createDataFrame(edges, "id long, root long"), "test-links")
    assert {r["id"]: r["component"] for r in found.collect()} == {i: 10 for i in range(11, 61)} | {101: 100, 102: 100}
