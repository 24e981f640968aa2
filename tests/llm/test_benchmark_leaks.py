"""Benchmark leaks against a plain edit distance table."""

import random

import pytest

from stratum.llm import benchmark_leaks
from stratum.llm.benchmark_leaks import ItemSearch, best_match, find_leaks, keep_clean

ITEM = "which of these rivers flows north through the old town before it meets the sea?"


def table(item, text):
    """Edit distance of ``item`` to the best part of ``text``, row by row."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        last, row[0] = row[0], 0
        for i, own in enumerate(item, 1):
            last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (own != char))
        best = min(best, row[-1])
    return best


def test_best_match_equals_the_table():
    draw = random.Random(1)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randrange(1, n))) for n in (12, 40))
        assert best_match(item, text, len(item))[0] == table(item, text)


@pytest.mark.parametrize("edits", range(0, 9))
def test_items_within_the_budget_are_found(edits):
    draw, search = random.Random(edits), ItemSearch([(7, ITEM)], 0.08)
    for _ in range(40):
        copy = list(ITEM)
        for _ in range(edits):
            at = draw.randrange(len(copy))
            copy[at : at + draw.randrange(2)] = draw.choice(["", "x", "yz"][:2])
        text = "some text before. " + "".join(copy) + " and after"
        found = search.find(text)
        distance = table(ITEM, text)
        assert [hit[:2] for hit in found] == ([(7, distance)] if distance <= int(0.08 * len(ITEM)) else [])


def test_rows(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 100)  # several blocks
    rows = [(1, "Before.\n" + ITEM.upper().replace(" ", "\n"), 0), (2, "clean text", 0), (3, None, 0), (4, "", 0), (1, ITEM, 0), (None, ITEM, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    other = "a question about nothing that stands in any of the documents at all"
    items = spark.createDataFrame([(5, ITEM), (6, None), (7, ""), (8, "text"), (9, other), (5, ITEM)], "item_id long, text string")
    found = find_leaks(docs, items).collect()
    assert sorted((r["doc_id"] or 0, r["item_id"], r["edits"]) for r in found) == [(0, 5, 0)] * 2 + [(1, 5, 0)] * 4 + [(2, 8, 0)]
    clean = keep_clean(docs, items)
    assert clean.columns == docs.columns and sorted(r["doc_id"] for r in clean.collect()) == [2, 3, 4]
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0


def test_short_items_are_found_as_whole_words():
    search = ItemSearch([(1, "2 + 2 = 4"), (2, "paris"), (3, "is it so?")], 0.08)
    found = {text: [hit[0] for hit in search.find(text)] for text in ("Paris", "parisian, comparis", "(paris)", "12 + 2 = 4", "So 2 + 2 = 4.", "is it so? paris")}
    assert {text: sorted(ids) for text, ids in found.items()} == {
        "Paris": [2], "parisian, comparis": [], "(paris)": [2], "12 + 2 = 4": [], "So 2 + 2 = 4.": [1], "is it so? paris": [2, 3]
    }


def test_a_very_long_text(spark):
    text = "words that fill a page " * 40_000
    docs = spark.createDataFrame([(1, text), (2, text + ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([(5, ITEM)], "item_id long, text string")
    assert [tuple(r)[:3] for r in find_leaks(docs, items).collect()] == [(2, 5, 0)]
