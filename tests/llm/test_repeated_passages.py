"""Repeated passages against a plain search of all windows."""

import random

from stratum.llm.repeated_passages import COVER, PERIOD, WINDOW, remove_repeats

SCHEMA = "doc_id long, text string, places int, id string"


def plainly(rows):
    """doc_id to (n_words, n_removed, kept words), window by window."""
    seen, out = set(), {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def removed(docs):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in remove_repeats(docs).collect()}


def test_the_cover_aligns_any_two_places():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_a_plain_search(spark):
    draw = random.Random(3)
    word = lambda: draw.choice("abcdefghijkmnopqrstuvwxyz") + str(draw.randrange(40))
    passages = [[word() for _ in range(n)] for n in (19, 20, 21, 33, 60)]
    rows = []
    for doc_id in range(240):
        words = []
        for _ in range(draw.randrange(5)):
            words += [word() for _ in range(draw.randrange(30))] + draw.choice(passages)[draw.randrange(3) :]
        rows.append((doc_id, draw.choice([" ", "\n", " \t"]).join(words)))
    rows += [(300, "same " * 50), (301, "same " * 20), (302, "a\xa0b " * 30), (303, None), (304, ""), (305, " ".join(passages[3]) * 1)]
    rows += [(i, rows[7][1]) for i in range(400, 460)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(7)
    assert removed(docs) == plainly(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text, 1, "x"), (1, text, 1, "x"), (None, text, 1, "x"), (2, text, 1, "x")], SCHEMA)
    rows = sorted(((r["doc_id"] or 0), r["n_removed"]) for r in remove_repeats(docs).collect())
    assert rows == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert remove_repeats(docs.limit(0)).count() == 0
