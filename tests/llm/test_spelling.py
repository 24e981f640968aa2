"""Spelling variants: comparison with all pairs of words, groups in blocks, and odd tables."""

import random
import re
from collections import Counter

from stratum.llm import spelling
from stratum.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    counts = Counter()
    for text in texts:
        small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", small))
    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), words.get(form.get(w)) or 0) for w, n in words.items())


def found(variants):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in variants.collect())


def misspelled_texts(count):
    """Texts with spelling mistakes, made up for the test."""
    draw = random.Random(11)
    words = ["aaaaa", "aaaaaa", "ababab", "bababa", "señora", "Élève", "strasse", "straße", "kitten", "mitten", "mississippi"]
    texts = []
    for _ in range(count):
        word, chosen = draw.choice(words), []
        for _ in range(30):
            at, kind = draw.randrange(len(word)), draw.random()
            wrong = word[:at] + ("" if kind < 0.3 else draw.choice("abé")) + word[at + (kind < 0.6) :]
            chosen.append(draw.choice((word, word, wrong, wrong + draw.choice("ab"))))
        texts.append("-".join(chosen))
    return texts


def test_equals_all_pairs(spark):
    texts = [*misspelled_texts(150), None, "", "1 2 3", "Ω" * 9, "x" * 3000, " longer" * 20_000, "x" * 3000, "x" * 3000, "x" * 2999]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int").repartition(4)
    assert found(spelling_variants(docs)) == plain_variants(texts)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    words = sorted({f"{a}{b}{c}tion" for a in "abcdefg" for b in "abcdefgh" for c in "xyzö"})
    table = spark.createDataFrame([(w, i % 17 + 3) for i, w in enumerate(words)], "word string, n long")
    whole = {tuple(r) for r in near_words(table).collect()}
    monkeypatch.setattr(spelling, "BLOCK", 20)
    monkeypatch.setattr(spelling, "TILE", 512)
    assert {tuple(r) for r in near_words(table).collect()} == whole
    assert {r[0]: r[1] for r in whole} == {w: sum(one_edit(w, v) for v in words) for w in words}


def test_chains_end_at_their_root(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbbb"]
    text = " ".join(" ".join([word] * (3 << i)) for i, word in enumerate(chain))
    rows = found(spelling_variants(spark.createDataFrame([(text,)], "text string")))
    assert {r[2] for r in rows} == {"bbbbbb"} and len(rows) == 7


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
