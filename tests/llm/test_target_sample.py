"""Importance resampling: a plain recomputation, many different words, and odd tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from stratum.llm import parts
from stratum.llm.target_sample import BUCKETS, draw_like, run_buckets


def plain_buckets(text):
    small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_sample(docs, target, percent):
    found = [(doc_id, *plain_buckets(text)) for doc_id, text in docs]
    s, t = Counter(), Counter()
    for _, _, buckets in found:
        s.update(buckets)
    for text in target:
        t.update(plain_buckets(text)[1])
    total, aim = s.total() + BUCKETS, t.total() + BUCKETS
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * aim))) for b in s}
    rows = []
    for doc_id, words, buckets in found:
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    chosen = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(chosen[: percent * len(chosen) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_equals_plain_recomputation(spark):
    draw = random.Random(3)
    vocabulary = ["the", "The", "naïve", "ÉTÉ", "x9", "9", "日本", "don't", "a-b", "\x00", "end."]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for i in range(-40, 160)]
    docs += [(500, None), (501, ""), (502, " \n\t"), (503, "one"), (504, "one two"), (505, "word " * 30_000), (506, docs[0][1])]
    target = ["the naïve end", None, "", "日本 x9 x9 the"]
    table = spark.createDataFrame([(i, text, 0) for i, text in docs], "doc_id long, text string, rank int").repartition(5)
    aim = spark.createDataFrame([(text,) for text in target], "text string")
    got = [tuple(r) for r in draw_like(table, aim, percent=30).collect()]
    assert sorted(got, key=lambda r: r[0]) == plain_sample(docs, target, 30)


def test_runs_of_many_different_words():
    draw = random.Random(5)
    text = " ".join(f"{draw.getrandbits(40):x}" for _ in range(60_000))
    got = np.concatenate([buckets for _, buckets in run_buckets(pa.array([text]))])
    assert got.tolist() == plain_buckets(text)[1]


def test_parts_hold_every_text(monkeypatch):
    monkeypatch.setattr(parts, "AT_ONCE", 10)
    texts = pa.array(["a" * n for n in (0, 3, 25, 1, 1, 9, 0)] + [None])
    cut = [texts[part].to_pylist() for part in parts.parts(texts)]
    assert sum(cut, []) == texts.to_pylist() and len(cut) > 2
    assert parts.parts(texts[:0]) == []


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (None, "a b " * 20)], "doc_id long, text string")
    none = docs.limit(0)
    assert draw_like(none, docs).count() == 0
    rows = draw_like(docs, none, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and {r["n_features"] for r in rows} == {117}
