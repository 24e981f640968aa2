"""Secrets: plain patterns against direct expressions, and held-out accuracy of the tagger.

All passwords and keys here are made up for the tests.
"""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm.secrets import examples, find_secrets, plain_secrets, secrets_in, train, train_on
from stratum.session import read_table

DIRECT = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
pieces = st.sampled_from(["password", "Token", "api_key", "apikey", '"', "=", ":", " ", "abc", "x9/+", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "-", "é"])


@settings(max_examples=300, deadline=None)
@given(st.lists(pieces, max_size=16).map("".join))
def test_plain_secrets_equal_the_patterns(text):
    want = []
    for kind, pattern in DIRECT.items():
        for m in re.finditer(pattern, text, re.ASCII):
            length = len(m[1]) if kind == "assign" else m.end() - m.start()
            if length >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                want.append((kind, m.start(), m.end()))
    assert sorted(plain_secrets(text)) == sorted(want)


@pytest.fixture(scope="module")
def texts(spark, medium):
    return [r["text"] for r in read_table(spark, medium, "documents").orderBy("doc_id").collect()]


def test_held_out_accuracy(texts):
    tagger, right, tagged, wanted = train(texts[:300], rounds=4), 0, 0, 0
    for words, tags in examples(texts[500:900], np.random.default_rng(1)):
        want, got = set(np.flatnonzero(tags)), {i for a, b in tagger.tag(words) for i in range(a, b)}
        right, tagged, wanted = right + len(want & got), tagged + len(got), wanted + len(want)
    assert right > 0.97 * tagged and right > 0.9 * wanted


@pytest.mark.parametrize(
    ("text", "words", "value"),
    [
        ('password = "Hunter2024!aB3x#q"', (2, 3), "Hunter2024!aB3x#q"),
        ("token: 4f5K9dkf93 jKdf03kFd", (1, 3), "4f5K9dkf93 jKdf03kFd"),
        ("password: hunter22", (1, 2), None),
    ],
)
def test_tagged_secrets_that_patterns_find_in_part(text, words, value):
    plain, tagged = secrets_in(text, SimpleNamespace(tag=lambda _: [words]))
    assert plain == plain_secrets(text) != []
    assert [text[a:b] for _, a, b in tagged] == ([value] if value else [])


def test_rows(spark):
    rows = [(1, "password: hunter22", 0), (1, "password: hunter22", 0), (2, None, 0), (3, "", 0), (None, "word " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = find_secrets(docs, train_on(docs)).collect()
    assert len(found) == len(rows)
    assert [[(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["plain"]] for r in found if r["doc_id"] == 1] == [[("assign", 0, 18)]] * 2
    assert all(r["spans"] == [] for r in found if r["doc_id"] in (2, 3))
    assert find_secrets(docs.limit(0), train_on(docs.limit(0))).count() == 0
    assert secrets_in("a 4f5K9dkf93jKdf03kFd", train([]))[1] == []
