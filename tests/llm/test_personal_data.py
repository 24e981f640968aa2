"""Personal data: plain patterns against direct regular expressions, and disguises.

All addresses and numbers here are made up for the tests.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm.personal_data import find_personal_data, identifiers, passes_luhn, plain_identifiers

DIRECT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def directly(text):
    for kind, pattern in DIRECT.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                yield kind, m.start(), m.end()


pieces = st.sampled_from(["a@b.c", "@", ".", "%", "x", "1", "25", "256", "0255", "4111111111111111", "+", " ", "-", "(", "é", "12345"])


@settings(max_examples=300, deadline=None)
@given(st.lists(pieces, max_size=25).map("".join))
def test_plain_identifiers_equal_the_patterns(text):
    assert sorted(plain_identifiers(text)) == sorted(directly(text))


def test_disguised_identifiers_are_mapped_to_their_source():
    for text, kind, value in [
        ("write to jоhn@example.com now", "email", "jоhn@example.com"),
        ("write to ann (at) example (dot) com now", "email", "ann (at) example (dot) com"),
        ("ann at mail dot example dot org", "email", "ann at mail dot example dot org"),
        ("jo​hn@example.com", "email", "jo​hn@example.com"),
        ("host one nine two dot one six eight dot zero dot one.", "ip", "one nine two dot one six eight dot zero dot one"),
        ("ring plus four nine one seven one two three four five six seven", "phone", "plus four nine one seven one two three four five six seven"),
        ("card ４" + "１" * 15, "card", "４" + "１" * 15),
    ]:
        _, added = identifiers(text)
        assert [(k, text[a:b]) for k, a, b in added] == [(kind, value)]


def test_prose_has_no_identifiers():
    for text in ["look at polka dot dresses", "meet at example.com", "one two three", "un deux trois, at six", "at dot com"]:
        assert identifiers(text) == ([], [])


def test_rows(spark):
    rows = [(1, "a@b.cc", 0), (1, "a@b.cc", 0), (2, None, 0), (3, "", 0), (None, "x" * 300_000 + " c@d.ee", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["value"], s["plain"]) for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert got == {1: [("email", 0, 6, "a@b.cc", True)], 2: [], 3: [], None: [("email", 300_001, 300_007, "c@d.ee", True)]}
    assert find_personal_data(docs).count() == len(rows)
    assert find_personal_data(docs.limit(0)).count() == 0
