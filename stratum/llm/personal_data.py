"""Personal data in texts, also where its writer has disguised it.

Plain patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Writers hide the same identifiers from such patterns: with letters of other scripts
that look alike, with digits spelled out, or with "(at)" and "dot". A transducer
rewrites these disguises into a normalised text and keeps, for every piece it wrote,
where in the source it came from. The patterns run once more on the normalised text,
and each new identifier is mapped back to the source characters that it was read from.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from stratum.llm.spans import Span, count_and_digest, span_column
from stratum.session import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers as the patterns read them, leftmost and not overlapping within a kind."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGITS.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


# Letters of the Cyrillic and Greek scripts, and the Latin ones they look like.
_LOOKALIKES = str.maketrans("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXo")
# Full-width forms stand at a fixed distance from ASCII; so do the digits of other scripts from their zero.
_LOOKALIKES |= {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
_LOOKALIKES |= {zero + d: ord("0") + d for zero in (0x0660, 0x06F0, 0x0966) for d in range(10)}
# Dots, hyphens, spaces and at signs that patterns do not expect.
_LOOKALIKES |= dict.fromkeys(map(ord, "․。｡"), ".") | dict.fromkeys(range(0x2010, 0x2014), "-")
_LOOKALIKES |= dict.fromkeys([0xA0, *range(0x2000, 0x200B), 0x202F, 0x3000], " ") | {0xFE6B: "@", 0x2212: "-"}
_HAS_LOOKALIKE = re.compile("[" + re.escape("".join(map(chr, _LOOKALIKES))) + "]")
# Soft hyphen, zero-width characters and the byte order mark.
_INVISIBLE = "­​-‍⁠﻿"

# The ten digits as spelled in English, German, French and Spanish.
_SPELLED = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
} | {"dot": ".", "point": ".", "plus": "+"}
_WORD = "(?:" + "|".join(sorted(_SPELLED, key=len, reverse=True)) + ")"
# Endings that make "name at host dot ending" an address rather than prose.
_ENDING = "(?:com|org|net|edu|gov|info|io|co|uk|de|fr|es|eu|us|ch|at|it|nl)"
_LABEL = "[A-Za-z0-9-]+"
_DISGUISE = re.compile(
    rf"""(?P<gone>[{_INVISIBLE}]+)
    |(?P<at>\s?[\[({{<]\s?(?:at|@)\s?[\])}}>]\s?)
    |(?P<dot>\s?[\[({{<]\s?(?:dot|\.)\s?[\])}}>]\s?)
    |(?P<bare>\s(?:at)\s(?={_LABEL}(?:\sdot\s{_LABEL})*\sdot\s{_ENDING}\b))
    |(?P<baredot>\sdot\s(?=(?:{_LABEL}\sdot\s)*{_ENDING}\b))
    |(?P<run>\b{_WORD}(?:[\s-]{{1,2}}(?:{_WORD}\b|[0-9]+))+)""",
    re.VERBOSE | re.IGNORECASE,
)
# What a text must hold for the pattern above to match it; most texts hold none of it.
_BRACKETED = re.compile(rf"[{_INVISIBLE}]|[\[({{<]\s?(?:at|dot|@|\.)\s?[\])}}>]", re.IGNORECASE)
_RUN = re.compile(rf"\b{_WORD}[\s-]{{1,2}}(?:{_WORD}\b|[0-9])")
_RUN_PIECE = re.compile(r"[^\s-]+")
_WRITTEN = {"gone": "", "at": "@", "dot": ".", "bare": "@", "baredot": "."}


def _may_be_disguised(text: str) -> bool:
    if _BRACKETED.search(text):
        return True
    text = text.lower()
    words = set(text.replace("-", " ").split())
    return "dot" in words or not words.isdisjoint(_SPELLED) and bool(_RUN.search(text))


class Normalised:
    """A text with its disguises rewritten, and the source range of every piece."""

    def __init__(self, source: str) -> None:
        text = source.translate(_LOOKALIKES) if _HAS_LOOKALIKE.search(source) else source
        self.changed = text is not source
        self._at, self._from, self._to, self._kept = [], [], [], []
        pieces, done, length = [], 0, 0

        def put(out: str, start: int, end: int, kept: bool) -> None:
            nonlocal length
            if out:
                self._at.append(length), self._from.append(start), self._to.append(end), self._kept.append(kept)
                pieces.append(out)
                length += len(out)

        for m in _DISGUISE.finditer(text) if _may_be_disguised(text) else ():
            self.changed = True
            put(text[done : m.start()], done, m.start(), True)
            done = m.end()
            if m.lastgroup != "run":
                put(_WRITTEN[m.lastgroup], m.start(), m.end(), False)
                continue
            for word in _RUN_PIECE.finditer(m[0]):
                a, b = m.start() + word.start(), m.start() + word.end()
                put(_SPELLED.get(word[0].lower(), word[0]), a, b, False)
        put(text[done:], done, len(text), True)
        self.text = "".join(pieces)

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """The source characters from which text[start:end] was read."""
        i, j = bisect_right(self._at, start) - 1, bisect_right(self._at, end - 1) - 1
        first = self._from[i] + (start - self._at[i] if self._kept[i] else 0)
        last = self._from[j] + end - self._at[j] if self._kept[j] else self._to[j]
        return first, last


def identifiers(text: str) -> tuple[list[Span], list[Span]]:
    """The identifiers that plain patterns find, and the disguised ones beside them."""
    plain = plain_identifiers(text)
    normalised = Normalised(text)
    if not normalised.changed:
        return plain, []
    added = []
    for kind, start, end in plain_identifiers(normalised.text):
        a, b = normalised.source_range(start, end)
        if text[a:b] != normalised.text[start:end]:
            added.append((kind, a, b))
    return plain, added


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, code-point range, value, and whether a
    plain pattern found it. Null and empty texts have no spans; repeated rows each get
    their own result; other columns are not read."""
    return docs.select("doc_id", span_column(docs["text"], identifiers, KINDS).alias("spans"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: plain identifiers by kind with their digest, and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", *count_and_digest(found["spans"], KINDS))
