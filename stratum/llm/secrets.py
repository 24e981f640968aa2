"""Secrets in texts, tagged by a linear-chain conditional random field.

Plain patterns find credentials that are assigned to a telling name, access keys and long
hexadecimal strings. Others have no fixed form; what gives them away is their shape and the
words around them. The field tags every word as the begin of a secret, inside one or outside,
from the shape of the word and of its neighbours and from how much of the document looks
like code. It is trained on a bounded sample of the documents themselves, into which made-up
secrets are written, and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.spans import Span, count_and_digest, span_column
from stratum.session import read_table

KINDS = ("assign", "access", "hex")
#: Documents that the training reads, at most, and characters of each around made-up secrets.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 400, 1_000

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")


def plain_secrets(text: str) -> list[Span]:
    """Secrets as the patterns read them, leftmost and not overlapping within a kind."""
    assigns = _ASSIGN.finditer(text) if "=" in text or ":" in text else ()
    found = [("assign", m.start(), m.end()) for m in assigns if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


OUTSIDE, BEGIN, INSIDE = range(3)
#: How far a word's neighbours count.
REACH = 2
_CORE = re.compile(r"[A-Za-z0-9+/_.=~$!@#%^&*-]+")
_NAMES = re.compile(r"pass|secret|token|key|credential|auth|bearer|login", re.IGNORECASE)
_DIGIT = re.compile(r"[0-9]")
_CHANGES = re.compile(r"[0-9]+|[a-z]+|[A-Z]+")
#: Numbers of values of the parts of a shape: length, kinds of characters, changes between them, role.
_PARTS = (6, 16, 5, 4)
SHAPES = int(np.prod(_PARTS))
#: Steps of the share of words with signs of code.
CODE_STEPS = 4


def shape(word: str) -> int:
    """The shape of a word as one number: its length, which kinds of characters it has, how
    often these change, and whether it is a telling name, a sign of assignment, or hexadecimal."""
    core = max(_CORE.findall(word), key=len, default="")
    length = min(len(core).bit_length(), _PARTS[0] - 1) if len(core) < 64 else 0
    kinds = (core != core.upper()) + 2 * (core != core.lower()) + 4 * bool(_DIGIT.search(core)) + 8 * (not core.isalnum())
    changes = min(len(_CHANGES.findall(core)) // 2, _PARTS[2] - 1)
    if _NAMES.search(word):
        role = 1
    elif word.strip("\"'") in ("=", ":", ":=", "=>", "is", "->"):
        role = 2
    else:
        role = 3 * (len(core) >= 12 and not core.strip("0123456789abcdefABCDEF"))
    return int(np.ravel_multi_index((length, kinds, changes, role), _PARTS))


class Shapes(dict):
    """The shapes of words seen before, up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = shape(word)
        return found


_SHAPES = Shapes()


def shapes_of(words: list[str]) -> tuple[np.ndarray, int]:
    """The shape of each word, and the step of the share of words that look like code."""
    shapes = np.fromiter(map(_SHAPES.__getitem__, words), np.int64, len(words))
    roles = shapes % _PARTS[-1]
    return shapes, min(int(np.sqrt((roles > 0).mean()) * 2 * CODE_STEPS), CODE_STEPS - 1) if len(words) else 0


@dataclass(frozen=True)
class SecretTagger:
    """Scores of the three tags by the shapes around a word and by the document, and of each
    tag after another."""

    around: np.ndarray  # (2 * REACH + 1, SHAPES, 3)
    document: np.ndarray  # (CODE_STEPS, 3)
    after: np.ndarray  # (3, 3)

    def scores(self, shapes: np.ndarray, step: int) -> np.ndarray:
        out = self.around[REACH][shapes] + self.document[step]
        for d in range(1, REACH + 1):
            out[d:] += self.around[REACH - d][shapes[:-d]]
            out[:-d] += self.around[REACH + d][shapes[d:]]
        return out

    def tag(self, words: list[str]) -> list[tuple[int, int]]:
        """The ranges of words tagged as secrets in the best sequence of tags.

        A word whose outside score leads by more than any change of its two transitions can
        make up for is outside in the best sequence. That settles nearly all words at once,
        and cuts the sequence into short pieces that are decoded one by one.
        """
        shapes, step = shapes_of(words)
        scores = self.scores(shapes, step)
        slack = 2 * (self.after.max() - self.after.min())
        open_at = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= slack)
        out: list[tuple[int, int]] = []
        for piece in np.split(open_at, np.flatnonzero(np.diff(open_at) > 1) + 1):
            if len(piece):
                out += self._decode(scores[piece], int(piece[0]), piece[-1] + 1 == len(words))
        return out

    def _decode(self, scores: np.ndarray, first: int, ends: bool) -> list[tuple[int, int]]:
        best = scores[0] + (self.after[OUTSIDE] if first else 0)
        back = []
        for own in scores[1:]:
            reach = best[:, None] + self.after
            back.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + own
        tags = [int((best + (0 if ends else self.after[:, OUTSIDE])).argmax())]
        for previous in reversed(back):
            tags.append(int(previous[tags[-1]]))
        out: list[tuple[int, int]] = []
        for i, tag in enumerate(reversed(tags), first):
            if tag == INSIDE and out and out[-1][1] == i:
                out[-1] = out[-1][0], i + 1
            elif tag != OUTSIDE:
                out.append((i, i + 1))
        return out


def made_up_secret(random: np.random.Generator) -> tuple[str, list[str]]:
    """An introduction and a secret of one to three words, as people and programs write them."""
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    draw = lambda letters, n: "".join(letters[i] for i in random.integers(0, len(letters), n))
    forms = (
        lambda: draw(lower[:6] + digits, 2 * random.integers(8, 33)),
        lambda: draw(lower + lower.upper() + digits, random.integers(16, 60)),
        lambda: draw(lower + lower.upper() + digits + "+/", 4 * random.integers(5, 16)) + "==",
        lambda: "-".join(draw(lower[:6] + digits, n) for n in (8, 4, 4, 4, 12)),
        lambda: draw(lower, 2) + "_" + draw(lower + lower.upper() + digits, random.integers(20, 40)),
        lambda: draw(lower, random.integers(4, 8)).title() + draw(digits, random.integers(2, 5)) + draw("!$#%", 1) + draw(lower.upper() + digits, 3),
    )
    form = random.integers(len(forms))
    names = ("password", "the password is", "token:", "secret =", "api_key =", "Authorization: Bearer", "key", "credentials:", "login with", "auth token", "", "")
    quote = random.choice(["", "", '"', "'"])
    words = [str(forms[form]()) for _ in range(1 + (random.random() < 0.1) + (random.random() < 0.05))]
    words[0], words[-1] = quote + words[0], words[-1] + quote
    return str(names[random.integers(len(names))]), words


def examples(texts: list[str], random: np.random.Generator) -> list[tuple[list[str], np.ndarray]]:
    """Pieces of texts with made-up secrets among the words, and the tag of each word. What plain
    patterns find there is tagged too; one piece in three has no made-up secret."""
    out = []
    for text in texts:
        start = int(random.integers(0, max(1, len(text) - SAMPLE_CHARS)))
        text = text[start : start + SAMPLE_CHARS]
        plain = [(a, b) for _, a, b in plain_secrets(text)]
        words, tags = [], []
        for m in re.finditer(r"\S+", text):
            secret = any(a < m.end() and m.start() < b for a, b in plain) and len(m[0]) > 8
            words.append(m[0])
            tags.append(BEGIN if secret else OUTSIDE)
        for _ in range(random.integers(0, 3)):
            at, (lead, secret) = int(random.integers(0, len(words) + 1)), made_up_secret(random)
            words[at:at] = lead.split() + secret
            tags[at:at] = [OUTSIDE] * len(lead.split()) + [BEGIN] + [INSIDE] * (len(secret) - 1)
        if words:
            out.append((words, np.array(tags)))
    return out


def train(texts: list[str], rounds: int = 6, seed: int = 0) -> SecretTagger:
    """Fit the field by stochastic gradient ascent on the likelihood of the right tags.

    Expected counts of tags and transitions come from the forward and backward sums. A tagger
    trained on no texts tags nothing.
    """
    random = np.random.default_rng(seed)
    around, document, after = np.zeros((2 * REACH + 1, SHAPES, 3)), np.zeros((CODE_STEPS, 3)), np.zeros((3, 3))
    around[REACH, :, OUTSIDE] = 1.0
    tagger, step_size = SecretTagger(around, document, after), 0.2
    for _ in range(rounds):
        for words, tags in examples(texts, random):
            shapes, step = shapes_of(words)
            scores, n = tagger.scores(shapes, step), len(words)
            forward, backward = scores.copy(), np.zeros((n, 3))
            for i in range(1, n):
                forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + after, axis=0)
            for i in range(n - 2, -1, -1):
                backward[i] = np.logaddexp.reduce(after + (scores[i + 1] + backward[i + 1])[None, :], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            wrong = np.eye(3)[tags] - np.exp(forward + backward - total)
            pairs = np.exp(forward[:-1, :, None] + after + (scores[1:] + backward[1:])[:, None, :] - total)
            after += step_size * 0.1 * (np.bincount(tags[:-1] * 3 + tags[1:], minlength=9).reshape(3, 3) - pairs.sum(axis=0))
            document[step] += step_size * 0.01 * wrong.sum(axis=0)
            for d in range(-REACH, REACH + 1):
                seen, own = (shapes[: n + d], wrong[-d:]) if d < 0 else (shapes[d:], wrong[: n - d])
                np.add.at(around[REACH + d], seen, step_size * own)
        step_size *= 0.7
    return tagger


def covered(start: int, end: int, spans: list[Span]) -> bool:
    """Whether the spans together cover every character from ``start`` to ``end``."""
    for _, a, b in sorted(spans, key=lambda s: s[1]):
        if a <= start:
            start = max(start, b)
    return start >= end


def secrets_in(text: str, tagger: SecretTagger) -> tuple[list[Span], list[Span]]:
    """The secrets that plain patterns find, and the tagged ones that these do not cover in full.

    A pattern can end inside a secret, at a character that it does not expect; the tagged span
    then has the whole secret.
    """
    plain = plain_secrets(text)
    words = text.split()
    tagged = tagger.tag(words) if words else []
    if not tagged:
        return plain, []
    at = [m.span() for m in re.finditer(r"\S+", text)]
    added = []
    for first, end in tagged:
        start, stop = at[first][0], at[end - 1][1]
        value = text[start:stop].strip("\"'`,;:()[]{}<>")
        start = text.index(value, start) if value else start
        if len(value) >= 6 and not covered(start, start + len(value), plain):
            added.append(("assign", start, start + len(value)))
    return plain, added


def train_on(docs: DataFrame) -> SecretTagger:
    """A tagger trained on at most SAMPLE_DOCUMENTS documents, chosen by a hash of their ids."""
    docs = docs.where("text is not null").select(F.xxhash64("doc_id", "text").alias("order"), "doc_id", "text")
    # The bound is found on the hashes alone, so no task sends texts that are not chosen.
    last = docs.select("order").orderBy("order").limit(SAMPLE_DOCUMENTS).agg(F.max("order")).first()[0]
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length("text") - 2 * SAMPLE_CHARS)) + 1
    piece = F.substring("text", start.cast("int"), F.lit(2 * SAMPLE_CHARS)).alias("piece")
    chosen = docs.where(F.col("order") <= F.lit(last)).select("order", piece)
    return train([r["piece"] for r in chosen.orderBy("order", "piece").limit(SAMPLE_DOCUMENTS).collect()])


def find_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: kind, code-point range, value, and whether a plain
    pattern found it; tagged secrets are of kind "assign". Null and empty texts have no spans;
    repeated rows each get their own result; other columns are not read."""
    return docs.select("doc_id", span_column(docs["text"], lambda text: secrets_in(text, tagger), KINDS).alias("spans"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: plain secrets by kind with their digest, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = find_secrets(docs, train_on(docs))
    return found.select("doc_id", *count_and_digest(found["spans"], KINDS))
