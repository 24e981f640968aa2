"""Removing passages that an earlier document, or the same one, already holds.

A window of words is repeated if its words also start at an earlier place. Hashing every
window of every document and grouping them all would move far more data than the corpus.
So a first pass hashes shorter windows, the anchors, at places that a difference cover picks:
for any two places there is a small shift that puts both on the cover, modulo its period.
Two equal windows therefore share an anchor, wherever they start. Only windows around an
anchor that occurs twice are hashed whole in a second pass, and these decide.

Before anything is moved, each batch of documents settles the repeats within itself, so a
passage that a large part of the corpus holds sends one row for each batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.llm.stages import written
from stratum.session import read_table

#: Words of a window.
WINDOW = 20
#: Every number modulo the period is a difference of two of these.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Words of an anchor: what is left of a window after the largest shift.
ANCHOR = WINDOW - PERIOD + 1

_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, (2, WINDOW), np.uint64) | np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, starts: np.ndarray, length: int, which: int) -> np.ndarray:
    """The hash of ``length`` words from each start; ``which`` picks one of two hash functions."""
    mixed = np.zeros(len(starts), np.uint64)
    for i in range(length):
        mixed += words[starts + i] * _MULTIPLIERS[which, i]
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def anchor_places(n: int) -> np.ndarray:
    """Where the anchors of a document of n words start."""
    places = np.arange(n - ANCHOR + 1 if n >= WINDOW else 0)
    return places[np.isin(places % PERIOD, COVER)]


def near_anchors(anchors: np.ndarray, n: int) -> np.ndarray:
    """The starts of all windows that hold one of the anchors."""
    edges = np.zeros(n + 2, np.int32)
    np.add.at(edges, np.maximum(anchors - (PERIOD - 1), 0), 1)
    np.add.at(edges, np.minimum(anchors, n - WINDOW) + 1, -1)
    return np.flatnonzero(np.cumsum(edges) > 0)


def _settle(hashes: list[np.ndarray], ids: np.ndarray, at: np.ndarray, first_too: bool) -> pa.RecordBatch:
    """One batch's hashes, where only the first place of each keeps its key. The others are known
    to be repeated; they get keys of their own, which spreads them over all tasks. With
    ``first_too``, the first place is also marked if there are others."""
    order = np.lexsort((at, ids, *hashes[::-1]))
    hashes, ids, at = [h[order] for h in hashes], ids[order], at[order]
    same = np.zeros(len(at), bool)
    same[1:] = np.all([h[1:] == h[:-1] for h in hashes], axis=0)
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))
    repeated = same & ((ids != ids[first]) | (at != at[first]))
    keys = np.where(repeated, ids * np.int64(0x9E3779B97F4A7C1), hashes[0])
    hashes[1:] = [np.where(repeated, 0, h >> 32).astype(np.int32) for h in hashes[1:]]
    if first_too:
        repeated[:-1] |= same[1:]
    columns = {"key": keys} | {"second": h for h in hashes[1:]} | {"id": ids, "at": at.astype(np.int32), "repeated": repeated}
    return pa.record_batch(list(map(pa.array, columns.values())), names=list(columns))


def _hashed(docs: DataFrame, starts: Callable[[np.ndarray, int], np.ndarray], length: int, functions: int, first_too: bool) -> DataFrame:
    """The hashes of ``length`` words from the ``starts`` in each document of columns ``doc_id``,
    ``text`` and ``places``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes: list[list[np.ndarray]] = [[] for _ in range(functions)]
            ids, all_at = [], []
            for doc_id, text, places in zip(batch["doc_id"].to_numpy(), batch["text"], batch["places"], strict=True):
                words = text.as_py().encode().split()
                at = starts(places.values.to_numpy(), len(words))
                if len(at):
                    own = word_hashes(words)
                    for which, column in enumerate(hashes):
                        column.append(window_hashes(own, at, length, which))
                    ids.append(np.full(len(at), doc_id))
                    all_at.append(at)
            if ids:
                yield _settle([np.concatenate(h) for h in hashes], np.concatenate(ids), np.concatenate(all_at), first_too)

    return docs.mapInArrow(run, "key long, " + "second int, " * (functions - 1) + "id long, at int, repeated boolean")


def repeated_starts(docs: DataFrame) -> DataFrame:
    """Per document with repeated windows: ``id``, and ``places``, where these windows start.

    ``docs`` has the columns ``doc_id`` and ``text`` alone.
    """
    known = docs.where("doc_id is not null and text is not null").withColumn("places", F.array().cast("array<int>"))
    anchors = _hashed(known, lambda _, n: anchor_places(n), ANCHOR, functions=1, first_too=True)
    times = F.count("*").over(Window.partitionBy("key"))
    shared = anchors.withColumn("times", times).where("times > 1 or repeated").groupBy("id").agg(F.collect_list("at").alias("places"))
    shared = written(shared, "shared-anchors")
    around = docs.join(shared, docs["doc_id"] == shared["id"], "left").where("places is not null and text is not null")
    windows = _hashed(around.select("doc_id", "text", "places"), near_anchors, WINDOW, functions=2, first_too=False)
    # Equal rows tie at the same place and do not repeat each other.
    rank = F.rank().over(Window.partitionBy("key", "second").orderBy("id", "at"))
    return windows.withColumn("rank", rank).where("rank > 1 or repeated").groupBy("id").agg(F.collect_list("at").alias("places"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row's words without those that a repeated window covers.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by single
    spaces. Earlier means a smaller id, or an earlier place in the same document. Null, empty
    and short texts lose nothing; nor do rows without an id, which others do not repeat either.
    Rows that repeat an id count as one document. Other columns are not read.
    """
    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                if places.is_valid:
                    edges = np.zeros(len(words) + WINDOW + 1, np.int32)
                    starts = np.minimum(places.values.to_numpy(), len(words))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + WINDOW, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[: len(words)] == 0)]
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            columns = [batch["doc_id"], counts, removed, pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.record_batch([pa.array(c, f.type) if isinstance(c, list) else c for c, f in zip(columns, out, strict=True)], schema=out)

    docs = docs.select("doc_id", "text")
    starts = written(repeated_starts(docs), "repeated-starts")
    marked = docs.join(starts, docs["doc_id"] == starts["id"], "left").select("doc_id", "text", "places")
    return marked.mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat earlier ones, and the digest of those kept."""
    kept = remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
