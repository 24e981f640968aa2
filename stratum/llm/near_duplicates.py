"""Documents that share most of their five-word sequences.

MinHash values of two documents agree with a probability equal to the Jaccard similarity of
their shingle sets. Documents that agree on one of many bands of values become candidates.
Their values are then compared a few at a time: after each step, the agreements so far give
a posterior for the similarity, and pairs that can hardly reach the threshold are dropped.
The similarity of the rest is computed exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.links import compare_groups, none_shared_before, summarise
from stratum.llm.stages import written
from stratum.session import read_table

#: Words of a shingle.
SHINGLE = 5
#: Bands of MinHash values, and values of a band: two documents with a similarity of 0.8 agree
#: on no band about once in 200,000 times.
BANDS, ROWS = 40, 6
#: Values compared in one step, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 24, 1e-6
#: Documents of one group that a task compares with as many others.
BLOCK = 128

_RANDOM = np.random.default_rng(20_240_229)
_FACTORS, _OFFSETS = (_RANDOM.integers(0, 1 << 32, (2, BANDS * ROWS), np.uint32) | np.uint32(1))
_MIX = _RANDOM.integers(0, 1 << 63, (2, BANDS, ROWS), np.uint64) | np.uint64(1)


def shingles(words: list[bytes]) -> np.ndarray:
    """The different shingles of a document as 64-bit hashes. One of fewer words is a single one."""
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def min_hashes(shingled: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of the random orders."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    short = (shingled >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        np.minimum(least, (short[start : start + 2048, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band; keys of different bands do not meet."""
    rows = values.reshape(BANDS, ROWS).astype(np.uint64)
    mixed = (rows * _MIX[0] + _MIX[1]).sum(axis=1, dtype=np.uint64)
    return (mixed ^ mixed >> np.uint64(31)).view(np.int64)


def fewest_agreements(threshold: float) -> list[tuple[int, int]]:
    """After so many compared values, the fewest agreements that keep a pair.

    With every similarity equally likely at first, the posterior probability of at least t
    after m agreements in n is the binomial distribution function of m for n + 1 trials.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        reach, m = 0.0, -1
        while reach < TOLERANCE:
            m += 1
            reach += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The exact similarity of every set of one side with every set of the other."""
    sides = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*sides)
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common), 8192):  # as many columns at a time as fit in little memory
        part, marks = common[start : start + 8192], []
        for side in (left, right):
            marks.append(np.zeros((len(side), len(part)), np.float32))
            for mark, own in zip(marks[-1], side, strict=True):
                at = np.searchsorted(part, own)
                at[at == len(part)] = 0
                mark[at[part[at] == own]] = 1
        both += marks[0] @ marks[1].T
    sizes = [np.array([len(s) for s in side], np.float64) for side in (left, right)]
    return both / np.maximum(sizes[0][:, None] + sizes[1] - both, 1)


def similar(left: list[list[bytes]], right: list[list[bytes]], threshold: float) -> np.ndarray:
    """Which documents of one side have a similarity of ``threshold`` or more with which of the other."""
    sets = [[shingles(words) for words in side] for side in (left, right)]
    values = [np.stack([min_hashes(s) for s in side]) for side in sets]
    agreed = np.zeros((len(left), len(right)), np.int32)
    alive = np.ones(agreed.shape, bool)
    done = 0
    for n, fewest in fewest_agreements(threshold):
        agreed += (values[0][:, None, done:n] == values[1][None, :, done:n]).sum(axis=2, dtype=np.int32)
        alive &= agreed >= fewest
        done = n
        if not alive.any():
            return alive
    i, j = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    exact = jaccard([sets[0][k] for k in i], [sets[1][k] for k in j])
    alive[np.ix_(i, j)] &= exact >= threshold
    return alive


def fingerprints(docs: DataFrame) -> DataFrame:
    """For documents with an id and words: ``id``, ``digest`` of the words, and ``bands``."""
    out = pa.schema([("id", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, list, list] = ([], [], [])
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if words := text.as_py().encode().split():
                    found = doc_id.as_py(), hashlib.blake2b(b" ".join(words), digest_size=16).digest(), band_keys(min_hashes(shingles(words)))
                    for column, value in zip(rows, found, strict=True):
                        column.append(value)
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(rows, out, strict=True)], schema=out)

    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    return known.mapInArrow(run, "id long, digest binary, bands array<long>")


def link_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """For every row: ``doc_id``, ``class_id`` (smallest id that links lead to, its own included)
    and ``n_links`` (other rows with a similarity of ``threshold`` or more).

    Documents of the same words count as one with copies. Rows without an id and texts without
    words link with nothing. Rows that repeat an id take part with all their texts.
    """
    prints = written(fingerprints(docs), "fingerprints")
    first = F.min(F.struct("id", "bands"))
    classes = prints.groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies"))
    classes = classes.select("digest", "first.id", "copies", "first.bands")
    # A band's group goes by its smallest id, so documents that meet in many bands share few groups.
    bands = classes.select("id", "copies", F.explode("bands").alias("band"))
    groups = bands.groupBy("band").agg(F.min("id").alias("group"), F.count("*").alias("n")).where("n > 1")
    members = bands.join(groups, "band").select("group", "id", "copies").distinct()

    def compare(left: pa.Table, right: pa.Table, group: int) -> np.ndarray:
        first = none_shared_before(left["groups"].to_pylist(), right["groups"].to_pylist(), group)
        words = [[t.encode().split() for t in side["text"].to_pylist()] for side in (left, right)]
        return first & similar(*words, threshold)

    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
    found = compare_groups(members, texts, compare, BLOCK)
    linked = summarise(classes.select("digest", "id", "copies"), found, "document-links").select("digest", "n_links", "component")
    by_id = prints.select("id", "digest").join(linked, "digest").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    joined = docs.select("doc_id").join(by_id, F.col("doc_id") == F.col("id"), "left")
    return joined.select("doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates and the links of every document."""
    return link_documents(read_table(spark, sf_dir, "documents"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns.

    Rows are told apart by a 64-bit hash of id and text, so different texts that share an id do
    not remove each other. Of rows that repeat both, one stays; rows without an id all stay, and
    so does one row of each id without a text.
    """
    name = next(n for n in (f"row{i or ''}" for i in range(len(docs.columns) + 1)) if n not in docs.columns)
    mark, known = F.xxhash64("text"), docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    known = known.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", mark.alias("mark"), "text")
    classes = link_documents(known.select(F.col("key").alias("doc_id"), "text")).where("n_links > 0")
    classes = classes.select(F.col("doc_id").alias("key"), "class_id").distinct()
    linked = written(known.drop("text").distinct().join(classes, "key"), "linked-documents")
    first = linked.groupBy("class_id").agg(F.min(F.struct("doc_id", "key")).alias("first")).select("first.key")
    gone = linked.join(first, "key", "left_anti").select("doc_id", "mark")
    # The join and the removal of repeated rows have the same keys, so texts are shuffled once.
    marked = docs.withColumn(name, F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(mark))
    left = marked.join(gone, (marked["doc_id"] == gone["doc_id"]) & (marked[name] == gone["mark"]), "left_anti")
    return left.dropDuplicates(["doc_id", name]).drop(name)
