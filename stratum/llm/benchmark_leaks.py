"""Benchmark items that stand in documents, also with small changes.

An item may differ from its copy in a set share of its characters. Split into one piece more
than it may have edits, at least one piece of it must stand in the copy unchanged. An
automaton finds all pieces of many items in one pass over a text; around each hit, Myers'
bit-parallel algorithm computes the edit distance of the whole item.
"""

from __future__ import annotations

import functools
import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import read_table

#: Edits that an item may have, as a share of its characters.
EDITS = 0.08
#: Shorter items, in characters, are found only as whole words and without edits. Ordinary texts
#: hold them too, so they are no reason to drop a document.
SHORTEST = 24
#: Characters of the items that go into one automaton, at most; more items take more passes.
BLOCK_CHARS = 4_000_000


def normalised(text: str) -> str:
    """The text as it is compared: lower case, with single spaces."""
    return " ".join(text.lower().split())


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """The fewest edits that turn ``item`` into a part of ``text``, and where that part ends.

    None if there are more than ``most``. The bits of each number are a column of the
    edit distance table, so a character costs a few operations whatever the item's length.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits, best = full, 0, len(item), None
    for end, char in enumerate(text, 1):
        match = masks.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        if edits <= most and (best is None or edits < best[0]):
            best = edits, end
    return best


def joined(ranges: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, with those that overlap made one."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], high)
        else:
            out.append((low, high))
    return out


class ItemSearch:
    """Finds a block of items in normalised texts."""

    def __init__(self, items: list[tuple[int | None, str]], share: float) -> None:
        import ahocorasick

        self.items = [(item_id, text, int(len(text) * share) * (len(text) >= SHORTEST)) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, most) in enumerate(self.items):
            cuts = [len(text) * i // (most + 1) for i in range(most + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((number, start))
        self._automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._automaton.add_word(piece, (len(piece), places))
        self._automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int | None, int, int]]:
        """Each item in the text: its id, its edits, and where it ends in the normalised text."""
        text = normalised(text)
        windows: dict[int, set[tuple[int, int]]] = {}
        for end, (length, places) in self._automaton.iter(text):
            for number, offset in places:
                _, item, most = self.items[number]
                begin = end + 1 - length - offset
                if len(item) < SHORTEST and (text[begin - 1 : begin].isalnum() or text[end + 1 : end + 2].isalnum()):
                    continue
                windows.setdefault(number, set()).add((max(0, begin - most), begin + len(item) + most))
        found = []
        for number, own in windows.items():
            item_id, item, most = self.items[number]
            hits = [(m[0], low + m[1]) for low, high in joined(own) if (m := best_match(item, text[low:high], most))]
            if hits:
                found.append((item_id, *min(hits)))
        return found


@functools.lru_cache(maxsize=2)
def _search(packed: bytes) -> ItemSearch:
    return ItemSearch(*pickle.loads(packed))


def item_blocks(items: DataFrame, shortest: int = 1) -> Iterator[list[tuple[int | None, str]]]:
    """The normalised items of at least ``shortest`` characters, in blocks of bounded size, one block in
    memory at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        text = normalised(row["text"])
        if len(text) < shortest:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row["item_id"], text))
        size += len(text)
    if block:
        yield block


def leaks_column(text: Column, items: list[tuple[int | None, str]], share: float = EDITS) -> Column:
    """The items of one block in every text; none in null."""
    packed = pickle.dumps((items, share))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<item_id:long,edits:int,end:int>>")
    def leaks(texts: pa.Array) -> pa.Array:
        find = _search(packed).find
        return pa.array([[dict(zip(("item_id", "edits", "end"), hit, strict=True)) for hit in find(t.as_py() or "")] for t in texts], kind)

    return leaks(text)


def find_leaks(docs: DataFrame, items: DataFrame, share: float = EDITS) -> DataFrame:
    """One row for each item in a document: ``doc_id``, ``item_id``, ``edits``, and ``end``, where
    the item ends in the normalised text. Of several places, the one with fewest edits counts.
    Items of fewer than ``SHORTEST`` characters must stand there as whole words, unchanged.
    Repeated rows and repeated items each have their own results; null and empty texts have none."""
    found = docs.select("doc_id", "text").limit(0).select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("edits"), F.lit(0).alias("end"))
    for block in item_blocks(items):
        hits = docs.select("doc_id", F.explode(leaks_column(docs["text"], block, share)).alias("hit"))
        found = found.union(hits.select("doc_id", "hit.*"))
    return found


def keep_clean(docs: DataFrame, items: DataFrame, share: float = EDITS) -> DataFrame:
    """The documents that hold no item of ``SHORTEST`` characters or more, with all their columns. Null and
    empty texts hold none; repeated rows all stay or all go."""
    for block in item_blocks(items, SHORTEST):
        docs = docs.where(F.size(leaks_column(docs["text"], block, share)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item in every document."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
