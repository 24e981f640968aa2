"""Grouping spelling variants of words.

Two words are near if one edit of one character turns one into the other. Then the characters
that they share at the front and at the back are as many as the longer word has, less one.
Words stand as rows of padded code points, and whole tiles of words are compared with each
other at once.

Which words meet in a tile follows from where the edit can be. Cut into three pieces, two
near words share two of them, so a word has a key for each pair of pieces. A pair of words
counts only under the key that belongs to the place of its edit, so it counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.llm.parts import parts
from stratum.llm.stages import written

#: What parts words: all but Latin letters.
BETWEEN_WORDS = "[^A-Za-zÀ-ÿ]+"
#: Words of a group that a task compares with as many others; larger groups are dealt to tasks.
BLOCK = 1024
#: Pairs of words compared at once.
TILE = 1 << 22


def word_counts(docs: DataFrame) -> DataFrame:
    """Each ``word`` of column ``text`` in small letters (A to Z only) and ``n``, how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch["text"]):
                words = pc.list_flatten(pc.split_pattern_regex(pc.ascii_lower(batch["text"][part]), BETWEEN_WORDS))
                counts = words.value_counts()
                yield pa.record_batch([counts.field(0), counts.field(1)], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def _cuts(longest: np.ndarray | Column) -> tuple:
    """Where the second and third piece start, for pairs whose longer word has this length."""
    third = F.floor((longest + 1) / 3).cast("int") if isinstance(longest, Column) else (longest + 1) // 3
    return third, third * 2


def piece_keys(words: DataFrame) -> DataFrame:
    """``words`` once for each of its keys: ``longest``, the length of the longer word of the pairs
    that the key is for, ``piece``, the number of the piece left out, and ``key``."""
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1))
    sized = words.withColumn("longest", longest)
    first, second = _cuts(F.col("longest"))
    word, size, back = F.col("word"), F.length("word"), F.col("longest")
    keys = [
        F.substr(word, size - (back - first) + 1),
        F.concat(F.substr(word, F.lit(1), first), F.lit(" "), F.substr(word, size - (back - second) + 1)),
        F.substr(word, F.lit(1), second),
    ]
    return sized.select("*", F.posexplode(F.array(*keys)).alias("piece", "key"))


def _matrix(words: pa.Array, width: int, at_end: bool) -> np.ndarray:
    """The code points of words, one row for each, padded with zeros at one side."""
    pad = pc.utf8_lpad if at_end else pc.utf8_rpad
    flat = "".join(pad(words, width, "\0").to_pylist())
    return np.frombuffer(flat.encode("utf-32-le"), np.uint32).reshape(-1, width)


def _near(front: np.ndarray, back: np.ndarray, size: np.ndarray, longest: np.ndarray, piece: np.ndarray, left: slice) -> np.ndarray:
    """Which words of each group (axis 0) are near which: rows ``left`` against all rows."""
    alive = np.ones((len(front), front[:, left].shape[1], front.shape[1]), bool)
    shared = [np.zeros(alive.shape, np.uint8 if front.shape[2] < 128 else np.int32) for _ in range(2)]
    for points, order, total in ((front, range(front.shape[2]), shared[0]), (back, range(back.shape[2] - 1, -1, -1), shared[1])):
        alive[:] = True
        for at in order:
            alive &= points[:, left, None, at] == points[:, None, :, at]
            if not alive.any():
                break
            total += alive
    a, b = size[:, left, None], size[:, None, :]
    first, second = (cut[:, None, None] for cut in _cuts(longest))
    edited = (shared[0] >= first).astype(np.uint8) + (shared[0] >= second)
    top = longest[:, None, None]
    edit = (shared[0] < top) & (shared[0] + shared[1] >= top - 1)
    return edit & (np.maximum(a, b) == top) & (np.minimum(a, b) >= top - 1) & (edited == piece[:, None, None])


def compare_tiles(rows: pa.Table) -> pa.Table:
    """What each word has near it within its group. ``rows`` holds whole groups, one after the
    other, with the words of a group in order and no word twice."""
    keys = [rows[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("longest", "piece", "key", "a", "b")]
    new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(rows)))
    words, n, block = rows["word"].combine_chunks(), rows["n"].to_numpy(), rows["block"].to_numpy()
    size, longest, piece = pc.utf8_length(words).to_numpy(), rows["longest"].to_numpy(), rows["piece"].to_numpy()
    crossing = rows["a"].to_numpy() != rows["b"].to_numpy()
    found: list[tuple[np.ndarray, ...]] = []
    # Groups of similar size, with words of similar length, are padded to one tile.
    kinds = np.stack([np.ceil(np.log2(sizes)).astype(int), longest[starts]])
    for power, width in np.unique(kinds, axis=1).T.tolist():
        rank = 1 << power
        alike = np.flatnonzero((kinds[0] == power) & (kinds[1] == width))
        step = max(1, TILE // rank**2)
        for group in (alike[i : i + step] for i in range(0, len(alike), step)):
            at = starts[group, None] + np.arange(rank)
            real = np.arange(rank) < sizes[group, None]
            at = np.where(real, at, starts[group, None])
            flat = pa.array(at.ravel())
            front, back = (_matrix(words.take(flat), width, side).reshape(*at.shape, width) for side in (False, True))
            for left in (slice(i, i + TILE // rank) for i in range(0, rank, TILE // rank)):
                near = _near(front, back, size[at], longest[starts[group]], piece[starts[group]], left)
                near &= real[:, left, None] & real[:, None, :]
                near &= ~crossing[at[:, :1, None]] | (block[at[:, left], None] != block[at[:, None, :]])
                count = near.sum(axis=2)
                g, i = np.nonzero(count)
                # Words are in order, so the first of the most frequent is the smallest of them.
                best = np.where(near[g, i], n[at[g]], -1).argmax(axis=1)
                found.append((at[:, left][g, i], count[g, i], at[g, best]))
    own, count, best = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int),) * 3
    return pa.table({"word": words.take(pa.array(own)), "near": count, "fewer": -n[best], "form": words.take(pa.array(best))})


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: ``word``, ``n_near`` (how many), and ``form_n`` and ``form``, the
    most frequent of these and its count; the smaller word wins a tie.

    ``words`` has ``word``, each once, and ``n``. All words of a group are compared: one of more
    than ``BLOCK`` words is dealt into blocks, and a task compares two of them.
    """
    group = Window.partitionBy("longest", "piece", "key")
    keyed = piece_keys(words).withColumn("members", F.count("*").over(group)).withColumn("reach", F.max(F.length("word")).over(group))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("word", "key"), blocks).cast("int")
    dealt = keyed.where("members > 1 and reach = longest").select("longest", "piece", "key", "word", "n", own.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    names = ["longest", "piece", "key", "a", "b"]
    dealt = dealt.withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            # The last group of a batch may go on in the next one.
            last, ends = [batch[c][len(batch) - 1] for c in names], len(batch)
            while ends and all(batch[c][ends - 1] == value for c, value in zip(names, last, strict=True)):
                ends -= 1
            if ends or (held and [held[-1][c][0] for c in names] != last):
                yield from compare_tiles(pa.Table.from_batches([*held, batch.slice(0, ends)])).to_batches()
                held = []
            held.append(batch.slice(ends))
        if held:
            yield from compare_tiles(pa.Table.from_batches(held)).to_batches()

    found = dealt.repartition(*names).sortWithinPartitions(*names, "word").mapInArrow(compare, "word string, near long, fewer long, form string")
    best = F.min(F.struct("fewer", "form")).alias("best")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best).select("word", "n_near", (-F.col("best.fewer")).alias("form_n"), F.col("best.form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where following ``form`` from each ``word`` ends: ``word`` and ``root``.

    Each turn doubles how far every word has come, so a chain of 1,000 forms takes ten turns.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("at"), F.col("root").alias("ahead"))
        further = roots.join(ahead, F.col("root") == F.col("at"), "left")
        roots = written(further.select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Group the words of all texts by spelling.

    Words are runs of Latin letters, with A to Z in small letters, of ``least_length`` letters and
    ``least_count`` occurrences. Returns one row for each:

    - ``word``, ``n`` (occurrences) and ``n_near`` (how many other words are one edit away);
    - ``form``, the most frequent near word, and ``form_n``, its count, if it occurs at least
      ``times`` times as often as the word; null otherwise. The smaller word wins a tie;
    - ``root``, where following forms ends: the word itself if it has none.

    Null and empty texts have no words; repeated rows count again. Only ``text`` is read.
    """
    counted = word_counts(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = written(counted, "spelling-words")
    near = written(near_words(words), "spelling-near")
    known = words.join(near, "word", "left")
    accepted = F.col("form_n") >= times * F.col("n")
    known = known.withColumns({"form": F.when(accepted, F.col("form")), "form_n": F.when(accepted, F.col("form_n"))})
    roots = last_forms(known.where("form is not null"))
    columns = ["word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"]
    return known.join(roots, "word", "left").select(*columns)
