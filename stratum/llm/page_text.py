"""The main text of web pages, found by a recurrent network over their blocks.

Whether a block belongs to the article often shows only in its surroundings: a short line
between long paragraphs does, the same line among links does not. So a long short-term
memory reads the blocks of a page in both directions, and each block is judged by what both
have seen. It reads hashed vectors of the tags around a block and of its words.

No labelled pages are needed. The network learns from pages that it lays out itself, of the
parts that pages have, in many orders and mark-ups, so the same page always gives the same text.
"""

from __future__ import annotations

import math
import zlib
from functools import lru_cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import page_layouts
from stratum.llm.page_blocks import Block, blocks
from stratum.session import read_table

#: Lengths of the vectors for the tags around a block, for its own tag, and for its words.
TAGS, OWN, WORDS = 96, 24, 24
#: Further inputs: length, share of links, closing sign, whether there are tags around.
INPUTS = TAGS + OWN + WORDS + 4
#: Units of the memory that reads in one direction.
UNITS = 24
#: Pages to learn from, how many of them make a step, how often they are read, and how far a step goes.
PAGES, PER_STEP, TURNS, RATE = 4096, 64, 4, 0.01
#: Blocks that are judged at once, padding included, unless one page has more.
AT_ONCE = 20_000


def _hashed(names: list[bytes], length: int) -> np.ndarray:
    """Names as a sum of signed unit vectors."""
    codes = np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    return np.bincount(codes % length, 1 - 2 * (codes >> 20 & 1), length)


@lru_cache(1 << 12)
def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    around = {word.encode() for tag in path for word in tag} - {b"html", b"body"}
    return np.concatenate([_hashed(list(around), TAGS), _hashed([path[-1][0].encode()] if path else [], OWN)])


def block_vector(block: Block) -> np.ndarray:
    """What the network reads of a block."""
    words = block.text.lower().encode(errors="replace").split()
    rest = [math.log1p(len(words)) / 4, block.linked / len(block.text), block.text[-1] in ".!?", bool(block.path)]
    spoken = _hashed(words, WORDS)
    return np.concatenate([_path_vector(block.path), spoken / max(1, math.sqrt(spoken @ spoken)), rest])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Memory:
    """A long short-term memory that reads sequences of vectors from the front."""

    def __init__(self, draw: np.random.Generator):
        self.weights = [
            draw.normal(0, 0.1, (INPUTS, 4 * UNITS)).astype(np.float32),
            draw.normal(0, 0.2, (UNITS, 4 * UNITS)).astype(np.float32),
            np.repeat(np.array([0, 1, 0, 0], np.float32), UNITS),
        ]

    def read(self, x: np.ndarray, live: np.ndarray, trail: list | None = None) -> np.ndarray:
        """The state after each vector of ``x`` (place, page, input). Where ``live`` is 0, the page
        has no block and the state stays. ``trail`` takes what ``learn`` needs."""
        inner, across, bias = self.weights
        fed = x @ inner + bias
        state = cell = np.zeros((x.shape[1], UNITS), np.float32)
        out = np.empty((*x.shape[:2], UNITS), np.float32)
        for t, on in enumerate(live[:, :, None]):
            drive = fed[t] + state @ across
            gates, new = _sigmoid(drive[:, : 3 * UNITS]), np.tanh(drive[:, 3 * UNITS :])
            take, keep, show = np.split(gates, 3, axis=1)
            after = keep * cell + take * new
            seen = np.tanh(after)
            if trail is not None:
                trail.append((state, cell, take, keep, show, new, seen))
            cell = on * after + (1 - on) * cell
            state = out[t] = on * show * seen + (1 - on) * state
        return out

    def learn(self, x: np.ndarray, live: np.ndarray, trail: list, blame: np.ndarray) -> list[np.ndarray]:
        """The gradient for each weight, given that of every state."""
        across = self.weights[1]
        drives = np.empty((*x.shape[:2], 4 * UNITS), np.float32)
        d_state = d_cell = np.zeros((x.shape[1], UNITS), np.float32)
        for t in range(len(x) - 1, -1, -1):
            _, cell, take, keep, show, new, seen = trail[t]
            on = live[t][:, None]
            d_state = d_state + blame[t]
            shown = on * d_state
            d_after = on * d_cell + shown * show * (1 - seen**2)
            drives[t] = np.concatenate([
                d_after * new * take * (1 - take), d_after * cell * keep * (1 - keep),
                shown * seen * show * (1 - show), d_after * take * (1 - new**2),
            ], axis=1)
            d_cell = d_after * keep + (1 - on) * d_cell
            d_state = drives[t] @ across.T + (1 - on) * d_state
        flat, before = drives.reshape(-1, 4 * UNITS), np.concatenate([step[0] for step in trail])
        return [x.reshape(-1, INPUTS).T @ flat, before.T @ flat, flat.sum(axis=0)]


class BlockLabeller:
    """Tells for each block of a page how likely it is main text, from the whole page."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.forth, self.back = Memory(draw), Memory(draw)
        self.out = [draw.normal(0, 0.1, 2 * UNITS).astype(np.float32), np.zeros(1, np.float32)]

    def scores(self, x: np.ndarray, live: np.ndarray, trails: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """The scores of all blocks (place, page), and the states that they come from."""
        ahead = self.forth.read(x, live, trails[0])
        behind = self.back.read(x[::-1], live[::-1], trails[1])[::-1]
        states = np.concatenate([ahead, behind], axis=2)
        return _sigmoid(states @ self.out[0] + self.out[1]), states

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, given by the vectors of its blocks, which of them are main text."""
        labels: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:
            most = len(pages[order[-1]])
            count = max(1, AT_ONCE // most)
            group, order = order[-count:], order[:-count]
            scores, _ = self.scores(*_padded([pages[i] for i in group]))
            for column, i in enumerate(group):
                labels[i] = scores[: len(pages[i]), column] >= 0.5
        return labels


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    live = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i], live[: len(page), i] = page, 1
    return x, live


def page_vectors(found: list[Block]) -> np.ndarray:
    """The vectors of a page's blocks, one row for each."""
    return np.array([block_vector(block) for block in found], np.float32).reshape(-1, INPUTS)


@lru_cache(1)
def trained_labeller(seed: int = 7) -> BlockLabeller:
    """A labeller trained on ``PAGES`` laid-out pages. Takes a few seconds, once."""
    model, draw = BlockLabeller(seed), Random(seed)
    pages = [(page_vectors(found), np.array(main, np.float32)) for found, main in (page_layouts.labelled_blocks(draw) for _ in range(PAGES))]
    pages.sort(key=lambda page: len(page[0]))
    steps = [pages[i : i + PER_STEP] for i in range(0, PAGES, PER_STEP)] * TURNS
    draw.shuffle(steps)
    weights = [*model.forth.weights, *model.back.weights, *model.out]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step, chosen in enumerate(steps, 1):
        x, live = _padded([found for found, _ in chosen])
        truth = np.zeros_like(live)
        for i, (_, main) in enumerate(chosen):
            truth[: len(main), i] = main
        trails: tuple[list, list] = ([], [])
        scores, states = model.scores(x, live, trails)
        error = (scores - truth) * live / live.sum()
        blame = error[:, :, None] * model.out[0]
        gradients = [
            *model.forth.learn(x, live, trails[0], blame[:, :, :UNITS]),
            *model.back.learn(x[::-1], live[::-1], trails[1], blame[::-1, :, UNITS:]),
            np.einsum("tp,tpu->u", error, states), error.sum(keepdims=True)[0],
        ]
        rate = RATE * min(1, 2 * (1 - step / (len(steps) + 1)))
        for weight, gradient, mean, square in zip(weights, gradients, means, squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: BlockLabeller) -> list[str]:
    """The main text of each page: its blocks in order, joined by single spaces."""
    found = [blocks(page) for page in pages]
    labels = model.label([page_vectors(own) for own in found])
    return [" ".join(block.text for block, main in zip(own, label, strict=True) if main) for own, label in zip(found, labels, strict=True)]


def main_text_column(page: Column, model: BlockLabeller | None = None) -> Column:
    """The main text of every page of a column. Pages that are null or empty, or that have no main
    text, give an empty text."""
    model = model or trained_labeller()

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array(main_texts([page or "" for page in pages.to_pylist()], model), pa.string())

    return texts(page)


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars``, its code
    points. Pages that are null, empty or without main text give an empty text; repeated rows
    give the same one. Other columns are not read."""
    found = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))


def page_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_texts(read_table(spark, sf_dir, "pages"))
