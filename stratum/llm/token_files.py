"""Token files: documents as one array of ids, with their boundaries beside it.

A file holds the ids of many documents end to end, 16 bits each where the vocabulary
allows it. Where documents end, and which ids they have, are two rising sequences;
both are stored in Elias-Fano form, which takes about two bits more than the logarithm
of the mean gap for each document and still answers "where does document i end?"
directly, without a table of 64-bit offsets.

Files are written by the tasks that encode the texts, each under a name that only
depends on its place in the order, so a task that runs again writes the same file.
"""

from __future__ import annotations

import functools
import itertools
import os
import string
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratum.session import read_table, work_dir
from stratum.sources.tables import save_table

#: Ids in one file, at most; a longer document gets a file of its own.
FILE_IDS = 1 << 24
#: Words remembered with their ids, at most, in one Python worker.
REMEMBERED_WORDS = 700_000
#: Texts whose different words are looked up once, and whose new words are encoded together.
TEXTS_TOGETHER = 1000
#: New words in one call of the tokenizer, which takes longer for a word of a longer text.
WORDS_TOGETHER = 100

MAGIC = b"TOKFILE1"
_HEADER = struct.Struct("<8s6q")  # magic, id width, documents without an id, documents, ids, bytes of both sequences


class EliasFano:
    """A rising sequence of whole numbers from 0 in near-minimal space.

    The low bits of every value are packed as they are; the rest is written in unary,
    one set bit for each value. ``select`` finds the i-th set bit from a sample of
    known positions, so one value is read without decoding those before it.
    """

    SAMPLE = 64
    _HEAD = struct.Struct("<3q")

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.count, self.low_bits, self._low, self._high = count, low_bits, low, high
        per_byte = np.bitwise_count(high).astype(np.int64)
        self._before = np.concatenate([[0], np.cumsum(per_byte)])[:: self.SAMPLE]

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        last = int(values[-1]) if n else 0
        bits = max(0, ((last + 1) // max(n, 1)).bit_length() - 1)
        places = np.arange(bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> places & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros((last >> bits) + n + 1, np.uint8)
        high[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, bits, low, np.packbits(high, bitorder="little"))

    def select(self, i: int) -> int:
        """The position of the i-th set bit of the unary part."""
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        start = block * self.SAMPLE
        window = np.unpackbits(self._high[start : start + self.SAMPLE], bitorder="little")
        return start * 8 + int(np.flatnonzero(window)[i - self._before[block]])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        a = i * self.low_bits
        low = np.unpackbits(self._low[a // 8 : (a + self.low_bits + 7) // 8], bitorder="little")[a % 8 :][: self.low_bits]
        return (self.select(i) - i << self.low_bits) + sum(1 << int(k) for k in np.flatnonzero(low))

    def decode(self) -> np.ndarray:
        """All values, as unsigned 64-bit numbers."""
        at = np.flatnonzero(np.unpackbits(self._high, bitorder="little")).astype(np.uint64) - np.arange(self.count, dtype=np.uint64)
        low = np.unpackbits(self._low, bitorder="little", count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (at << np.uint64(self.low_bits)) + (low * weights).sum(axis=1, dtype=np.uint64)

    def to_bytes(self) -> bytes:
        return self._HEAD.pack(self.count, self.low_bits, len(self._low)) + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, bits, low = cls._HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=cls._HEAD.size)
        return cls(count, bits, body[:low], body[low:])


class TokenFile:
    """A token file opened for reading: its documents, and the ids of any one of them."""

    def __init__(self, uri: str) -> None:
        system, path = fs.FileSystem.from_uri(uri)
        self._file = system.open_input_file(path)
        magic, self._width, self.without_id, self.documents, self.ids, ends, names = _HEADER.unpack(self._file.read(_HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {uri}")
        (self._least,) = struct.unpack("<q", self._file.read(8))
        self.ends = EliasFano.from_bytes(self._file.read(ends))
        self._names = EliasFano.from_bytes(self._file.read(names))
        self._body = _HEADER.size + 8 + ends + names

    def doc_ids(self) -> list[int | None]:
        known = [int(v) + self._least for v in self._names.decode()]
        return [None] * self.without_id + known

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to ``end`` of the whole array."""
        self._file.seek(self._body + start * self._width)
        return np.frombuffer(self._file.read((end - start) * self._width), f"<u{self._width}")

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.read(self.ends[i - 1] if i else 0, self.ends[i])


def write_token_file(uri: str, doc_ids: list[int | None], lengths: list[int], ids: bytes, width: int) -> None:
    """Write one file: complete under its name, or not there at all."""
    known = [d for d in doc_ids if d is not None]
    least = known[0] if known else 0
    ends = EliasFano.encode(np.cumsum(lengths)).to_bytes()
    names = EliasFano.encode(np.array([d - least for d in known], np.uint64)).to_bytes()
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(os.path.dirname(path))
    part = f"{path}.{os.getpid()}.part"
    with system.open_output_stream(part) as out:
        head = MAGIC, width, len(doc_ids) - len(known), len(doc_ids), len(ids) // width, len(ends), len(names)
        out.write(_HEADER.pack(*head) + struct.pack("<q", least) + ends + names)
        out.write(ids)
    system.move(part, path)


class Encoder(dict):
    """Texts to ids, as bytes.

    Many tokenizers drop white space and never join characters across it. For those
    each different word is encoded once and remembered; others get whole texts.
    Most of a tokenizer's time goes into preparing a text for its model. So signs behind
    a word are encoded apart from it, and a word of ASCII letters goes straight to the
    model if the tokenizer does no more to it than fold its case. The other new words of
    several texts go into one call, with a word between them that shows in the ids where
    each ends.
    """

    _PROBE = "It's 12 Of-the wordings, and (others)\n\tof this. Word.words, 3. Olé!? No..."
    _BETWEEN = b"0"

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._signs = "".join(set(string.punctuation).difference(*added)).encode()
        self._older: dict[bytes, bytes] = {}  # remembered before this dictionary was last full
        self._folds = not any(map(str.isalpha, added)) and self._pieces(string.ascii_letters) == [string.ascii_lowercase * 2]
        words = self._PROBE.encode().split()
        self._by_word = b"".join(map(self.__getitem__, words)) == self._encode(self._PROBE)

    def _pieces(self, text: str) -> list[str]:
        """What the model gets of a text."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def _stem(self, word: bytes) -> bytes:
        """A word without the signs behind its last letter."""
        stem = word.rstrip(self._signs)
        # Two bytes hold the last letter of most alphabets; words that end in others stay whole.
        return stem if stem[-2:].decode(errors="ignore")[-1:].isalpha() else word

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            stem = self._stem(word)
            if len(stem) < len(word):
                ids = self[stem] + self[word[len(stem) :]]
            elif self._folds and word.isalpha():
                found = [token.id for token in self._model.tokenize(word.lower().decode())]
                ids = struct.pack(f"<{len(found)}{'H' if self.width == 2 else 'I'}", *found)
            else:
                ids = self._encode(word.decode())
        if len(self) >= REMEMBERED_WORDS // 2:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words. Those left out are encoded when they are asked for."""
        new = {self._stem(word) for word in words if word not in self and word not in self._older}
        new = {word for word in new if not (self._folds and word.isalpha()) and self._BETWEEN not in word}
        new = [word for word in new if word not in self and word not in self._older]
        between = self._encode(self._BETWEEN.decode())
        if len(between) != self.width:
            return
        for first in range(0, len(new), WORDS_TOGETHER):
            words = new[first : first + WORDS_TOGETHER]
            text = (b" " + self._BETWEEN + b" ").join([*words, b""]).decode()
            found = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}")
            ends = np.flatnonzero(found == np.frombuffer(between, found.dtype)[0]) * self.width
            if len(ends) == len(words):
                ids, start = found.tobytes(), 0
                for word, end in zip(words, ends.tolist(), strict=True):
                    self[word] = ids[start:end]
                    start = end + self.width

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        if not self._by_word:
            yield from map(self._encode, texts)
            return
        for first in range(0, len(texts), TEXTS_TOGETHER):
            # Words are parted at ASCII white space alone, which no tokenizer takes for a character of a word.
            words = pc.ascii_split_whitespace(pa.array(texts[first : first + TEXTS_TOGETHER], pa.large_string()))
            places = words.flatten().dictionary_encode()
            different = places.dictionary.cast(pa.large_binary()).to_pylist()
            self._learn(different)
            ids = pa.array(list(map(self.__getitem__, different)), pa.large_binary()).take(places.indices)
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])
            ends = ends[np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())])].tolist()
            found = memoryview(ids.buffers()[2] or b"")
            yield from (bytes(found[start:end]) for start, end in itertools.pairwise(ends))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, one for all tasks of a worker."""
    return Encoder(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode the texts and write token files in ascending order of ``doc_id``.

    Returns one row per file: its path, place in the order, ids, and ids of all files
    before it. Every document ends with ``end_id``, so a null or empty text has one id.
    Documents without a ``doc_id`` come first; rows that repeat one stay beside each
    other, ordered by text. Other columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode = TaskContext.get().partitionId(), encoder(tokenizer)
        end = np.array([end_id], f"<u{encode.width}").tobytes()
        doc_ids, lengths, ids, number = [], [], bytearray(), 0

        def flush() -> pa.RecordBatch:
            nonlocal number
            path = f"{folder}/part-{part:06d}-{number:06d}.tok"
            write_token_file(path, doc_ids, lengths, bytes(ids), encode.width)
            row = {"part": part, "number": number, "path": path, "n_ids": len(ids) // encode.width}
            doc_ids.clear(), lengths.clear(), ids.clear()
            number += 1
            return pa.RecordBatch.from_pylist([row], schema=manifest)

        for batch in batches:
            texts = encode.encode([text or "" for text in batch["text"].to_pylist()])
            for doc_id, found in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                own = found + end
                if ids and len(ids) + len(own) > FILE_IDS * encode.width:
                    yield flush()
                doc_ids.append(doc_id)
                lengths.append(len(own) // encode.width)
                ids += own
        if doc_ids:
            yield flush()

    manifest = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("n_ids", pa.int64())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, "part int, number int, path string, n_ids long")
    files = save_table(written, f"{folder}/files.parquet")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("*", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, and ``ids_crc32`` of its ids as 32-bit little-endian numbers."""
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                ends = file.ends.decode().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = file.read(0, file.ids)
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.record_batch([pa.array(file.doc_ids(), pa.int64()), row["start"] + starts, ends - starts, pa.array(sums, pa.int64())], schema=out)

    spread = files.select("path", "start").repartition("path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files and read back where each lies and what it holds.

    ``tokenizer`` is a file of the tokenizers library; by default the word-level
    vocabulary in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, sf_dir, "documents")
    return read_token_files(write_token_files(docs, work_dir(spark, "token-files"), tokenizer, end_id))
