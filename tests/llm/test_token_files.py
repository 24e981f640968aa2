"""Token files against whole-text encoding and plain lists."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratum.llm.token_files import EliasFano, Encoder, TokenFile, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY, ENCODER = Tokenizer.from_file(TOKENIZER), Encoder(TOKENIZER)
SCHEMA = "doc_id long, text string, start string, n_tokens int"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 1 << 50), max_size=300).map(sorted))
def test_elias_fano_returns_every_value(values):
    packed = EliasFano.from_bytes(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    assert packed.decode().tolist() == values
    assert [packed[i] for i in range(len(values))] == values


def test_elias_fano_is_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    assert len(EliasFano.encode(ends).to_bytes()) * 8 < len(ends) * (np.log2(ends[-1] / len(ends)) + 3)


def test_files_hold_what_the_tokenizer_returns(spark, scratch):
    texts = [
        (5, "The words, and (others). Don't it’s 123,45. éÉ ÑÄ́x <|endoftext|> a b \x1c ć ́d"),
        (2, "word " * 40_000),
        (9, None), (7, ""), (-3, " \n\t"), (None, "no id"), (5, "repeated id"), (8, "A.,B;. c., 1. 2, ..., É. 東京。x"),
    ]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA).repartition(3)
    files = write_token_files(docs, f"{scratch}/files", TOKENIZER, end_id=2)
    got = sorted(map(tuple, read_token_files(files).collect()), key=lambda r: r[1])
    ordered = sorted(texts, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    library, want, start = Tokenizer.from_file(TOKENIZER), [], 0
    for doc_id, text in ordered:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    first = TokenFile(files.orderBy("part", "number").first()["path"])
    assert first.document(0).tolist() == [*library.encode("no id", add_special_tokens=False).ids, 2]


def test_new_words_share_calls_of_the_tokenizer():
    class Counting:
        calls = 0

        def encode(self, *args, **options):
            self.calls += 1
            return library.encode(*args, **options)

    library, counting = Tokenizer.from_file(TOKENIZER), Counting()
    letters = "abcdefghijklmnopqrst"
    texts = [" ".join(f"qu{a}{b}{c}x," for c in letters) + " 0 1.0 x0y" for a in letters for b in letters[:5]]  # made-up words
    encoder = Encoder(TOKENIZER)
    encoder._tokenizer = counting
    found = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert counting.calls < 100  # of 2,000 words


def test_case_and_signs_do_not_make_a_word_new():
    class Counting:
        words = 0

        def encode(self, text, **options):
            self.words += len(text.split())
            return library.encode(text, **options)

    library, counting = Tokenizer.from_file(TOKENIZER), Counting()
    letters = "abcdefghijklmnopqrst"
    stems = [f"qu{a}{b}" for a in letters for b in letters] + [f"é{a}ñ" for a in letters]  # made-up words
    texts = [" ".join(form(stem) + signs for stem in stems) for form in (str.lower, str.title, str.upper) for signs in ("", ".", "!!", ",***")]
    encoder = Encoder(TOKENIZER)
    encoder._tokenizer = counting
    found = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts)]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert counting.words < 200  # of 5,040


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("aZé́ßΣ東“”ª'.,!>|<*05- \n\x1c\xa0"), max_size=30) | st.just("a<|endoftext|>. x<|endoftext|"), max_size=5))
def test_any_text_has_the_ids_of_the_tokenizer(texts):
    found = [np.frombuffer(ids, "<u2").tolist() for ids in ENCODER.encode(texts)]
    assert found == [LIBRARY.encode(text, add_special_tokens=False).ids for text in texts]


def test_no_documents(spark, scratch):
    files = write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/none", TOKENIZER, end_id=2)
    assert read_token_files(files).count() == 0
