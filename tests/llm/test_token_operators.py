"""Tokens: exact against the libraries, and exact round trips through files."""

import os
import random

import numpy as np
import pytest

from kerbside.llm import piece_tokens, prefix_codes, token_files, word_tokens

# Made up for the tests: odd white space, combining marks, other scripts, special strings.
ODD = ["", " ", "  a  b ", "\n", "a\n b\n\nc ", "x" * 3000, "e ́x", "ΣΣ <|endoftext|>x", "a\x1cb\x85 ▁ c", "漢\U0001f600\x00\t", "tie tie tie",
       "<|endoftext|>a a<|startoftext|>'S ×÷ÀÉß İ ſ É's !'s don'T I'LL 12a3 µª º¹² Ÿ", "'''''RE ñ~^`|<>| Word, word WORD"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choice(" \n\tabeé漢.,*$tion\x0b") for _ in range(rng.randrange(80))) for _ in range(300)]


def test_pieces_equal_the_library(texts):
    v = piece_tokens.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [(x.tolist(), n) for x, n in v.encode(texts)] == [(x, 0) for x in v.library.encode(texts)]


def test_word_tokens_equal_the_library(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in word_tokens.encoder(path)(texts)] == want


def test_codes_are_limited_and_reversible():
    counts = np.array([2**k for k in range(30)] + [0, 0])
    lengths = prefix_codes.code_lengths(counts, 8)
    assert lengths.max() == 8 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1 and lengths[-1] == 0
    book, ids = prefix_codes.Codebook(lengths), np.random.default_rng(1).integers(0, 30, 5000)
    for n in (0, 1, 127, 128, 129, 5000):
        assert book.unpack(book.pack(ids[:n])).tolist() == ids[:n].tolist()


def test_token_files_give_back_every_document_in_order(spark, tmp_path, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([*((3 * k, x) for k, x in enumerate(texts)), (-5, None), (None, "no id")], "doc_id long, text string")
    got = sorted(token_files.stored_tokens(docs, path, 1, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    want = word_tokens.encoder(path)(["no id", "", *texts])
    assert [r.doc_id for r in got] == [None, -5, *(3 * k for k in range(len(texts)))]
    assert [bytes(r.ids) for r in got] == [x + b"\x01\0\0\0" for x in want]
    assert [r.start for r in got] == np.cumsum([0, *(len(x) // 4 + 1 for x in want[:-1])]).tolist()


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, ids string")
    path = os.environ["TOKENIZER_DIR"]
    assert token_files.stored_tokens(none, f"{path}/word_bpe_49k.json", 1, str(tmp_path / "none")).count() == 0
    assert piece_tokens.encode_and_decode(none, f"{path}/piece_bpe_32k.model").count() == 0


def test_ids_do_not_depend_on_how_many_words_are_remembered(monkeypatch, odd_dir):
    import pyarrow.parquet as pq

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [x or "" for x in pq.read_table(f"{odd_dir}/documents.parquet")["text"].to_pylist()]
    whole = word_tokens.encoder(path)(texts)
    for most in (1, 50_000):
        monkeypatch.setattr(word_tokens, "KNOWN_BYTES", most)
        ids_of = word_tokens.encoder(path)
        assert [x for k in range(0, len(texts), 7) for x in ids_of(texts[k : k + 7])] == whole


def test_texts_with_nothing_but_white_space_have_no_ids():
    ids_of = word_tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert ids_of([]) == [] and ids_of([""]) == [b""] and ids_of([" ", "\x0b\n", ""]) == [b"", b"", b""]
    one = ids_of(["word"])[0]
    assert one and ids_of([" word", "", "word\x0c", "\tword  word\n"]) == [one, b"", one, one + one]
