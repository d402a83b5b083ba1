"""Token counts and archives against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import token_archive as archive
from ledgerloom.llm.token_archive import WordTokens
from ledgerloom.llm.token_counts import WordLengths, token_counts
from ledgerloom.llm.wavelet import WaveletMatrix

# Texts made up for the test: white space of all kinds, special strings, other scripts.
ODD = [None, "", " ", "  ", "a", " a  b ", "a\n b\n\nc \n", "tab\tand\x1c mark", "it's we'll don't", "▁a ▁ b▁", "x<|endoftext|>y </s>",
       "été Straße ¿qué? 漢字 かな 😀 é", "12,345.67 a1b2 _x_ (y)", " nb 　wide", "word\n", "\nword", "a" * 5000, "q  " * 300]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = ["a", "the", "Wort", " ", " ", " ", "\n", "é", "'", "'s", ".", "7", "ſ", "\t", "-"]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]


def test_counts_equal_the_library(make_docs, texts):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(make_docs(*enumerate(texts))).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    assert token_counts(make_docs()).collect() == []


def test_archive_returns_every_document_in_order(spark, make_docs, texts, scratch, monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    archive.write_token_archive(make_docs(*rows), f"{scratch}/tokens")
    start = 0
    for row in sorted(archive.read_token_archive(spark, f"{scratch}/tokens").collect()):
        expected = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected, texts[row.doc_id]
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)
    archive.write_token_archive(make_docs(), f"{scratch}/none")
    assert archive.read_token_archive(spark, f"{scratch}/none").collect() == []


def test_tokens_are_counted_and_found_in_the_archive(spark, make_docs, texts, scratch):
    path, merging = f"{scratch}/tokens", "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    archive.write_token_archive(make_docs(*enumerate(texts)), path)
    spark.conf.set(merging, before)
    assert spark.read.parquet(path).count() > 1
    held = {}
    for row in archive.read_token_archive(spark, path).collect():
        for k, token in enumerate(np.frombuffer(row.ids, "<u4").tolist()):
            held.setdefault(token, set()).add((row.doc_id, row.start + k))
    wanted = [*sorted(held)[:40], 49_999, 1 << 20, -1]
    counts = {r.token: r.n for r in archive.count_tokens(spark, path, wanted).collect()}
    assert counts == {t: len(held[t]) for t in wanted if t in held} and counts[0] == len(texts)
    found = archive.find_tokens(spark, path, wanted).collect()
    assert sorted(found) == sorted((t, *at) for t in wanted for at in held.get(t, ()))
    archive.write_token_archive(make_docs(), f"{scratch}/none")
    assert archive.count_tokens(spark, f"{scratch}/none", [0]).collect() == []
    assert archive.find_tokens(spark, f"{scratch}/none", [0]).collect() == []


@pytest.mark.parametrize("size", [1, 7, 8, 9, 500])
def test_wavelet_matrix_answers_as_the_plain_sequence(size):
    tokens = np.random.default_rng(size).integers(0, 11, size).astype(np.uint16)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.encode(tokens, 4).to_bytes(), size, 4)
    assert (matrix.decode() == tokens).all()
    assert [matrix.access(i) for i in range(size)] == tokens.tolist()
    for token in range(17):
        places = np.flatnonzero(tokens == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, size // 2) == (places < size // 2).sum()
        assert [matrix.find(token, k) for k in range(len(places))] == places.tolist()
    with pytest.raises(IndexError):
        matrix.find(15, 0)


def test_long_words_are_counted_right_and_not_kept():
    folder = os.environ["TOKENIZER_DIR"]
    text = " ".join(["ab-" * 200_000, "x" * 5000, "short", "漢字" * 5000])
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    lengths = WordLengths(pieces, {})
    assert lengths.count(text) == len(pieces.encode(text)) and max(map(len, lengths)) == 5
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    words = WordTokens(library, "I")
    assert list(memoryview(words.encode(text)).cast("I")) == library.encode(text, add_special_tokens=False).ids
    assert max(map(len, [*words, *words.runs])) <= 6


def test_shards_of_a_worker_share_their_words_within_bounds(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    words, library = archive.word_tokens(model, "H"), Tokenizer.from_str(model)
    assert archive.word_tokens("".join(model), "H") is words
    monkeypatch.setattr(archive, "CACHED_WORDS", 5)
    words = WordTokens(library, "H")
    for k in range(20):  # each text has a word too long to keep, of parts that are short enough
        text = f"start été{'!' * k} Straße, {'-'.join(chr(97 + k) * n for n in range(1, 20))} x{k}"
        assert list(memoryview(words.encode(text)).cast("H")) == library.encode(text, add_special_tokens=False).ids
        assert len(words) <= 5 and len(words.runs) <= 5
