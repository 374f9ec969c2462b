"""Whole texts encode as the tokenizer library encodes them, however they are chunked, and decode to their bytes."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from spendscope.llm import bpe

# Made up for the test: scripts, runs of white space, contractions, symbols and control characters.
ODD = ["", " ", "a", "\n\n\nx", "don't  'stop' we're", "tab\t\ttab \n end ", "ÄÖ ü ß", "数 据  分析", "x  y z", "a\x1c b\x1f",
       "🙂🙂 ok", "12 345,6", " lead", "trail  ", "é ́", "՘֋ mixed ౜"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_at_any_chunk_size(spark, rank_file, library):
    rng = random.Random(5)
    texts = [*ODD, *ODD[:3], *["".join(rng.choices([*ODD, " ", " ", "word", "it's", "\n"], k=60)) for _ in range(60)], "x" * 9000, "long word " * 900]
    rows = [(i % 50, t, "kept") for i, t in enumerate(texts)] + [(7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    expected = sorted((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, _ in rows)
    for chunk in (2000, 1 << 16):
        out = bpe.decode(bpe.encode(docs, rank_file, chunk_chars=chunk), rank_file)
        assert out.columns == ["doc_id", "ids", "decoded"]
        assert sorted((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in out.collect()) == expected


def test_emoji_before_a_stitch(spark, rank_file, library):
    texts = [("🙂" * n + " some words, and more. ").ljust(2000, "z") * 4 for n in range(1, 9)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {bytes(r.ids) for r in bpe.encode(docs, rank_file, chunk_chars=2000).collect()}
    assert got == {np.array(library.encode_ordinary(t), "<u4").tobytes() for t in texts}


def test_text_without_spaces_is_cut(spark, rank_file, library):
    # Made up for the test: sentences without a single space, and one word that can't be cut.
    text = "数据分析很重要，我们每天都做。It's所以'll！" * 300
    long = spark.createDataFrame([(0, text), (1, "字" * 7000)], "__row long, __text string")
    found = {r["__row"]: r["__stitches"] for r in bpe._stitches(long, 2000).collect()}
    assert len(found[0]) == (len(text) - 1) // 2000 and found[1] == []
    got = {bytes(r.ids) for r in bpe.encode(long.drop("__row").toDF("text"), rank_file, chunk_chars=2000).collect()}
    assert got == {np.array(library.encode_ordinary(t), "<u4").tobytes() for t in (text, "字" * 7000)}


def test_very_long_white_space(rank_file, library):
    with open(rank_file, "rb") as file:
        codec = bpe.Codec(file.read())
    for tail in ("", "x", "\nx"):
        text = "a" + " " * 6000 + tail
        assert codec.encode(text) == np.array(library.encode_ordinary(text), "<u4").tobytes()
    assert codec.decode(codec.encode(" " * 2_000_000 + "b")) == b" " * 2_000_000 + b"b"


def test_empty_table(spark, rank_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, rank_file), rank_file).count() == 0
