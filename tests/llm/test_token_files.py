"""Token files, manifests and fill-in-middle cuts equal plain versions of themselves on odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendscope.llm import infill, merkle, token_files
from spendscope.llm.textscan import texts_of
from spendscope.llm.units import ByteUnits
from spendscope.llm.wavelet import WaveletMatrix
from tests.llm.rows import documents

# Made up for the test: white space of all kinds, contractions, digits, symbols and control characters.
ODD = ["", " ", "a", "\n\n\nx", "don't  'stop' we're 'tis x''s", "tab\t\ttab \n end ", "ÄÖ ü ß", "数 据  分析", "a  b  c  d",
       "a\x1c b\x1f", "🙂🙂 ok", "12 345,6 a1b2", " lead", "trail  ", "<|endoftext|>", "é, “x”. y", "x\r\n\r\n y", "\x85 z", "!? ?! 'S"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_units_encode_as_whole_texts_do(tokenizer_file, library):
    rng = random.Random(8)
    texts = [*ODD, *["".join(rng.choices([*ODD, " ", "  ", "word", "'s", "\n", "é", "."], k=rng.randrange(12))) for _ in range(3000)]]
    with open(tokenizer_file, "rb") as file:
        units = ByteUnits(file.read())
    for _ in range(2):
        ids, n = units.encode(texts_of(pa.array(texts)))
        cuts = np.split(ids, np.cumsum(n)[:-1])
        assert [c.tolist() for c in cuts] == [library(t) for t in texts]


@pytest.mark.parametrize("size,most", [(0, 1), (1, 1), (64, 2), (1000, 50_000), (5000, 70_000), (700, 5)])
def test_wavelet_matrix(size, most):
    row = np.random.default_rng(size).integers(0, most, size).astype(np.uint32)
    matrix, section = WaveletMatrix.from_bytes(WaveletMatrix.of(row).to_bytes(b"more"))
    assert section == b"more" and (matrix.ids() == row).all()
    at = np.arange(size)[::7]
    assert (matrix.access(at) == row[at]).all()
    for token in {0, 1, most, 1 << 20, *row[:20].tolist()}:
        assert (matrix.find(token) == np.flatnonzero(row == token)).all()
        assert matrix.count(token, size // 3, size // 2) == (row[size // 3 : size // 2] == token).sum()


def test_token_files_return_and_find_every_token(spark, tmp_path, tokenizer_file, library):
    docs = documents(spark).unionByName(spark.createDataFrame([(None, "no id", "en", "x")], "doc_id long, text string, lang string, score string"))
    folder = f"file://{tmp_path}/tokens"
    assert token_files.write_files(docs, folder, tokenizer_file, file_tokens=2000).count() > 2
    rows = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()))
    expected, start = [], 0
    for i, text in rows:
        ids = [*library(text), token_files.END_TOKEN]
        expected.append((i, start, ids))
        start += len(ids)
    got = [(-1 if r.id is None else r.id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_documents(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected
    every = [t for _, _, ids in expected for t in ids]
    some = [every[5], every[50], 0, 50_000]
    assert {r.token: r.n for r in token_files.count_tokens(spark, folder, some).collect()} == {t: every.count(t) for t in some}
    found = sorted((r.token, -1 if r.id is None else r.id, r.place) for r in token_files.find_tokens(spark, folder, some).collect())
    assert found == sorted((t, i, k) for i, _, ids in expected for k, t in enumerate(ids) if t in some)


def test_empty_tables(spark, tmp_path, tokenizer_file):
    none = documents(spark).where("doc_id < 0")
    token_files.write_files(none, f"file://{tmp_path}/none", tokenizer_file)
    assert token_files.read_documents(spark, f"file://{tmp_path}/none").isEmpty()
    assert merkle.prove(none.withColumn("leaf", F.lit("x")), "lang", "doc_id").isEmpty()
    assert infill.restore(infill.transform(none)).isEmpty()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of digests, and each one's siblings on the way there."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(groups):
            for m in members:
                paths[m] += [nodes[j] for j in (i ^ 1,) if j < len(nodes)]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("height", [2, 12])
def test_proofs(spark, height):
    docs = documents(spark).withColumn("group", F.when(F.col("doc_id") % 5 > 0, F.concat(F.lit("ü"), (F.col("doc_id") % 5).cast("string"))))
    leaves = docs.withColumn("leaf", merkle.row_digest([F.col(c) for c in ("doc_id", "text", "score")]))
    leaves = leaves.withColumn("claim", F.when(F.col("doc_id") % 3 == 0, F.sha2(F.lit("x").cast("binary"), 256)).otherwise(F.col("leaf")))
    rows = leaves.collect()

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    assert all(r.leaf == digest(field(r.doc_id) + field(r.text) + field(r.score)) for r in rows)
    groups = {}
    for r in sorted(rows, key=lambda r: ((r.group or "").encode(), r.doc_id, r.leaf)):
        groups.setdefault(r.group, []).append((r.doc_id, r.leaf))
    trees = {g: plain_tree([leaf for _, leaf in m]) for g, m in groups.items()}
    root, upper = plain_tree([t[0] for t in trees.values()])
    expected = sorted(
        (i, leaf, trees[g][0], root, "".join(trees[g][1][k] + upper[n])) for n, (g, m) in enumerate(groups.items()) for k, (i, leaf) in enumerate(m)
    )
    got = merkle.prove(leaves, "group", "doc_id", claim_col="claim", height=height).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, re.sub("[LR-]", "", r.proof)) for r in got) == expected
    assert all(r.verified == (r.doc_id % 3 > 0) == (r.folded_root == root) and merkle.fold(r.leaf, r.proof) == root for r in got)


def test_fill_in_middle(spark):
    odd = ["", None, "a <P> b", "é🙂x", "<S", "plain words, and 数据 more", "\u0000\n ü"]
    made = spark.createDataFrame([(2000 + i, t) for i, t in enumerate(odd * 12)] + [(None, "no id")], "doc_id long, text string")
    docs = documents(spark).select("doc_id", "text").unionByName(made).withColumn("form", F.lit("clash"))
    got = infill.restore(infill.transform(docs)).collect()
    assert len(got) == docs.count()
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(r.text or "")
    for r in got:
        assert r.restored in texts[r.doc_id]
        text, h = r.restored, hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        one, other, share, order = (int(h[8 * i : 8 * i + 8], 16) for i in range(4))
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or share % 100 >= 90:
            expected = ("plain", None, None, text)
        elif order % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *expected)


def test_positions_convert_both_ways():
    text = "aé数🙂 b" * 3
    index = infill.WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    at = np.array([len(text[:i].encode()) for i in chars])
    assert (index.bytes_before(chars) == at).all() and (index.chars_before(at) == chars).all()
