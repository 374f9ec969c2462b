"""Quality scores by regularised quadratic discriminant analysis of document statistics.

Each text becomes a short vector of shares and logarithms. Each class is a
normal distribution over these vectors, whose covariance is shrunk towards the
one of all classes and towards a multiple of the identity, so that it can
always be inverted. A score compares the two densities by their Mahalanobis
distances, through Cholesky factors that are computed once.

Means and covariances cover all labelled rows: Spark sums them up. Empty and
null texts have a vector like any other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.frames import name_of, with_arrow_columns
from spendscope.llm.textscan import WORD_BYTES, byte_set, sums, texts_of, words_of

UPPER = byte_set(bytes(range(65, 91)))
LOWER = byte_set(bytes(range(97, 123)))
DIGITS = byte_set(b"0123456789")
SENTENCE_MARKS = byte_set(b".,;:'\"()-")
LOUD_MARKS = byte_set(b"!?")
SYMBOLS = byte_set(b"#$%&*+/<=>@[\\]^_`{|}~")
FOREIGN = byte_set(bytes(range(128, 256)))
LINES = byte_set(b"\n")
FEATURES = (
    "log_words", "word_length", "distinct_words", "upper", "lower", "digits", "sentence_marks", "loud_marks", "symbols", "foreign", "lines",
)
TOWARDS_POOLED = 0.1
TOWARDS_IDENTITY = 0.02


class Model(NamedTuple):
    """Per class (0, then 1): log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offset: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray


def _statistics(column: pa.Array) -> list[pa.Array]:
    texts = texts_of(column)
    words = words_of(texts)
    n_words, n_bytes = np.diff(words.first), np.diff(texts.offsets)
    text = np.repeat(np.arange(len(texts)), n_words)
    order = np.lexsort((words.hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(texts))
    tables = (UPPER, LOWER, DIGITS, SENTENCE_MARKS, LOUD_MARKS, SYMBOLS, FOREIGN, LINES)
    found = [
        np.log1p(n_words),
        np.log1p(sums(texts, WORD_BYTES) / (n_words + 1)),
        np.log((distinct + 1) / (n_words + 1)),
        *[np.sqrt(sums(texts, t) / (n_bytes + 10)) for t in tables],
    ]
    return [pa.array(x.astype(np.float64)) for x in found]


def statistics(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the transformed statistics of each text, one column for each name in ``FEATURES``."""
    return with_arrow_columns(docs, [text_col], [T.StructField(f, T.DoubleType()) for f in FEATURES], _statistics, keep)


def fit(labelled: DataFrame, label_col: str = "y") -> Model:
    """The two shrunk normal distributions of rows with statistics and a label of 0 or 1."""
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = (
        labelled.where(F.col(name_of(label_col)).isin(0, 1))
        .groupBy(F.col(name_of(label_col)).cast("int").alias("y"))
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.sum(f) for f in FEATURES]).alias("first"),
            F.array(*[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs]).alias("second"),
        )
        .collect()
    )
    n, mean, cov = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in rows:
        n[row.y], mean[row.y] = row.n, np.array(row.first) / row.n
        for (i, j), total in zip(pairs, row.second):
            cov[row.y, i, j] = cov[row.y, j, i] = total / row.n - mean[row.y, i] * mean[row.y, j]
    pooled = np.tensordot(n, cov, 1) / max(n.sum(), 1)
    if n.min() == 0:  # one class only: both look alike, and the prior decides
        mean[:], cov[:] = mean[int(n.argmax())], pooled
    shrunk = (1 - TOWARDS_POOLED) * cov + TOWARDS_POOLED * pooled
    level = np.maximum(np.trace(pooled) / d, 1e-6)
    shrunk = (1 - TOWARDS_IDENTITY) * shrunk + TOWARDS_IDENTITY * level * np.eye(d)
    factor = np.linalg.cholesky(shrunk)
    prior = np.log((n + 1) / (n.sum() + 2))
    return Model(prior - np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(1), mean, np.linalg.inv(factor))


def score(with_statistics: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``: the probability of class 1."""

    def run(*columns: pa.Array) -> list[pa.Array]:
        x = np.column_stack([np.asarray(c) for c in columns])
        density = [o - 0.5 * (((x - m) @ w.T) ** 2).sum(1) for o, m, w in zip(*model)]
        return [pa.array(1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500))))]

    return with_arrow_columns(with_statistics, list(FEATURES), [T.StructField("score", T.DoubleType())], run, keep)
