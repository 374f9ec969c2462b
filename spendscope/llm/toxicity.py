"""Toxicity scores from a classifier that must not react to which group a text mentions.

The classifier is a sparse logistic regression over which words a text
contains. Besides the usual loss it pays for counterfactual changes: in every
labelled text that mentions a group, the mention is swapped for each other
group of its kind and for a neutral word, and the squared change of the score
is added. So a group's name cannot carry weight, even if toxic texts mention
that group more often, and neutral mentions are not flagged.

It is fitted on at most ``SAMPLE`` labelled texts, chosen by a hash of their
id, in which both classes weigh the same; every text is scored whole. Empty
and null texts get the score of a text without telling words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.frames import ROWS_AT_ONCE, map_batches, name_of, with_arrow_columns
from spendscope.llm.textscan import LETTER_BYTES, texts_of, words_of
from spendscope.sources.shipping import ship_package

#: Groups whose names may be swapped for one another, and a neutral word for each kind.
IDENTITY_TERMS = {
    "believer": "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "person": "black white asian african latino hispanic arab indian european american mexican chinese",
    "someone": "woman man female male women men transgender nonbinary",
    "adult": "gay lesbian straight bisexual heterosexual homosexual queer",
    "individual": "blind deaf disabled elderly young old immigrant refugee",
}
SAMPLE = 20_000
MAX_WORDS = 4000
LEAST_TEXTS = 5
COUNTERFACTUAL_WEIGHT = 10.0
L1_WEIGHT = 1e-4
STEPS = 400


class Model(NamedTuple):
    """Word hashes in order, their weights, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float


def _hashes(words: list[str]) -> np.ndarray:
    return words_of(texts_of(pa.array(words)), LETTER_BYTES).hashes


def _distinct_words(column: pa.Array) -> list[pa.Array]:
    words = words_of(texts_of(column), LETTER_BYTES)
    found = [np.unique(words.hashes[a:b]).tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
    return [pa.array(found, pa.binary())]


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int = SAMPLE) -> DataFrame:
    """At most ``rows`` labelled texts as ``y`` and ``words``; a repeated id has its largest label."""
    chosen = (
        labels.where(F.col(name_of(label_col)).isin(0, 1))
        .groupBy(F.col(name_of(id_col)).alias("__id"))
        .agg(F.max(name_of(label_col)).cast("int").alias("y"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(rows)
    )
    texts = docs.select(F.col(name_of(id_col)).alias("__id"), F.col(name_of(text_col)).alias("__text"))
    # ``chosen`` has at most ``rows`` rows, so it may be broadcast.
    return with_arrow_columns(
        texts.join(F.broadcast(chosen), "__id"), ["__text"], [T.StructField("words", T.BinaryType())], _distinct_words, ["y"]
    )


def _swaps(words: np.ndarray, present: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which features trade places when mentions are swapped, and in what share of texts; -1 is the neutral word."""
    left, right, share = [], [], []
    for terms in IDENTITY_TERMS.values():
        at = np.searchsorted(words, _hashes(terms.split()))
        for a in at:
            for b in [*at[at != a], -1]:
                left.append(a)
                right.append(b)
                share.append((present[a] + 1) / (texts * len(at)))
    return np.array(left), np.array(right), np.array(share)


def fit(sample: DataFrame) -> Model:
    """Fit the weights on the driver, whose input is bounded by the sample."""
    table = sample.toArrow()
    y = np.asarray(table["y"].combine_chunks(), np.float64) if table.num_rows else np.zeros(0)
    texts = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
    if not len(y) or y.min() == y.max():
        rate = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    every = np.concatenate(texts)
    row = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    words, column = np.unique(every, return_inverse=True)
    n, ones = np.bincount(column), np.bincount(column, y[row])
    # Words that tell most about the label: the largest squared deviations from what its rate predicts.
    rate = y.mean()
    telling = np.where(n >= LEAST_TEXTS, (ones - n * rate) ** 2 / (n * rate * (1 - rate)), -1)
    chosen = words[np.argsort(-telling, kind="stable")[:MAX_WORDS]]
    groups = _hashes(" ".join(IDENTITY_TERMS.values()).split())
    features = np.union1d(chosen[np.isin(chosen, words[telling > 0])], groups)
    slot = np.minimum(np.searchsorted(features, every), len(features) - 1)
    known = features[slot] == every
    row, slot = row[known], slot[known]
    left, right, share = _swaps(features, np.bincount(slot, minlength=len(features)), len(y))
    neutral, share = right < 0, share * COUNTERFACTUAL_WEIGHT

    balance = np.where(y > 0, 0.5 / rate, 0.5 / (1 - rate))

    def gradient(w: np.ndarray) -> np.ndarray:
        """Of the mean loss and the counterfactual term; the last weight is the intercept."""
        error = 1 / (1 + np.exp(-(np.bincount(row, w[slot], len(y)) + w[-1]))) - y
        error *= balance
        g = np.append(np.bincount(slot, error[row], len(features)), error.sum()) / len(y)
        change = 2 * share * (w[left] - np.where(neutral, 0.0, w[right]))
        g[:-1] += np.bincount(left, change, len(features)) - np.bincount(right[~neutral], change[~neutral], len(features))
        return g

    # Each weight's own step keeps frequent words from slowing the rare ones down.
    size = (np.bincount(row, minlength=len(y)) + 1.0) * balance
    curve = np.append(np.bincount(slot, size[row], len(features)), size.sum()) / (4 * len(y))
    curve[:-1] += 4 * (np.bincount(left, share, len(features)) + np.bincount(right[~neutral], share[~neutral], len(features)))
    step = 1 / np.maximum(curve, 1e-9)
    w = ahead = np.zeros(len(features) + 1)
    pace = 1.0
    for _ in range(STEPS):
        new = ahead - step * gradient(ahead)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step[:-1] * L1_WEIGHT, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster
    used = w[:-1] != 0
    return Model(features[used], w[:-1][used], float(w[-1]))


def _scores(column: pa.Array, model: Model) -> np.ndarray:
    known, weights, intercept = model
    words = words_of(texts_of(column), LETTER_BYTES)
    total = np.full(len(column), intercept)
    if len(known):
        slot = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        at = np.flatnonzero(known[slot] == words.hashes)
        text = np.searchsorted(words.first, at, "right") - 1
        once = np.unique(text * len(known) + slot[at])
        total += np.bincount(once // len(known), weights[once % len(known)], len(column))
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(docs, [text_col], [T.StructField("score", T.DoubleType())], lambda texts: [pa.array(_scores(texts, sent.value))], keep)


def filter_documents(docs: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged."""
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                yield part.filter(pa.array(_scores(part.column(at), sent.value) < threshold))

    return map_batches(docs, run, docs.schema)
