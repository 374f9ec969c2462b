"""Score texts by an n-gram model that is held in a log-frequency Bloom filter.

Spark counts all words and word pairs of the training texts. A filter of bits
holds each with its quantised count: an n-gram of level q sets the bits of
levels 1 to q, and a reader probes level after level until a bit is missing.
From these counts a smoothed probability follows: the pair's own frequency,
weighed against the frequency of its second word.

The filter grows with the number of n-grams. Beyond ``MOST_BITS`` it is split by
n-gram hash into parts that are built and sent one by one. Workers probe them in
turn and hold one at a time, so every n-gram keeps its bits. Exact word counts, which the plain unigram score needs, are sent for
the most frequent words only and joined for all others.

A null text counts as empty. Each text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.frames import ROWS_AT_ONCE, name_of, stored, with_arrow_columns
from spendscope.llm.textscan import counted, mix, texts_of, words_of
from spendscope.sources.shipping import ship_package

END = np.uint64(0x9AE16A3B2F90404F)
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Counts are stored as powers of this base.
BASE = 2.0
LEVELS = 40
PROBES = 3
BITS_PER_NGRAM = 8
#: The size of a part of the filter is a multiple of the first, and about the second at most.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 28
#: With several parts, up to so many times the usual rows are scored at once, as each time all parts are loaded.
MOST_ROWS = 4 * ROWS_AT_ONCE
SENT_WORDS = 1 << 19
#: How many sightings the second word's own frequency counts for.
PRIOR = 20.0


class Model(NamedTuple):
    """The parts of the filter as sent bytes, exact counts of frequent words, and the numbers of tokens and distinct tokens."""

    parts: list[Broadcast]
    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end token after each text, and where each text begins."""
    words = words_of(texts_of(column))
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; the first word of a text follows an end token."""
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    return mix(before * STEP + tokens)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Occurrences of every word (``pair`` false) and word pair of a single column of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: bool, found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
            grams, n = found
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), kind)), pa.array(grams.view(np.int64)), pa.array(n)], names=["pair", "gram", "n"])

        for batch in batches:
            found = [_tokens(batch.column(0).slice(low, ROWS_AT_ONCE)) for low in range(0, batch.num_rows, ROWS_AT_ONCE)]
            if found:
                yield rows(False, counted(np.concatenate([t for t, _ in found])))
                yield rows(True, counted(np.concatenate([_pairs(*f) for f in found])))

    ship_package(texts.sparkSession)
    return texts.mapInArrow(run, "pair boolean, gram long, n long").groupBy("pair", "gram").agg(F.sum("n").alias("n"))


def _positions(grams: np.ndarray, level: int, bits: int) -> list[np.ndarray]:
    h = mix(grams + np.uint64(level * int(STEP) & 0xFFFFFFFFFFFFFFFF))
    probes = (h + np.uint64(k) * (mix(h) | np.uint64(1)) for k in range(PROBES))
    # The upper half of a hash, scaled to the size of the filter.
    return [((x >> np.uint64(32)) * np.uint64(bits)) >> np.uint64(32) for x in probes]


def build_filter(counts: DataFrame, ngrams: int) -> np.ndarray:
    """The bits of all counted n-grams, set by the workers in separate ranges and put together here."""
    size = -(-max(BITS_PER_NGRAM * ngrams, 1) // LEAST_BITS) * LEAST_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size // 8, np.uint8)
        for batch in batches:
            grams = np.asarray(batch.column(0)).view(np.uint64)
            level = 1 + np.floor(np.log(np.asarray(batch.column(1))) / np.log(BASE)).astype(np.int64)
            for q in range(1, int(level.max(initial=0)) + 1):
                for at in _positions(grams[level >= q], q, size):
                    np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        step = 1 << 16
        for low in range(0, len(bits), step):
            part = bits[low : low + step]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([low]), pa.array([part.tobytes()], pa.binary())], names=["low", "bits"])

    found = np.zeros(size // 8, np.uint8)
    tasks = max(1, min(64, ngrams // 2_000_000))
    for row in counts.select("gram", "n").coalesce(tasks).mapInArrow(run, "low long, bits binary").toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        found[row.low : row.low + len(part)] |= part
    return found


def send_filter(counts: DataFrame, ngrams: int) -> list[Broadcast]:
    """The filter in as many parts as its size asks for; part k has the n-grams whose hash leaves k."""
    send, parts = counts.sparkSession.sparkContext.broadcast, max(1, -(-BITS_PER_NGRAM * ngrams // MOST_BITS))
    if parts == 1:
        return [send(build_filter(counts, ngrams))]
    part = F.pmod("gram", F.lit(parts))
    sizes = {r.part: r.n for r in counts.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    return [send(build_filter(counts.where(part == k), sizes.get(k, 0))) for k in range(parts)]


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of a column of training texts, and the exact counts of all their words (``gram``, ``n``)."""
    counts = stored(count_ngrams(texts), "ngram-counts")
    words = counts.where("not pair").select("gram", "n")
    total = counts.agg(F.count("*").alias("all"), F.count_if(~F.col("pair")).alias("words"), F.sum(F.when(~F.col("pair"), F.col("n"))).alias("tokens")).first()
    # The smallest count that at most SENT_WORDS words reach; those are sent to the workers.
    sizes = words.groupBy(F.least("n", F.lit(100_000)).alias("n")).agg(F.count("*").alias("words")).collect()
    least, sent = 100_001, 0
    for row in sorted(sizes, reverse=True):
        if sent + row.words > SENT_WORDS:
            break
        least, sent = row.n, sent + row.words
    often = words.where(F.col("n") >= least).toArrow()
    grams = np.asarray(often["gram"].combine_chunks()).view(np.uint64) if often.num_rows else np.zeros(0, np.uint64)
    n = np.asarray(often["n"].combine_chunks()) if often.num_rows else np.zeros(0, np.int64)
    order = np.argsort(grams)
    model = Model(send_filter(counts, total["all"]), grams[order], n[order], total.tokens or 0, total.words)
    return model, words.where(F.col("n") < least)


def _estimated(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Counts by repeated probes: the highest level whose bits are all set, back on the scale of counts."""
    level, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
    for q in range(1, LEVELS):
        hit = np.ones(len(left), bool)
        for at in _positions(grams[left], q, len(bits) * 8):
            hit &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        left = left[hit]
        if not len(left):
            break
        level[left] = q
    return np.where(level > 0, BASE ** (level - 1) * (BASE + 1) / 2 - (BASE - 1) / 2, 0.0)


def _counts_of(parts: list[Broadcast], grams: np.ndarray) -> np.ndarray:
    """Estimated counts from the part that each n-gram belongs to."""
    if len(parts) == 1:
        return _estimated(parts[0].value, grams)
    out, part = np.zeros(len(grams)), grams.view(np.int64) % len(parts)
    for k, sent in enumerate(parts):
        at = np.flatnonzero(part == k)
        out[at] = _estimated(sent.value, grams[at])
        del sent._value  # a worker would keep each part that it has read
    return out


def score(docs: DataFrame, model: Model, rare: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` (unigrams with exact counts) and ``score``, both log10 probabilities."""
    parts, sent = model.parts, docs.sparkSession.sparkContext.broadcast(model._replace(parts=[]))

    def run(column: pa.Array) -> list[pa.Array]:
        m = sent.value
        tokens, first = _tokens(column)
        text = np.repeat(np.arange(len(column)), np.diff(first))
        slot = np.minimum(np.searchsorted(m.words, tokens), max(len(m.words) - 1, 0))
        known = m.words[slot] == tokens if len(m.words) else np.zeros(len(tokens), bool)
        base = np.where(known, np.log10(m.counts[slot] + 1.0), 0.0) if len(m.words) else np.zeros(len(tokens))
        kinds, place = np.unique(tokens, return_inverse=True)
        found = _counts_of(parts, np.concatenate([kinds, _pairs(tokens, first)]))
        single, pairs = found[: len(kinds)][place], found[len(kinds) :]
        before = np.concatenate([single[-1:], single[:-1]])  # the last token is an end, as is what precedes the first
        own = (single + 1) / (m.tokens + m.distinct + 1)
        chance = np.log10((np.minimum(pairs, before) + PRIOR * own) / (before + PRIOR))

        def add(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, len(column))

        others = np.flatnonzero(~known)
        cuts = np.searchsorted(text[others], np.arange(len(column) + 1)).astype(np.int32)
        unseen = pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[others].view(np.int64)))
        return [pa.array(np.diff(first)), pa.array(add(known).astype(np.int64)), pa.array(add(base)), pa.array(add(chance)), unseen]

    kinds = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType(), "__rare": T.ArrayType(T.LongType())}
    fields = [T.StructField(k, v) for k, v in kinds.items()]
    scored = stored(with_arrow_columns(docs, [text_col], fields, run, keep, min(len(parts) * ROWS_AT_ONCE, MOST_ROWS)).withColumn("__row", F.monotonically_increasing_id()), "text-scores")
    found = scored.select("__row", F.explode("__rare").alias("gram")).join(rare, "gram")
    found = found.groupBy("__row").agg(F.count("*").alias("__n"), F.sum(F.log10(F.col("n") + 1.0)).alias("__log"))
    each = float(np.log10(model.tokens + model.distinct + 1))
    return scored.join(found, "__row", "left").select(
        *[name_of(c) for c in scored.columns if c not in (*kinds, "__row")],
        "n_tokens",
        (F.col("n_known") + F.coalesce("__n", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("__log", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        "score",
    )
