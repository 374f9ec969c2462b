"""Quality rules: document counts and bands of n-gram perplexity per language.

The language model is a modified Kneser-Ney model over runs of five bytes, counted
by Spark over all documents that pass the counting rules and hold few symbols.
So text that looks like theirs is usual to it, and markup, menus and strings of
symbols are not, however many documents hold them. Every run that occurs is kept, and
where one was never seen, the next shorter one answers. Runs of bytes recur far more
than words do, so the model grows much slower than the corpus and is sent whole to every
worker: for each length, a sorted array of codes beside their log probabilities.

A document is rejected when a counting rule fails or when its perplexity lies
far outside its language's usual range, on either side. Texts of fewer than
five bytes have no perplexity and are judged by the counting rules alone; a
null text counts as empty, and a null language is a language of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.frames import ROWS_AT_ONCE, map_batches, name_of, stored, with_arrow_columns
from spendscope.llm.textscan import BLOCK_BYTES, WORD_BYTES, Texts, byte_set, counted, sums, texts_of, windows_of, words_of
from spendscope.sources.shipping import ship_package

SYMBOLS = b"#*$%&|<>"
LINE_SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Bytes in the longest runs that the model counts.
SIZE = 5
#: Distinct runs that a counting task gathers before it adds them up.
RUNS_AT_ONCE = 1 << 20
#: The model learns from texts with at most so many symbols for a hundred words.
TRAINING_SYMBOLS_PERCENT = 2
#: How many interquartile ranges beyond the quartiles a log perplexity may lie.
FENCE = 5.0
#: Least width given to a language's interquartile range, in bits a byte.
LEAST_RANGE = 0.1


class Level(NamedTuple):
    """Log2 probabilities of the seen runs of one length, and what a context gives to runs never seen after it."""

    codes: np.ndarray
    log_probability: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def _runs(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of all runs of ``SIZE`` bytes within texts, and the position of each one's last byte."""
    data = texts.data
    for low in range(0, len(data) - SIZE + 1, BLOCK_BYTES):
        part = data[low : low + BLOCK_BYTES + SIZE - 1].astype(np.int64)
        codes = np.zeros(len(part) - SIZE + 1, np.int64)
        for k in range(SIZE):
            codes = codes << 8 | part[k : k + len(codes)]
        inside = np.ones(len(codes), bool)
        edges = texts.offsets[np.searchsorted(texts.offsets, low + 1) : np.searchsorted(texts.offsets, low + len(part))] - low
        for back in range(1, SIZE):
            at = edges - back
            inside[at[(at >= 0) & (at < len(codes))]] = False
        at = np.flatnonzero(inside)
        yield codes[at], at + low + SIZE - 1


def count_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each run of ``SIZE`` bytes occurs in the texts to learn from: columns ``code`` and ``n``."""

    def usual(column: pa.Array) -> pa.Array:
        texts = texts_of(column)
        n_words, n_repeated = repeated_words(texts)
        few = 100 * sums(texts, byte_set(SYMBOLS)) <= TRAINING_SYMBOLS_PERCENT * n_words
        return column.filter(pa.array(few & (n_words >= MIN_WORDS) & (100 * n_repeated <= MAX_REPEATED_PERCENT * n_words)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0

        def added_up() -> tuple[np.ndarray, np.ndarray]:
            return counted(np.concatenate([c for c, _ in found]), np.concatenate([n for _, n in found]))

        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                new = [counted(c) for c, _ in _runs(texts_of(usual(batch.column(0).slice(low, ROWS_AT_ONCE))))]
                found, waiting = found + new, waiting + sum(len(c) for c, _ in new)
                if waiting > max(RUNS_AT_ONCE, len(found[0][0])):
                    found, waiting = [added_up()], 0
        codes, counts = added_up()
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "n"])

    ship_package(docs.sparkSession)
    parts = map_batches(docs.select(name_of(text_col)), run, "code long, n long")
    return parts.groupBy("code").agg(F.sum("n").alias("n"))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 1, 2 and 3 or more, by how many n-grams have 1 to 4."""
    n1, n2, n3, n4 = (float((counts == k).sum()) for k in (1, 2, 3, 4))
    if min(n1, n2, n3) == 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _interpolated(context: np.ndarray, counts: np.ndarray, lower: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each n-gram given its context, and each context's weight of the lower order."""
    cut = _discounts(counts)[np.minimum(counts, 3).astype(int)]
    total = np.bincount(context, counts, contexts)
    with np.errstate(invalid="ignore", divide="ignore"):
        backoff = np.where(total > 0, np.bincount(context, cut, contexts) / total, 1.0)
    return (counts - cut) / total[context] + backoff[context] * lower, backoff


def fit(counts: DataFrame) -> list[Level]:
    """The model of counted runs, longest first; of the corpus, only its distinct runs reach the driver."""
    table = counts.toArrow()
    codes, n = (np.asarray(table[c].combine_chunks()) for c in ("code", "n"))
    order = np.argsort(codes)
    found = [(codes[order], n[order])]
    for size in range(SIZE - 1, 0, -1):
        # A shorter run counts once for each byte that it follows.
        found.append(counted(found[-1][0] & _last(size)))
    single = np.zeros(256)
    single[found[-1][0]] = found[-1][1]
    codes, probability = np.arange(256), (single + 1) / (single.sum() + 256)
    none = np.zeros(0, np.int64)
    model = [Level(codes, np.log2(probability), none, none)]
    for size, (longer, n) in zip(range(2, SIZE + 1), found[-2::-1]):
        contexts, context = np.unique(longer >> 8, return_inverse=True)
        lower = probability[np.searchsorted(codes, longer & _last(size - 1))]
        codes, (probability, backoff) = longer, _interpolated(context, n, lower, len(contexts))
        model.insert(0, Level(codes, np.log2(probability).astype(np.float32), contexts, np.log2(np.maximum(backoff, 1e-12)).astype(np.float32)))
    return model


def _last(size: int) -> int:
    """The bits of a code that hold its last ``size`` bytes."""
    return (1 << 8 * size) - 1


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in sorted values, and whether it is there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    slot = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return slot, values[slot] == wanted


def log_probabilities(codes: np.ndarray, model: list[Level]) -> np.ndarray:
    """Log2 probability of each run's last byte after the others."""
    out, left = np.zeros(len(codes)), np.arange(len(codes))
    for size, level in zip(range(SIZE, 0, -1), model):
        slot, known = _find(level.codes, codes)
        out[left[known]] += level.log_probability[slot[known]]
        left, codes = left[~known], codes[~known]
        if not len(left):
            break
        slot, known = _find(level.contexts, codes >> 8)
        out[left[known]] += level.backoff[slot[known]]
        codes = codes & _last(size - 1)
    return out


def bits_per_byte(texts: Texts, model: list[Level]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the mean negative log2 probability of its runs' last bytes, and whether it has any."""
    bits, seen = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for codes, at in _runs(texts):
        text = np.searchsorted(texts.offsets, at, "right") - 1
        bits -= np.bincount(text, log_probabilities(codes, model), len(texts))
        seen += np.bincount(text, minlength=len(texts))
    return bits / np.maximum(seen, 1), seen > 0


def repeated_words(texts: Texts, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and how many of them lie in a run of ``size`` words that the text holds twice or more."""
    words = words_of(texts, fold_case=False)
    runs, at = windows_of(words, size)
    text = np.searchsorted(words.first, at, "right") - 1
    order = np.lexsort((runs, text))
    same = (runs[order][1:] == runs[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes) + 1, bool)
    for k in range(size):
        covered[at[again] + k] = True
    running = np.concatenate([[0], np.cumsum(covered[:-1])])
    return np.diff(words.first), np.diff(running[words.first])


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in text.split("\n") if line.strip(LINE_SPACES)] if text else []
    return len(lines) - len(set(lines))


_RULE_FIELDS = [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]


def measure(docs: DataFrame, model: list[Level], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the counts of the rules, ``base_failed`` and ``entropy`` (bits a byte; null for texts shorter than ``SIZE``)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    characters = WORD_BYTES & ((np.arange(256) & 0xC0) != 0x80)

    def run(column: pa.Array) -> list[pa.Array]:
        texts = texts_of(column)
        n_words, n_repeated = repeated_words(texts)
        entropy, known = bits_per_byte(texts, sent.value)
        lines = [_repeated_lines(t) for t in column.to_pylist()]
        counts = [n_words, sums(texts, characters), sums(texts, byte_set(SYMBOLS)), lines, n_repeated]
        return [*[pa.array(c, pa.int64()) for c in counts], pa.array(entropy, mask=~known)]

    out = with_arrow_columns(docs, [text_col], [*_RULE_FIELDS, T.StructField("entropy", T.DoubleType())], run, keep)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def language_bands(measured: DataFrame, lang_col: str = "lang") -> DataFrame:
    """The lowest and highest entropy that each language allows: fences around the quartiles of its documents."""
    quartiles = (
        measured.where(~F.col("base_failed"))
        .groupBy(F.col(name_of(lang_col)).alias("band_lang"))
        .agg(F.percentile_approx("entropy", [0.25, 0.75], 10_000).alias("q"))
    )
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_RANGE)) * FENCE
    return quartiles.select("band_lang", (F.col("q")[0] - width).alias("band_low"), (F.col("q")[1] + width).alias("band_high"))


def judge(measured: DataFrame, bands: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Add ``perplexity`` (per byte) and ``kept``."""
    joined = measured.join(bands, F.col(name_of(lang_col)).eqNullSafe(F.col("band_lang")), "left")
    usual = F.coalesce(F.col("entropy").between(F.col("band_low"), F.col("band_high")), F.lit(True))
    return joined.select(
        *[F.col(name_of(c)) for c in measured.columns if c not in ("kept", "perplexity")],
        F.pow(F.lit(2.0), "entropy").alias("perplexity"),
        (~F.col("base_failed") & usual).alias("kept"),
    )


def filter_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the rules, unchanged."""
    model = fit(count_runs(docs, text_col))
    narrow = docs.select(F.col(name_of(lang_col)).alias("lang"), F.col(name_of(text_col)).alias("text"))
    bands = stored(language_bands(measure(narrow, model, keep=["lang"])), "perplexity-bands")
    # The other columns travel in a struct, as their names may be those of the measures.
    others = F.struct(F.lit(1).alias("__one"), *[F.col(name_of(c)).alias(c) for c in docs.columns if c != text_col]).alias("others")
    rows = docs.select(others, F.col(name_of(text_col)).alias("text"), F.col(name_of(lang_col)).alias("lang"))
    kept = judge(measure(rows, model), bands).where("kept")
    return kept.select(*[(F.col("text") if c == text_col else F.col("others")[c]).alias(c) for c in docs.columns])
