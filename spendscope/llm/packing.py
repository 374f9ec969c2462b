"""Pack token sequences of documents into as few fixed-length training sequences as possible.

The plan depends only on how many pieces there are of each length, so it has a
fixed size for any number of documents. Patterns of a few lengths that fill a
sequence exactly are enumerated, and non-negative least squares says how often
to repeat each so that together they use up the histogram. The counts are
rounded down, and what remains is packed by best fit, again on counts. Every
piece then looks up its place by its rank among the pieces of its length.

A null text counts as empty; each document ends with an end token, so it has
at least one piece. Rows that repeat are packed once each.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.frames import name_of, stored, with_arrow_columns
from spendscope.llm.textscan import texts_of
from spendscope.llm.units import WordUnits, encoder

CAPACITY = 4096
END_TOKEN = 1
FIT_STEPS = 300
#: Texts that are encoded at a time; their arrays take many times the memory of the texts.
TEXTS_AT_ONCE = 100


def token_pieces(docs: DataFrame, tokenizer_file: str, text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: ``piece`` (from 0), ``start``, ``length`` and ``ids`` replace the text."""
    with open(tokenizer_file, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(column: pa.Array) -> list[pa.Array]:
        ids, n = encoder(sent.value, WordUnits).encode(texts_of(column))
        ids, ends = np.insert(ids, np.cumsum(n), END_TOKEN), np.concatenate([[0], np.cumsum(n + 1)])
        raw = ids.astype("<u4").tobytes()
        return [pa.array([raw[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())]

    others = [c for c in docs.columns if c not in (text_col, "piece", "start", "length", "ids")]
    whole = with_arrow_columns(docs, [text_col], [T.StructField("ids", T.BinaryType())], run, others, TEXTS_AT_ONCE)
    last = F.floor((F.length("ids") / 4 - 1) / capacity).cast("int")
    pieces = whole.select(*[name_of(c) for c in others], "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    cut = pieces.withColumn("ids", F.substring("ids", F.col("piece") * capacity * 4 + 1, F.lit(capacity * 4)))
    return cut.select(
        *[name_of(c) for c in others], "piece", (F.col("piece").cast("long") * capacity).alias("start"), (F.length("ids") / 4).cast("long").alias("length"), "ids"
    )


def _patterns(lengths: np.ndarray, capacity: int) -> list[tuple[int, ...]]:
    """Patterns of two to five lengths with an exact sum: one length, and the rest in parts that are nearly equal or halved."""
    found = set()
    have = set(lengths.tolist())
    for first in lengths.tolist():
        rest = capacity - first
        for parts in (1, 2, 3, 4):
            even = [rest // parts + (i < rest % parts) for i in range(parts)]
            found.add(tuple(sorted((first, *even))))
        for share in (3, 4, 5):
            small = rest // share
            found.add(tuple(sorted((first, small, rest - small))))
    return sorted(p for p in found if have.issuperset(p))


def _repeats(patterns: list[tuple[int, ...]], counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares by projected gradients, rounded down to what the counts allow."""
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.concatenate([np.array(p) for p in patterns])
    uses = np.bincount(length, minlength=len(counts)).astype(float)
    step = 1 / np.bincount(column, uses[length])
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(FIT_STEPS):
        missing = counts - np.bincount(length, ahead[column], len(counts))
        new = np.maximum(ahead + step * np.bincount(column, missing[length]), 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    left, repeats = counts.copy(), np.zeros(len(patterns), np.int64)
    for i in np.argsort(-x, kind="stable"):
        need = defaultdict(int)
        for n in patterns[i]:
            need[n] += 1
        repeats[i] = min(int(x[i]), *(int(left[n]) // k for n, k in need.items()))
        for n, k in need.items():
            left[n] -= k * repeats[i]
    return repeats


def _best_fit(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], int]:
    """Best fit, longest first, for all equal pieces at once: open sequences are kept as patterns with counts."""
    room = defaultdict(lambda: defaultdict(int))
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            space = next((s for s in range(length, capacity) if room.get(s)), capacity)
            if space == capacity:
                each = min(capacity // length, left)
                room[capacity - each * length][(length,) * each] += left // each
                left %= each
                continue
            pattern, n = next(iter(room[space].items()))
            used = min(n, left)
            room[space][pattern] -= used
            if not room[space][pattern]:
                del room[space][pattern]
            room[space - length][(*pattern, length)] += used
            left -= used
    return {p: n for group in room.values() for p, n in group.items()}


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places for all pieces. A run of ranks of one length starts at ``keys`` (length * 2^48 + rank) and gets
    consecutive sequences from ``sequences`` on, each at the offset in ``offsets``."""
    chosen = _fitted(counts, capacity)
    runs, rank, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, n in chosen.items():
        offset = 0
        for length in pattern:
            runs.append(((length << 48) + int(rank[length]), sequence, offset))
            rank[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def _fitted(counts: np.ndarray, capacity: int) -> dict[tuple[int, ...], int]:
    """Repeated patterns by non-negative least squares, and best fit for what they leave."""
    patterns = _patterns(np.flatnonzero(counts[:capacity]), capacity)
    chosen: dict[tuple[int, ...], int] = defaultdict(int)
    left = counts.astype(np.int64)
    if patterns:
        for pattern, n in zip(patterns, _repeats(patterns, left.astype(float))):
            if n:
                chosen[pattern] += int(n)
                np.subtract.at(left, list(pattern), int(n))
    for pattern, n in _best_fit(left, capacity).items():
        chosen[pattern] += n
    return chosen


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose length is from 1 to ``capacity``."""

    def number(lengths: pa.Array) -> list[pa.Array]:
        """Rank of each piece among those of its length in this task."""
        task = TaskContext.get()
        if getattr(number, "task", None) != task.taskAttemptId():
            number.task, number.seen = task.taskAttemptId(), np.zeros(capacity + 1, np.int64)
        values = np.asarray(lengths)
        order = np.argsort(values, kind="stable")
        kinds, first, n = np.unique(values[order], return_index=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[order] = np.arange(len(values)) - np.repeat(first, n) + np.repeat(number.seen[kinds], n)
        number.seen[kinds] += n
        return [pa.array(np.full(len(values), task.partitionId(), np.int64)), pa.array(rank)]

    fields = [T.StructField("__task", T.LongType()), T.StructField("__rank", T.LongType())]
    ranked = stored(with_arrow_columns(pieces, [length_col], fields, number), "ranked-pieces")
    length = F.col(name_of(length_col))
    per_task = ranked.groupBy("__task", length.alias("__length")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("__length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    starts = per_task.select("__task", "__length", F.coalesce(before, F.lit(0)).alias("__before"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("__length").agg(F.sum("n").alias("n")).collect():  # at most ``capacity`` rows
        counts[row["__length"]] = row.n
    sent = pieces.sparkSession.sparkContext.broadcast(plan(counts, capacity))

    def place(lengths: pa.Array, ranks: pa.Array, earlier: pa.Array) -> list[pa.Array]:
        keys, sequences, offsets = sent.value
        key = (np.asarray(lengths).astype(np.int64) << 48) + np.asarray(ranks) + np.asarray(earlier)
        run = np.searchsorted(keys, key, "right") - 1
        return [pa.array(sequences[run] + key - keys[run]), pa.array(offsets[run])]

    joined = ranked.join(starts, (ranked["__task"] == starts["__task"]) & (length == F.col("__length"))).drop(starts["__task"])
    fields = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return with_arrow_columns(joined, [length_col, "__rank", "__before"], fields, place, pieces.columns)
