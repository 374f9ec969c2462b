"""Vectorised scans over the UTF-8 bytes of a column of texts.

A batch of texts is one byte buffer with offsets, so word hashes, n-gram
hashes and character counts come from a few NumPy passes instead of a Python
loop over words. Word hashes are 64-bit: a random value per byte, weighted by
the powers of an odd number and mixed, so that equal words always meet and
different ones practically never do.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
BLOCK_BYTES = 1 << 20
#: Bytes that are hashed at a time. Workers keep two 64-bit factors for each of twice as many places.
HASHED_BITS = 18
HASHED_BYTES = 1 << HASHED_BITS
#: How far to look at once for the end of a word.
WORD_END_BYTES = 1 << 10
_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Texts(NamedTuple):
    """The bytes of a batch of texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """View an Arrow string column as bytes; a null text has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    where = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[where[0] : where[-1]], where - where[0])


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WORD_BYTES = ~byte_set(SPACES)
LETTER_BYTES = byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _STEP, np.uint64), np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def blocks(texts: Texts, word_bytes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the buffer into ranges of about HASHED_BYTES that split no word."""
    data, low = texts.data, 0
    while low < len(data):
        high = min(len(data), low + HASHED_BYTES)
        while high < len(data):
            gap = np.flatnonzero(~word_bytes[data[high : high + WORD_END_BYTES]])
            high = high + int(gap[0]) if len(gap) else min(len(data), high + WORD_END_BYTES)
            if len(gap):
                break
        yield low, high
        low = high


class Words(NamedTuple):
    """Word hashes of a batch; the words of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def words_of(texts: Texts, word_bytes: np.ndarray = WORD_BYTES, fold_case: bool = True) -> Words:
    """Hash every maximal run of ``word_bytes``, by default with A-Z as a-z."""
    values = np.where(word_bytes, _byte_values(fold_case), np.uint64(0))
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for low, high in blocks(texts, word_bytes):
        part = texts.data[low:high]
        inside = word_bytes[part]
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        edges = texts.offsets[np.searchsorted(texts.offsets, low) : np.searchsorted(texts.offsets, high)] - low
        start[edges] = inside[edges]
        at = np.flatnonzero(start)
        if len(at):
            up, down = _powers(1 << max(HASHED_BITS + 1, (high - low - 1).bit_length()))
            sums = np.add.reduceat(values[part] * up[: len(part)], at)
            starts.append(at + low)
            hashes.append(mix(sums * down[at]))
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(start, texts.offsets))


def row_ranges(texts: Texts, most_bytes: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the rows of a batch into ranges of at most ``most_bytes``; a longer text is a range of its own."""
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(texts.offsets, texts.offsets[low] + most_bytes, "right")) - 1)
        yield low, min(high, len(texts))
        low = high


def rows_of(texts: Texts, low: int, high: int) -> Texts:
    offsets = texts.offsets[low : high + 1]
    return Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def run_hashes(data: np.ndarray, starts: np.ndarray, unseen: bytes = b"") -> np.ndarray:
    """Hash the bytes from each start up to the next one; the last run ends with the data.

    ``unseen`` bytes at the end of a run do not change its hash.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    values, hashes, low = np.where(byte_set(unseen), np.uint64(0), _byte_values(False)), [], 0
    bounds = np.append(starts, len(data))
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + HASHED_BYTES, "right")) - 1)
        a, b = bounds[low], bounds[high]
        up, down = _powers(1 << max(HASHED_BITS + 1, int(b - a - 1).bit_length()))
        at = bounds[low:high] - a
        hashes.append(mix(np.add.reduceat(values[data[a:b]] * up[: b - a], at) * down[at]))
        low = high
    return np.concatenate(hashes)


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    h, n = words.hashes, len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_STEP) + h[k : k + n]
    whole = np.ones(n, bool)
    for edge in np.unique(words.first[1:-1]):
        whole[max(0, edge - size + 1) : edge] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def sums(texts: Texts, values: np.ndarray) -> np.ndarray:
    """Per text, the sum of a small integer given for each byte value."""
    out = np.zeros(len(texts), np.int64)
    for low in range(0, len(texts.data), BLOCK_BYTES):
        part = texts.data[low : low + BLOCK_BYTES]
        running = np.concatenate([[0], np.cumsum(values[part], dtype=np.int64)])
        a = np.searchsorted(texts.offsets, low, "right") - 1
        b = np.searchsorted(texts.offsets, low + len(part), "left")
        ends = np.clip(texts.offsets[a : b + 1] - low, 0, len(part))
        out[a:b] += np.diff(running[ends])
    return out


def counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs (or the sum of its weights)."""
    if weights is None:
        return np.unique(values, return_counts=True)
    order = np.argsort(values, kind="stable")
    values, weights = values[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.add.reduceat(weights, first) if len(first) else weights
