"""Wavelet matrix: a sequence of token ids as bit planes that can be searched.

One plane holds the highest bit of every id in order. Below it, ids with a 0
there come before those with a 1, each group in its earlier order, and so on
down to the lowest bit. Counting ones up to a place (rank) leads from plane to
plane, finding the n-th one (select) leads back. So single ids, counts within
a range and all places of an id are found without restoring the sequence.

``to_bytes`` gives a whole file: a header, the planes' numbers of zeros, and
the caller's own section and all planes, each compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MAGIC = 0x31584D54_4C455657
_CODEC = "zstd"


def _pack(data: bytes) -> bytes:
    return pa.compress(data, codec=_CODEC, asbytes=True)


class WaveletMatrix:
    def __init__(self, n: int, planes: list[np.ndarray], zeros: np.ndarray) -> None:
        """``planes`` are bits in little-endian 64-bit words, highest bit of the ids first."""
        self.n, self.planes, self.zeros = n, planes, zeros
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = int(ids.max(initial=0)).bit_length()
        row = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, zeros = [], []
        for k in range(bits - 1, -1, -1):
            one = (row >> k) & 1 == 1
            packed = np.packbits(one, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view("<u8"))
            row = np.concatenate([row[~one], row[one]])
            zeros.append(len(row) - int(np.count_nonzero(one)))
        return cls(len(ids), planes, np.array(zeros, np.int64))

    def _bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane].view(np.uint8), count=self.n, bitorder="little").view(bool)

    def ids(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane up."""
        row = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in range(len(self.planes) - 1, -1, -1):
            one, zeros = self._bits(plane), self.zeros[plane]
            above = np.empty_like(row)
            above[~one] = row[:zeros]
            above[one] = row[zeros:] | row.dtype.type(1 << (len(self.planes) - 1 - plane))
            row = above
        return row.astype("<u4")

    def _before(self, plane: int) -> np.ndarray:
        """Ones before each word of a plane."""
        if plane not in self._ones:
            self._ones[plane] = np.concatenate([[0], np.cumsum(np.bitwise_count(self.planes[plane]), dtype=np.int64)])
        return self._ones[plane]

    def _rank(self, plane: int, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        part = np.append(self.planes[plane], np.uint64(0))[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self._before(plane)[word] + np.bitwise_count(part)

    def _select(self, plane: int, one: bool, nth: np.ndarray) -> np.ndarray:
        """Places of the ``nth`` (from 0) ones or zeros of a plane."""
        before = self._before(plane)
        if not one:
            before = np.arange(len(before)) * 64 - before
        word = np.searchsorted(before, nth, "right") - 1
        out = np.empty(len(nth), np.int64)
        for low in range(0, len(nth), 1 << 16):
            w = word[low : low + (1 << 16)]
            bits = np.unpackbits(self.planes[plane][w].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == one
            wanted = nth[low : low + len(w)] - before[w] + 1
            out[low : low + len(w)] = w * 64 + (np.cumsum(bits, axis=1) == wanted[:, None]).argmax(1)
        return out

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the given places."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for plane, words in enumerate(self.planes):
            one = (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            ones = self._rank(plane, at)
            at = np.where(one, self.zeros[plane] + ones, at - ones)
            out = (out << np.uint32(1)) | one
        return out

    def _range(self, token: int, low: int, high: int) -> tuple[int, int]:
        """Where the occurrences of an id within a range of places stand below the lowest plane."""
        if token >> len(self.planes):
            return 0, 0
        ends = np.array([low, high], np.int64)
        for plane in range(len(self.planes)):
            ones = self._rank(plane, ends)
            one = token >> (len(self.planes) - 1 - plane) & 1
            ends = self.zeros[plane] + ones if one else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, low: int = 0, high: int | None = None) -> int:
        """How often an id occurs from place ``low`` up to, but not including, ``high``."""
        a, b = self._range(token, low, self.n if high is None else high)
        return b - a

    def find(self, token: int) -> np.ndarray:
        """All places of an id, in order."""
        at = np.arange(*self._range(token, 0, self.n), dtype=np.int64)
        for plane in range(len(self.planes) - 1, -1, -1):
            one = bool(token >> (len(self.planes) - 1 - plane) & 1)
            at = self._select(plane, one, at - self.zeros[plane] if one else at)
        return at

    def to_bytes(self, section: bytes = b"") -> bytes:
        parts = [_pack(section), *(_pack(p.tobytes()) for p in self.planes)]
        head = [MAGIC, self.n, len(self.planes), len(section), *self.zeros, *map(len, parts)]
        return b"".join([np.array(head, "<i8").tobytes(), *parts])

    @classmethod
    def from_bytes(cls, file: bytes) -> tuple[WaveletMatrix, bytes]:
        """The matrix and the caller's section of a file."""
        magic, n, planes, section = np.frombuffer(file, "<i8", 4).tolist()
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        rest = np.frombuffer(file, "<i8", 2 * planes + 1, 32)
        ends = 32 + 8 * len(rest) + np.concatenate([[0], np.cumsum(rest[planes:])])
        sizes = [section, *[(n + 63) // 64 * 8] * planes]
        view = memoryview(file)
        parts = [pa.decompress(view[a:b], size, _CODEC, asbytes=True) if size else b"" for a, b, size in zip(ends, ends[1:], sizes)]
        return cls(n, [np.frombuffer(p, "<u8") for p in parts[1:]], rest[:planes]), parts[0]
