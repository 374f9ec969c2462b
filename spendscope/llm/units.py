"""Token ids of whole texts by a tokenizer file, many texts at a time.

Texts are cut into units at places where the tokenizer's own splitting has a
boundary whatever surrounds them. A batch holds few distinct units, so each is
encoded once and its ids are copied to all places where it stands.
"""

from __future__ import annotations

import functools
import os

import numpy as np
from tokenizers import Tokenizer

from spendscope.llm.textscan import SPACES, Texts, byte_set, run_hashes

#: Words that are given to a tokenizer at once: it holds far more about each than its ids.
WORDS_AT_ONCE = 5000
#: Kinds of bytes: white space, letters, digits and other visible characters of ASCII; 0 for all others.
_SPACE, _LETTER, _DIGIT, _OTHER = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = _OTHER
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[list(SPACES)] = _SPACE
#: Bytes that are white space or may begin a white-space character.
_UNSURE = byte_set(SPACES + b"\xc2\xe1\xe2\xe3")
_MARKS = byte_set(b"|")


def runs_at(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several runs, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class UnitIds:
    """Encodes batches of texts and remembers the units it has met, at about 45 bytes each."""

    #: Stands between units that are encoded together, where it is a token of its own.
    separator: bytes
    remembered = 1_000_000

    def __init__(self, file: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        self.tokenizer = Tokenizer.from_buffer(file)
        self.between = self._encoded([self.separator.decode()])[0][0]
        # Hashes of known units in order, and whether each was met again; their ids are ``pool[place:place + size]``.
        self.known, self.place, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.again, self.pool = np.zeros(0, bool), np.zeros(0, np.uint32)

    def starts(self, texts: Texts) -> np.ndarray:
        """Where units begin."""
        raise NotImplementedError

    def unsure(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The units that a separator may not keep apart."""
        raise NotImplementedError

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What units are known by: those with equal ids may share a hash."""
        return run_hashes(data, starts)

    def _forget(self) -> None:
        """Drop the units that were not met again since the last time."""
        kept = np.flatnonzero(self.again)
        self.known, self.size = self.known[kept], self.size[kept]
        self.pool = self.pool[runs_at(self.place[kept], self.size)]
        self.place, self.again = np.cumsum(self.size) - self.size, np.zeros(len(kept), bool)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units one after the other, and how many each has. Most units are encoded in one go."""
        plain = ~self.unsure(data, starts, sizes)
        count, parts, gap = np.zeros(len(starts), np.int64), [], len(self.separator)
        ends = np.cumsum(sizes[plain] + gap)
        lines = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
        lines[runs_at(ends - sizes[plain] - gap, sizes[plain])] = data[runs_at(starts[plain], sizes[plain])]
        for k, byte in enumerate(self.separator):
            lines[ends - gap + k] = byte
        found = np.array(self._encoded([lines.tobytes().decode()])[0], np.uint32)
        ends = np.flatnonzero(found == self.between)
        count[plain] = np.diff(ends, prepend=-1) - 1
        parts.append(np.delete(found, ends))
        others = [data[a : a + n].tobytes().decode("utf-8", "replace") for a, n in zip(starts[~plain], sizes[~plain])]
        rest = self._encoded(others)
        count[~plain] = [len(ids) for ids in rest]
        parts += [np.array(ids, np.uint32) for ids in rest]
        # Plain units stand first in the pool, so their places follow from the order of both groups.
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        place = np.empty(len(starts), np.int64)
        place[order] = np.cumsum(count[order]) - count[order]
        return np.concatenate(parts)[runs_at(place, count)], count

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        data, starts = texts.data, self.starts(texts)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        kinds, first, which = np.unique(self.hashes(data, starts), return_index=True, return_inverse=True)
        if len(self.known) > self.remembered:
            self._forget()
        slot = np.searchsorted(self.known, kinds)
        new = np.searchsorted(self.known, kinds, "right") == slot
        self.again[slot[~new]] = True
        if new.any():
            sizes = np.diff(starts, append=len(data))
            ids, count = self._ids_of(data, starts[first[new]], sizes[first[new]])
            self.place = np.insert(self.place, slot[new], len(self.pool) + np.cumsum(count) - count)
            self.size = np.insert(self.size, slot[new], count)
            self.again = np.insert(self.again, slot[new], False)
            self.known = np.insert(self.known, slot[new], kinds[new])
            self.pool = np.concatenate([self.pool, ids])
            slot = np.searchsorted(self.known, kinds)
        n = self.size[slot][which]
        before = np.concatenate([[0], np.cumsum(n)])
        out = self.pool[runs_at(self.place[slot][which], n)]
        return out, np.diff(before[np.searchsorted(starts, texts.offsets)])


class ByteUnits(UnitIds):
    """For byte-level BPE: boundaries lie between ASCII letters, digits and other visible characters, and around white space."""

    separator = b"\n"

    def __init__(self, file: bytes) -> None:
        super().__init__(file)
        self.tokenizer.encode_special_tokens = True  # in a text, their names are plain text

    def starts(self, texts: Texts) -> np.ndarray:
        """Where units begin.

        A run of white space is one token but for its last character, which joins
        what follows if it is a blank. So there are boundaries before a run, before
        its last character, and after that unless it is a blank. An apostrophe may
        belong to the letters after it.
        """
        data, offsets = texts.data, texts.offsets
        if not len(data):
            return np.zeros(0, np.int64)
        kind = _KINDS[data]
        space, visible = kind == _SPACE, kind > _SPACE
        start = np.append(space[:-1] & visible[1:], False)
        start[offsets[1:][offsets[1:] > 0] - 1] = False
        after = (visible[:-1] & (data[:-1] != 0x27)) | (space[:-1] & (data[:-1] != 0x20))
        start[1:] |= (visible[1:] & after & (kind[1:] != kind[:-1])) | (space[1:] & visible[:-1]) | (kind[1:] == _OTHER) & (kind[:-1] > _SPACE) & (kind[:-1] < _OTHER)
        start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(start)

    def unsure(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Units with white space after their first blank, or without anything else."""
        first, space = np.cumsum(sizes) - sizes, _UNSURE[data[runs_at(starts, sizes)]]
        space[first] &= data[starts] != 0x20
        return (np.add.reduceat(space, first, dtype=np.int64) > 0) | ((sizes == 1) & (data[starts] == 0x20))


class WordUnits(UnitIds):
    """For tokenizers that drop white space and keep letters, digits and other visible characters apart.

    A unit is a run of one of these kinds with the white space after it. An
    apostrophe may belong to the letters after it, and a bar to a special token.
    """

    separator = b" | "
    remembered = 250_000

    def _ids_of(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lows = range(0, len(starts), WORDS_AT_ONCE)
        ids, counts = zip(*(super(WordUnits, self)._ids_of(data, starts[i : i + WORDS_AT_ONCE], sizes[i : i + WORDS_AT_ONCE]) for i in lows))
        return np.concatenate(ids), np.concatenate(counts)

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return run_hashes(data, starts, SPACES)

    def starts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        kind = _KINDS[data]
        start = kind != _SPACE
        inside = (kind[1:] == kind[:-1]) | (kind[1:] == 0) | (kind[:-1] == 0) | _MARKS[data[1:]] | _MARKS[data[:-1]]
        inside |= (data[:-1] == 0x27) & (kind[1:] == _LETTER)
        start[1:] &= ~inside | (kind[:-1] == _SPACE)
        start[texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]] = True
        return np.flatnonzero(start)

    def unsure(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Units that hold the separator's sign, or a special token's."""
        return np.add.reduceat(_MARKS[data[runs_at(starts, sizes)]], np.cumsum(sizes) - sizes, dtype=np.int64) > 0


@functools.lru_cache(maxsize=2)
def encoder(file: bytes, kind: type[UnitIds]) -> UnitIds:
    """The encoder of a tokenizer file, which a worker keeps for its later tasks."""
    return kind(file)
