"""Fill-in-middle transformation: documents cut into prefix, middle and suffix and put in a new order.

A document is cut between units, which are runs of ASCII letters or single
other characters. Cuts are found as byte positions. How many characters lie
before one, and the other way round, follows from a sparse index that lists
only the characters of several bytes: a binary search tells how many bytes they
add, and everything else is arithmetic.

Which form a document takes, and where it is cut, depends on its id alone, so
every run gives the same result. Empty and null texts, and those that hold a
marker, stay plain, as does a share of all others. Rows that repeat are treated
alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.frames import name_of, with_arrow_columns
from spendscope.llm.textscan import Texts, byte_set, row_ranges, rows_of, texts_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Hundredths of the documents that are cut, and of those, that begin with the suffix.
CUT_PERCENT, SPM_PERCENT = 90, 20
_LETTERS = byte_set(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))


class WideCharacters(NamedTuple):
    """Characters of several bytes in a buffer: where each begins in bytes and in characters, and the bytes added before each."""

    byte: np.ndarray
    char: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> WideCharacters:
        byte = np.flatnonzero(data >= 0xC0)
        lead = data[byte]
        added = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        excess = np.concatenate([[0], np.cumsum(added)])
        return cls(byte, byte - excess[:-1], excess)

    def chars_before(self, byte: np.ndarray) -> np.ndarray:
        """Characters before a byte position that lies between characters."""
        return byte - self.excess[np.searchsorted(self.byte, byte)]

    def bytes_before(self, char: np.ndarray) -> np.ndarray:
        return char + self.excess[np.searchsorted(self.char, char)]


def unit_starts(texts: Texts) -> np.ndarray:
    """Byte positions at which units begin: runs of ASCII letters, and every other character."""
    data, offsets = texts.data, texts.offsets
    letter = _LETTERS[data]
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(start)


def _arranged(text: bytes, low: int, high: int, form: str) -> bytes:
    if form == PLAIN:
        return text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    first = (PREFIX, prefix, SUFFIX, suffix) if form == PSM else (SUFFIX, suffix, PREFIX, prefix)
    return b"".join([*first, MIDDLE, middle])


def _restored(text: bytes, form: str) -> bytes:
    if form == PLAIN:
        return text
    inner = PREFIX if form == SPM else SUFFIX
    first, _, rest = text[len(inner) :].partition(inner)
    second, _, middle = rest.partition(MIDDLE)
    prefix, suffix = (second, first) if form == SPM else (first, second)
    return prefix + middle + suffix


def _cut(texts: Texts, draws: list[np.ndarray]) -> list[pa.Array]:
    starts, offsets = unit_starts(texts), texts.offsets
    bounds = np.searchsorted(starts, offsets)
    n = np.diff(bounds)
    one, other, share, order = draws
    cuts = np.sort([one % (n + 1), other % (n + 1)], axis=0)
    # The cut after all units of a text is where the text ends, which need not be where a unit begins.
    low, high = (np.where(k < n, np.append(starts, 0)[np.minimum(bounds[:-1] + k, len(starts))], offsets[1:]) for k in cuts)
    raw = texts.data.tobytes()
    whole = [raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    marked = np.array([any(m in t for m in (PREFIX, SUFFIX, MIDDLE)) for t in whole], bool)
    plain = (n == 0) | marked | (share % 100 >= CUT_PERCENT)
    form = np.where(plain, PLAIN, np.where(order % 100 < SPM_PERCENT, SPM, PSM)).tolist()
    before = WideCharacters.of(texts.data).chars_before
    at = before(offsets[:-1]), before(low), before(high)
    out = [_arranged(t, a, b, f) for t, a, b, f in zip(whole, (low - offsets[:-1]).tolist(), (high - offsets[:-1]).tolist(), form)]
    return [pa.array(n), pa.array(form), pa.array(at[1] - at[0], mask=plain), pa.array(at[2] - at[1], mask=plain), pa.array(out, pa.binary()).cast(pa.string())]


def draws_of(id_col: str, seed: int = 1) -> list[Column]:
    """Four numbers from a digest of the seed and the id; a null id has the digest of none."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(name_of(id_col)).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def transform(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """Replace the text by ``output`` and add ``n`` (units), ``form``, and the characters of prefix and middle."""
    others = [c for c in docs.columns if c != text_col]
    draws = [d.alias(f"__draw{i}") for i, d in enumerate(draws_of(id_col, seed))]
    kinds = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(), "output": T.StringType()}

    def run(column: pa.Array, *drawn: pa.Array) -> list[pa.Array]:
        texts, numbers = texts_of(column), [np.asarray(d) for d in drawn]
        parts = [_cut(rows_of(texts, a, b), [d[a:b] for d in numbers]) for a, b in row_ranges(texts)]
        return [pa.concat_arrays(list(c)) for c in zip(*parts)]

    inputs = [text_col, *(f"__draw{i}" for i in range(4))]
    return with_arrow_columns(docs.select("*", *draws), inputs, [T.StructField(k, v) for k, v in kinds.items()], run, others)


def restore(cut: DataFrame, output_col: str = "output", form_col: str = "form") -> DataFrame:
    """Add ``restored``: the text that an output of the given form was made of."""

    def run(outputs: pa.Array, forms: pa.Array) -> list[pa.Array]:
        both = zip(outputs.cast(pa.binary()).to_pylist(), forms.to_pylist())
        return [pa.array([_restored(o or b"", f) for o, f in both], pa.binary()).cast(pa.string())]

    return with_arrow_columns(cut, [output_col, form_col], [T.StructField("restored", T.StringType())], run)
