"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks, which are pre-tokenised in parallel.
A chunk may begin inside a pre-token, so its first boundaries can be wrong; but
where both chunks of an overlap have a boundary, they agree from there on. They
are stitched at the first such place, and the pieces between the stitches are
encoded on their own, in parallel. An overlap without such a place, as inside a
very long word, leaves its two chunks joined. Inside a piece, units that begin
with a single space are remembered with their ids.

Rows: a null text encodes as an empty one; repeated rows stay repeated.
"""

from __future__ import annotations

import base64
import functools
import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm.frames import name_of, stored, with_arrow_columns

#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
#: No boundary is taken from the last characters of a chunk, where a contraction may be cut off.
CUT_OFF = 8
REMEMBERED_UNITS = 100_000
_UNIT_START = re.compile(r"(?<=\S)(?= \S)")
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{5000,}")


class _Units(dict):
    """Ids of units met so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, encoding: tiktoken.Encoding, lead: str) -> None:
        self.encoding, self.lead = encoding, lead

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= REMEMBERED_UNITS:
            self.clear()
        ids = np.array(self.encoding.encode_ordinary(self.lead + unit), "<u4").tobytes()
        if len(unit) < 64:
            self[unit] = ids
        return ids


class Codec:
    """Encodes texts by a rank file; decoding joins the raw bytes of the ids."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN) -> None:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.spaced, self.plain = _Units(self.encoding, " "), _Units(self.encoding, "")

    def encode(self, text: str) -> bytes:
        parts = text.split(" ")
        if "" not in parts and list(map(str.strip, parts)) == parts:
            return self.plain[parts[0]] + b"".join(map(self.spaced.__getitem__, parts[1:]))
        return b"".join(map(self._unit, _UNIT_START.split(text)))

    def _unit(self, unit: str) -> bytes:
        """A unit with inner white space; runs too long for the splitter are one token group by its rules."""
        out, low = [], 0
        for run in _LONG_SPACE.finditer(unit):
            stop = run.end() if run.end() == len(unit) else run.end() - 1
            ids = self.encoding._core_bpe.encode_single_piece(unit[run.start() : stop].encode())
            out += [self.plain[unit[low : run.start()]], np.array(ids, "<u4").tobytes()]
            low = stop
        return b"".join([*out, self.plain[unit[low:]]])

    def decode(self, ids: bytes) -> bytes:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist())


@functools.lru_cache(maxsize=2)
def _codec(ranks: bytes) -> Codec:
    return Codec(ranks)


def _ranks(spark: SparkSession, path: str):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(df: DataFrame, text_col: str, ranks, keep: list[str] | None = None) -> DataFrame:
    def ids(texts: pa.Array) -> list[pa.Array]:
        encode = _codec(ranks.value).encode
        return [pa.array([encode(t or "") for t in texts.to_pylist()], pa.binary())]

    return with_arrow_columns(df, [text_col], [T.StructField("ids", T.BinaryType())], ids, keep)


@functools.lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    """The split pattern, with white space as the tokenizer library defines it."""
    return regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def _settled(text: str, at: int) -> bool:
    """Whether the characters around a boundary have been in Unicode so long that all libraries class them alike."""
    return all(unicodedata.ucd_3_2_0.category(c) != "Cn" for c in text[max(at - 3, 0) : at + 1])


def _stitches(long: DataFrame, chunk_chars: int) -> DataFrame:
    """For each ``__row``, the places at which its chunks are stitched, in code points."""
    last = OVERLAP_CHARS - CUT_OFF

    def boundaries(texts: pa.Array) -> list[pa.Array]:
        heads, tails = [], []
        for text in texts.to_pylist():
            starts = [m.start() for m in _splitter().finditer(text)]
            heads.append([at for at in starts if at < last])
            tails.append([at - chunk_chars for at in starts if 0 <= at - chunk_chars < last and _settled(text, at)])
        return [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]

    chunks = (
        long.select("__row", "__text", F.explode(F.sequence(F.lit(0), F.floor((F.length("__text") - 1) / chunk_chars).cast("int"))).alias("__chunk"))
        .select("__row", "__chunk", F.substring("__text", F.col("__chunk") * chunk_chars + 1, F.lit(chunk_chars + OVERLAP_CHARS)).alias("__text"))
        .repartition("__row", "__chunk")
    )
    places = T.ArrayType(T.IntegerType())
    found = with_arrow_columns(chunks, ["__text"], [T.StructField("__head", places), T.StructField("__tail", places)], boundaries, ["__row", "__chunk"])
    none = F.lit(None).cast(places)
    sides = F.array(
        F.struct(F.col("__chunk").alias("seam"), F.col("__head").alias("head"), none.alias("tail")),
        F.struct((F.col("__chunk") + 1).alias("seam"), none.alias("head"), F.col("__tail").alias("tail")),
    )
    seams = found.select("__row", F.inline(sides)).groupBy("__row", "seam").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("head", "tail")])
    stitch = F.col("seam") * chunk_chars + F.array_min(F.array_intersect("head", "tail"))
    return seams.groupBy("__row").agg(F.sort_array(F.collect_list(stitch)).alias("__stitches"))


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Replace the text of each row by ``ids``: its token ids as little-endian unsigned 32-bit integers."""
    ranks = _ranks(docs.sparkSession, rank_file)
    text, others = F.col(name_of(text_col)), [c for c in docs.columns if c not in (text_col, "ids")]
    length = F.coalesce(F.length(text), F.lit(0))
    short = _encoded(docs.where(length <= chunk_chars), text_col, ranks, others)

    long = docs.where(length > chunk_chars).select(
        F.monotonically_increasing_id().alias("__row"),
        F.struct(F.lit(1).alias("__one"), *[F.col(name_of(c)) for c in others]).alias("__others"),
        text.alias("__text"),
    )
    long = stored(long, "long-texts")
    bounds = F.concat(F.array(F.lit(0)), F.col("__stitches"), F.array(F.length("__text")))
    pieces = (
        long.join(_stitches(long, chunk_chars), "__row")
        .withColumn("__bounds", bounds)
        .select("*", F.posexplode(F.slice("__bounds", F.lit(2), F.size("__bounds") - 1)).alias("__piece", "__end"))
        .withColumn("__start", F.get("__bounds", F.col("__piece")))
        .select(
            "__row",
            "__piece",
            F.when(F.col("__piece") == 0, F.col("__others")).alias("__others"),
            F.substring("__text", F.col("__start") + 1, F.col("__end") - F.col("__start")).alias("__text"),
        )
        .repartition("__row", "__piece")
    )
    joined = (
        _encoded(pieces, "__text", ranks, ["__row", "__piece", "__others"])
        .groupBy("__row")
        .agg(
            F.first("__others", ignorenulls=True).alias("__others"),
            F.sort_array(F.collect_list(F.struct("__piece", "ids"))).alias("__pieces"),
        )
        .select(
            *[F.col("__others")[c].alias(c) for c in others],
            F.unhex(F.array_join(F.transform("__pieces", lambda p: F.hex(p["ids"])), "")).alias("ids"),
        )
    )
    return short.unionByName(joined)


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the raw bytes of each row's ids, joined. Null ids decode as no bytes."""
    ranks = _ranks(encoded.sparkSession, rank_file)

    def raw(ids: pa.Array) -> list[pa.Array]:
        back = _codec(ranks.value).decode
        return [pa.array([back(x or b"") for x in ids.to_pylist()], pa.binary())]

    return with_arrow_columns(encoded, [ids_col], [T.StructField("decoded", T.BinaryType())], raw)
