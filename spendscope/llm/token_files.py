"""Token ids of a corpus in files that can be read, counted and searched.

Rows are sorted by id into ranges, and each task encodes its range and writes
it as one or more files: a wavelet matrix of the ids beside the documents'
ids and lengths. A file's name is unique to the attempt that wrote it, and
only files in the manifest, which Spark commits as a whole, are read. So lost
or repeated tasks leave nothing that counts.

Each text ends with an end token; a null text counts as empty. Rows with equal
ids stay apart, in the order of their texts; null ids come first. An empty
table gives an empty manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm.frames import name_of
from spendscope.llm.textscan import row_ranges, rows_of, texts_of
from spendscope.llm.units import ByteUnits, encoder
from spendscope.llm.wavelet import WaveletMatrix
from spendscope.sources.shipping import ship_package

END_TOKEN = 0
FILE_TOKENS = 1 << 24
MANIFEST = "name string, shard int, part int, documents long, tokens long"
#: Tasks that read files at once, at most; with more files, a task reads several.
READERS = 20_000
_ROWS, _BYTES = 5000, 16 << 20
_TEXT_BYTES = 4 << 20


def _section(ids: list[pa.Array], lengths: list[np.ndarray]) -> bytes:
    """Ids and token counts of a file's documents, as an Arrow stream."""
    table = pa.table({"id": pa.chunked_array(ids, pa.int64()), "tokens": np.concatenate(lengths)}).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def write_files(
    docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", file_tokens: int = FILE_TOKENS
) -> DataFrame:
    """Encode all texts into files under ``folder`` (a new one) and return the manifest."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, "rb") as file:
        sent = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        units, shard, attempt = encoder(sent.value, ByteUnits), TaskContext.get().partitionId(), uuid.uuid4().hex
        ids, tokens, lengths, done = [], [], [], []

        def close() -> None:
            name = f"tokens-{shard:06d}-{len(done):04d}-{attempt}.wm"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(WaveletMatrix.of(np.concatenate(tokens)).to_bytes(_section(ids, lengths)))
            done.append((name, shard, len(done), sum(map(len, lengths)), sum(map(len, tokens))))
            for kept in (ids, tokens, lengths):
                kept.clear()

        for batch in batches:
            texts = texts_of(batch.column(1))
            for low, high in row_ranges(texts, min(_TEXT_BYTES, file_tokens)):
                found, n = units.encode(rows_of(texts, low, high))
                tokens.append(np.insert(found, np.cumsum(n), END_TOKEN))
                ids.append(batch.column(0).slice(low, high - low))
                lengths.append(n + 1)
                if sum(map(len, tokens)) >= file_tokens:
                    store.create_dir(root)
                    close()
        if tokens:
            store.create_dir(root)
            close()
        columns = list(zip(*done)) or [()] * 5
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["name", "shard", "part", "documents", "tokens"])

    keyed = docs.select(F.col(name_of(id_col)).cast("long").alias("id"), F.col(name_of(text_col)).alias("text"))
    sorted_docs = keyed.repartitionByRange("id").sortWithinPartitions("id", "text")
    sorted_docs.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's name and the number of tokens in all files before it, spread over many tasks."""
    ship_package(spark)
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each writing task is left for the running total over all of them.
    shards = files.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("within", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    placed = placed.join(shards.select("shard", F.coalesce(before, F.lit(0)).alias("before")), "shard")
    return placed.select("name", (F.col("before") + F.col("within")).alias("start")).repartition(max(1, min(files.count(), READERS)))


def _open(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[WaveletMatrix, pa.Table, int]]:
    store, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            with store.open_input_stream(f"{root}/{row['name']}", compression=None) as file:
                matrix, section = WaveletMatrix.from_bytes(file.read())
            yield matrix, pa.ipc.open_stream(section).read_all(), row["start"]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document: ``id``, ``start`` (tokens of all documents before it) and ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix, documents, start in _open(folder, batches):
            tokens, ends = matrix.ids(), np.cumsum(np.asarray(documents["tokens"]))
            ids, low = documents["id"].combine_chunks(), 0
            while low < len(ends):
                first = int(ends[low - 1]) if low else 0
                high = min(low + _ROWS, max(low + 1, int(np.searchsorted(ends, first + _BYTES // 4, "right"))))
                bounds = np.append(first, ends[low:high])
                cuts = pa.py_buffer(((bounds - first) * 4).astype(np.int32))
                part = pa.Array.from_buffers(pa.binary(), high - low, [None, cuts, pa.py_buffer(tokens[first : bounds[-1]])])
                yield pa.RecordBatch.from_arrays([ids[low:high], pa.array(start + bounds[:-1]), part], names=["id", "start", "ids"])
                low = high

    return _files(spark, folder).mapInArrow(read, "id long, start long, ids binary")


def count_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """How often each of a few tokens occurs in the corpus, by ranks in the bit planes: ``token`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix, _, _ in _open(folder, batches):
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([matrix.count(t) for t in tokens], pa.int64())], names=["token", "n"])

    return _files(spark, folder).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def find_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """Every occurrence of a few tokens: ``token``, the document's ``id`` and the ``place`` within the document, from 0."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix, documents, _ in _open(folder, batches):
            ends, ids = np.cumsum(np.asarray(documents["tokens"])), documents["id"].combine_chunks()
            for token in tokens:
                found = matrix.find(token)
                for low in range(0, len(found), 1 << 20):
                    at = found[low : low + (1 << 20)]
                    row = np.searchsorted(ends, at, "right")
                    place = at - np.append(0, ends)[row]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), token)), ids.take(pa.array(row)), pa.array(place)], names=["token", "id", "place"])

    return _files(spark, folder).mapInArrow(find, "token long, id long, place long")
