"""Write web pages as WARC archives, the same files on every run, and read them back.

Records are sorted by id into shards whose limits follow from exact byte
counts, not from a sample, so each run cuts them alike. A shard's records are
written one after the other; a new file begins when the compressed size is
reached. Each task writes under a temporary name of its own; a file gets its
final name only once a manifest of finished tasks is stored, and readers only
open files of the manifest. So repeated or lost tasks leave nothing that is
read.

Equal payloads of at least ``REVISIT_BYTES`` are stored once, at their
smallest id; the other records refer to it. Null ids sort last, a null payload
is empty, and a null address is left out.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.frames import name_of
from spendscope.sources.shipping import ship_package

REVISIT_BYTES = 100
#: A shard is one task's work: this part of all payload within these sizes. The largest fill several files.
SHARDS = 2000
LEAST_SHARD_BYTES, MOST_SHARD_BYTES = 16 << 20, 4 << 30
FILE_BYTES = 256 << 20
#: Tasks that read archives at most; each then takes several files.
MOST_READERS = 10_000
BINS = 4096
LAST_ID = (1 << 63) - 1
DATE = "2000-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
FILES = "staged string, name string, records long, bytes long"
RECORDS = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _urn(record: int) -> str:
    return f"<urn:record:{'' if record == LAST_ID else record}>"


def _id(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:record:").removesuffix(">")
    return int(digits) if digits else None


def record_bytes(record: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str = DATE) -> bytes:
    """One WARC record as a gzip member; ``first`` is the id of the record that holds the payload, if another does."""
    block = HTTP + (payload if first is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(record)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}"] if url is not None else []),
        *([] if first is None else [f"WARC-Refers-To: {_urn(first)}", f"WARC-Profile: {SAME_PAYLOAD}"]),
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        f"Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _shards(keyed: DataFrame, shard_bytes: int | None) -> DataFrame:
    """Add ``shard``: ranges of ids with about ``shard_bytes`` of payload; a crowded range is split by digest."""
    real = F.when(F.col("id") != LAST_ID, F.col("id"))
    low, high = keyed.agg(F.min(real), F.max(real)).first()
    low, high = low or 0, high or 0
    width = (high - low) // (BINS - 1) + 1
    place = F.when(F.col("id") == LAST_ID, BINS - 1).otherwise(F.floor((F.col("id") - low) / width)).cast("int")
    sizes = np.zeros(BINS, np.int64)
    for row in keyed.groupBy(place.alias("bin")).agg(F.sum(F.length("payload") + 500).alias("n")).collect():
        sizes[row.bin] = row.n
    shard_bytes = shard_bytes or int(np.clip(sizes.sum() // SHARDS, LEAST_SHARD_BYTES, MOST_SHARD_BYTES))
    parts = np.maximum(1, -(-sizes // shard_bytes))
    first, shard, filled = [], 0, 0
    for size, split in zip(sizes, parts):
        if filled and filled + size > shard_bytes:
            shard, filled = shard + 1, 0
        first.append(shard)
        filled += size
        if split > 1:
            shard, filled = shard + int(split), 0
    lookup = [F.lit(",".join(map(str, x))) for x in (first, parts.tolist())]
    start, split = (F.split(x, ",") for x in lookup)
    return keyed.withColumn(
        "shard", F.get(start, place).cast("long") + F.pmod(F.xxhash64("digest"), F.get(split, place).cast("long"))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    shard_bytes: int | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write all rows to archives under ``folder`` (a new one) and return the manifest: name, records and bytes of each file."""
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col(name_of(payload_col)), F.lit("")).cast("binary")
    keyed = pages.select(
        F.coalesce(F.col(name_of(id_col)).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.col(name_of(url_col)).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    sharded = _shards(keyed, shard_bytes)
    # Copies travel as small rows that sort just before their record, so payloads are shuffled only once.
    large = sharded.where(F.length("payload") >= REVISIT_BYTES).select("id", "digest", "shard")
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = large.join(first.drop("last"), "digest").where("id > first").distinct()
    rows = copies.select("shard", "id", "digest", "first", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
    ordered = (
        rows.unionByName(sharded.withColumn("first", F.lit(None).cast("long")))
        .repartitionByRange("shard")
        .sortWithinPartitions("shard", "id", "digest", F.col("payload").isNotNull(), "url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/staged")
        attempt, done, out, shard, seen, copy = uuid.uuid4().hex, [], None, None, None, (None, None)

        def close() -> None:
            if out is not None:
                done[-1]["bytes"] = out.tell()
                out.close()

        for batch in batches:
            for row in (r for low in range(0, batch.num_rows, 200) for r in batch.slice(low, 200).to_pylist()):
                key = (row["id"], row["digest"])
                if row["payload"] is None:
                    copy = (key, row["first"])
                    continue
                if out is None or row["shard"] != shard or out.tell() >= file_bytes:
                    close()
                    part = part + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    name = f"pages-{shard:08d}-{part:04d}.warc.gz"
                    done.append({"staged": f"staged/{name}.{attempt}", "name": name, "records": 0})
                    out = store.open_output_stream(f"{root}/{done[-1]['staged']}", compression=None)
                # A repeated row with the same id and payload refers to the first of them.
                known = copy[1] if copy[0] == key else row["id"] if seen == key and len(row["payload"]) >= REVISIT_BYTES else None
                out.write(record_bytes(row["id"], row["url"], row["payload"], row["digest"], known))
                done[-1]["records"] += 1
                seen = key
        close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([("staged", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    ordered.select("shard", "id", "digest", "first", "url", "payload").mapInArrow(write, FILES).write.parquet(f"{folder}/finished")

    def name_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                staged = f"{root}/{row['staged']}"
                if store.get_file_info(staged).type != fs.FileType.NotFound:  # else an earlier attempt has named it
                    store.move(staged, f"{root}/{row['name']}")
            yield batch

    finished = spark.read.schema(FILES).parquet(f"{folder}/finished")
    finished.mapInArrow(name_files, FILES).drop("staged").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        stream.read(4)
        yield head, block


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the manifest's files. Digests and sizes are those of the full payload; bytes that
    don't match their digest raise an error. A revisit's ``payload`` is null."""
    ship_package(spark)
    schema = RECORDS + (", payload binary" if with_payload else "")
    files = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (x for batch in batches for x in batch.column(0).to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for head, block in _records(stream):
                    digest, payload = head["WARC-Payload-Digest"].removeprefix("sha256:"), block[len(HTTP) :]
                    whole = head["WARC-Type"] == "response"
                    if whole and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: {head['WARC-Record-ID']} does not match its digest")
                    row = [_id(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], _id(head.get("WARC-Refers-To")), int(head["Payload-Length"]), digest]
                    rows.append(row + [payload if whole else None] * with_payload)
                    size += len(payload)
                    if len(rows) >= 5000 or size > 16 << 20:
                        yield _batch(rows, with_payload)
                        rows, size = [], 0
            yield _batch(rows, with_payload)

    # With a number of partitions, Spark doesn't merge these few small rows into one task.
    return files.select("name").repartition(min(max(files.count(), 1), MOST_READERS)).mapInArrow(read, schema)


def _batch(rows: list[list], with_payload: bool) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), *[pa.binary()] * with_payload]
    names = ["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", *["payload"] * with_payload]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)
