"""Append-only tables with a commit log, written only through Spark's writers.

Each batch of rows goes to a folder of its own with a unique name, and only
becomes part of the table once a row naming it is appended to the table's
``_commits`` log. A job that stops between the two steps leaves a folder that
no reader sees, and its rerun writes a fresh folder; nothing is ever deleted
or overwritten, so any reader always sees a whole, committed set of batches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("committed_at", T.DoubleType()),
    ]
)


def read_commits(spark: SparkSession, table_dir: str) -> list[dict]:
    """Committed batches of a table, oldest first (a small log, one row per batch)."""
    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir}/_commits").collect()
    except Exception as exc:  # the log does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted((r.asDict() for r in rows), key=lambda r: r["seq"])


def _commit(spark: SparkSession, table_dir: str, entry: dict) -> None:
    spark.createDataFrame([entry], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
        f"{table_dir}/_commits"
    )


def new_folder(table_dir: str, tag: str) -> str:
    """A fresh, never reused folder name for an uncommitted batch."""
    return f"{table_dir}/data/{tag}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, table_dir: str, path: str, kind: str, low: str | None = None, high: str | None = None) -> None:
    """Make a written folder part of the table by appending its commit record."""
    seq = len(read_commits(spark, table_dir))
    _commit(spark, table_dir, {"seq": seq, "path": path, "kind": kind, "low": low, "high": high, "committed_at": time.time()})


def append_batch(
    df: DataFrame,
    table_dir: str,
    kind: str = "append",
    low: str | None = None,
    high: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new batch folder, then commit it. Returns the folder."""
    spark = df.sparkSession
    seq = len(read_commits(spark, table_dir))
    path = f"{table_dir}/data/b{seq:06d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _commit(
        spark,
        table_dir,
        {"seq": seq, "path": path, "kind": kind, "low": low, "high": high, "committed_at": time.time()},
    )
    return path


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Union of all committed append batches, or None when nothing is committed."""
    commits = read_commits(spark, table_dir)
    paths = [c["path"] for c in commits if c["kind"] == "append"]
    if not paths:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Replace the table's current contents by committing a new snapshot folder."""
    return append_batch(df, table_dir, kind="snapshot", partition_by=partition_by)


def snapshots(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders of all versions of a table, oldest first; older ones stay readable."""
    return [c["path"] for c in read_commits(spark, table_dir) if c["kind"] == "snapshot"]


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    found = snapshots(spark, table_dir)
    return found[-1] if found else None


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def high_watermark(spark: SparkSession, table_dir: str) -> str | None:
    highs = [c["high"] for c in read_commits(spark, table_dir) if c["high"] is not None]
    return max(highs) if highs else None
