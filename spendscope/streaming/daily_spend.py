"""Keep service-day spend totals current from line items arriving as a stream.

Every micro-batch is merged by ``foreachBatch`` into two append-only stores
under one folder: the accepted line versions and the new totals of the
service-days they changed. Both are written before a single commit record
for the batch id, so a replayed batch after a failure is skipped or redone
whole, never half applied. A restated line subtracts its previous version
from its old day and adds the new one, however late it arrives.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.operators.servicedays import current_lines
from spendscope.sources import storage

DAY = ["account_id", "provider", "service", "date"]
LINE_COLUMNS = ["usage_start", "ingested_at", "account_id", "provider", "service", "cost"]


def _committed(spark: SparkSession, store_dir: str) -> list[dict]:
    return [c for c in storage.read_commits(spark, store_dir) if c["kind"] == "batch"]


def merge_batch(batch: DataFrame, batch_id: int, store_dir: str, query_tag: str = "") -> None:
    """Merge one micro-batch of delivered lines into the stores.

    Idempotent per (query, batch id): a batch replayed after a failure finds
    its commit and is skipped.
    """
    spark = batch.sparkSession
    commits = _committed(spark, store_dir)
    batch_key = f"{query_tag}:{batch_id}"
    if any(c["high"] == batch_key for c in commits):
        return
    new = current_lines(batch, LINE_COLUMNS).select(
        "line_id",
        "ingested_at",
        *DAY[:3],
        F.to_date("usage_start").alias("date"),
        F.col("cost").cast("decimal(38,10)").alias("cost"),
        (F.col("cost").isNotNull() & (F.col("cost") >= 0)).alias("billed"),
    )
    line_paths = [f"{c['path']}/lines" for c in commits]
    day_paths = [f"{c['path']}/days" for c in commits]
    if line_paths:
        stored = spark.read.schema(new.schema).parquet(*line_paths).join(new.select("line_id"), "line_id", "left_semi")
        prev = current_lines(stored)
    else:
        prev = spark.createDataFrame([], new.schema)
    p = prev.select(*[F.col(c).alias(f"p_{c}") for c in prev.columns])
    joined = new.join(p, new["line_id"] == p["p_line_id"], "left")
    accepted = joined.where(F.col("p_ingested_at").isNull() | (F.col("ingested_at") > F.col("p_ingested_at"))).persist()
    minus = accepted.where(F.col("p_billed")).select(
        *[F.col(f"p_{c}").alias(c) for c in DAY], (-F.col("p_cost")).alias("d_cost"), F.lit(-1).alias("d_lines")
    )
    plus = accepted.where(F.col("billed")).select(*DAY, F.col("cost").alias("d_cost"), F.lit(1).alias("d_lines"))
    deltas = minus.unionByName(plus).groupBy(*DAY).agg(
        F.sum("d_cost").cast("decimal(38,10)").alias("d_cost"), F.sum("d_lines").alias("d_lines")
    )
    if day_paths:
        before = latest_days(spark.read.parquet(*day_paths).join(deltas.select(*DAY), DAY, "left_semi"))
    else:
        before = None
    merged = deltas if before is None else deltas.join(before.select(*DAY, "cost", "lines"), DAY, "left")
    if before is None:
        merged = merged.withColumns({"cost": F.lit(None).cast("decimal(38,10)"), "lines": F.lit(None).cast("bigint")})
    days = merged.select(
        *DAY,
        # Added at precision 36 so that the sum keeps all ten decimals.
        (F.coalesce(F.col("cost").cast("decimal(36,10)"), F.lit(0).cast("decimal(36,10)")) + F.col("d_cost").cast("decimal(36,10)"))
        .cast("decimal(38,10)")
        .alias("cost"),
        (F.coalesce("lines", F.lit(0)) + F.col("d_lines")).cast("bigint").alias("lines"),
        F.lit(len(storage.read_commits(spark, store_dir))).cast("bigint").alias("seq"),
    )
    folder = storage.new_folder(store_dir, f"batch-{batch_id:08d}")
    accepted.select(*new.columns).write.parquet(f"{folder}/lines")
    days.write.parquet(f"{folder}/days")
    accepted.unpersist()
    storage.commit(spark, store_dir, folder, "batch", high=batch_key)


def latest_days(days: DataFrame) -> DataFrame:
    latest = days.groupBy(*DAY).agg(F.max_by(F.struct("cost", "lines"), "seq").alias("_d"))
    return latest.select(*DAY, "_d.cost", "_d.lines")


def current_daily_spend(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current total and billed line count of every service-day with a billed line."""
    paths = [f"{c['path']}/days" for c in _committed(spark, store_dir)]
    if not paths:
        return spark.createDataFrame([], "account_id bigint, provider string, service string, date date, cost decimal(38,10), lines bigint")
    return latest_days(spark.read.parquet(*paths)).where(F.col("lines") > 0)


def start(lines: DataFrame, store_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Run the merge for every micro-batch of arriving lines.

    Batches are identified by the checkpoint folder and batch id, so several
    queries may feed one store.
    """
    tag = hashlib.sha1(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]
    return (
        lines.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, store_dir, tag))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
