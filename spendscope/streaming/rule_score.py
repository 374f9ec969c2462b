"""Score spend readings as they arrive with the model-free rule.

A reading is scored once, however late it arrives and however often it is
sent. A re-sent reading repeats the whole row, arrival time included, so each
micro-batch is held only against stored readings of its own arrival dates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.operators import scoring
from spendscope.sources import storage

OUTPUT_COLUMNS = [
    "reading_id",
    "account_id",
    "provider",
    "reading_date",
    "if_score",
    "upper_bound",
    "arima_score",
    "ensemble_score",
    "pct_above_mean",
    "is_anomaly",
    "severity",
]


def _stored(spark: SparkSession, store_dir: str) -> list[dict]:
    return [c for c in storage.read_commits(spark, store_dir) if c["kind"] == "batch"]


def merge_batch(batch: DataFrame, batch_id: int, store_dir: str, query_tag: str = "") -> None:
    """Score the readings of a micro-batch that are not stored yet. A batch replayed after a failure is skipped or redone whole."""
    spark, key = batch.sparkSession, f"{query_tag}:{batch_id}"
    commits = _stored(spark, store_dir)
    if any(c["high"] == key for c in commits):
        return
    readings = batch.dropDuplicates(["reading_id"]).withColumn("arrival_date", F.to_date("arrival_ts"))
    scored = scoring.rule_score(readings).select(*OUTPUT_COLUMNS, "arrival_date")
    if commits:
        dates = [r[0] for r in batch.select(F.to_date("arrival_ts")).distinct().collect()]
        earlier = spark.read.schema(scored.schema).parquet(*[c["path"] for c in commits]).where(F.col("arrival_date").isin(dates))
        scored = scored.join(earlier.select("reading_id"), "reading_id", "left_anti")
    folder = storage.new_folder(store_dir, f"batch-{batch_id:08d}")
    # In this order, later batches skip the parts of files with other arrival dates.
    scored.sortWithinPartitions("arrival_date").write.parquet(folder)
    storage.commit(spark, store_dir, folder, "batch", high=key)


def scored_readings(spark: SparkSession, store_dir: str) -> DataFrame:
    """All readings scored so far; fails when no batch has been stored."""
    return spark.read.parquet(*[c["path"] for c in _stored(spark, store_dir)]).select(*OUTPUT_COLUMNS)


def start(readings: DataFrame, store_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the scores of arriving readings to the store, each reading once, also after a restart."""
    tag = hashlib.sha1(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]
    writer = readings.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, store_dir, tag)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
