"""Score account-days against one-step forecasts as their line items arrive, and correct them when lines come late.

Every micro-batch is merged by ``foreachBatch``. Its lines are stored by usage
month, so the service-days of the days it touches are computed anew from the
latest version of each line, and no other month is read. Where that changes an
account's daily total, the account is forecast again from that day on: the
state after every scored day is kept beside its forecast, so a late line costs
no more than the days after it. Models are loaded, never fitted.

Lines, service-days and forecasts of a batch lie in partitions of its own, which
a single commit record makes visible. A batch that is replayed after a failure finds its
record and is skipped, or is redone as a whole. A line keeps its account,
service and usage day when it is restated.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.operators import servicedays, timeseries
from spendscope.sources import storage

SERIES = ["account_id", "provider"]
ACCOUNT_DAY = [*SERIES, "date"]
FILES_PER_MONTH = 4
LINE_COLUMNS = ["line_id", "ingested_at", *SERIES, "service", "cost"]


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key's latest batch."""
    last = rows.groupBy(*keys).agg(F.max("batch").alias("_last"))
    return rows.join(last, keys).where(F.col("batch") == F.col("_last")).drop("_last", "batch")


def _runs(spark: SparkSession, store_dir: str) -> list[str]:
    return [c["path"] for c in storage.read_commits(spark, store_dir) if c["kind"] == "batch"]


def _stored(spark: SparkSession, store_dir: str, part: str, runs: list[str]) -> DataFrame:
    return spark.read.parquet(f"{store_dir}/{part}").where(F.col("run").isin(runs)).drop("run")


def merge_batch(batch: DataFrame, batch_id: int, models: DataFrame, store_dir: str, query_tag: str = "") -> None:
    """Merge one micro-batch of delivered lines and bring the forecasts up to date."""
    spark = batch.sparkSession
    key, earlier = f"{query_tag}:{batch_id}", _runs(spark, store_dir)
    if batch.isEmpty() or any(c["high"] == key for c in storage.read_commits(spark, store_dir)):
        return
    number, run = len(earlier), f"batch-{batch_id}-{uuid.uuid4().hex}"
    runs = [*earlier, run]

    new = servicedays.with_usage_date(batch).select(*LINE_COLUMNS, "date")
    new = new.withColumn("month", F.date_format("date", "yyyy-MM"))
    new.repartition("month", F.pmod(F.hash("line_id"), F.lit(FILES_PER_MONTH))).write.partitionBy("month").parquet(f"{store_dir}/lines/run={run}")
    # At most one row for each calendar day; the filters leave all other months' folders unread.
    touched = _stored(spark, store_dir, "lines", [run]).select("month", "date").distinct().collect()
    months, dates = ({r[c] for r in touched} for c in ("month", "date"))
    lines = _stored(spark, store_dir, "lines", runs).where(F.col("month").isin(months) & F.col("date").isin(dates))
    current = servicedays.current_lines(lines, [*LINE_COLUMNS[2:], "date"])
    days = current.groupBy(*SERIES, "service", "date").agg(F.sum("cost").cast("decimal(38,10)").alias("cost"))
    days.withColumn("batch", F.lit(number)).write.parquet(f"{store_dir}/days/run={run}")

    clean = servicedays.impute_and_floor_cost(_latest(_stored(spark, store_dir, "days", runs), ["date"]))
    totals = clean.groupBy(*ACCOUNT_DAY).agg(F.sum("cost").alias("total_cost"))
    last_training_day = models.agg(F.max("last_date")).first()[0]
    if last_training_day is not None:
        totals = totals.where(F.col("date") > F.lit(last_training_day))
    scored = _latest(_stored(spark, store_dir, "forecasts", earlier), ACCOUNT_DAY) if earlier else None
    if scored is None:
        out = timeseries.rolling_forecast(totals.withColumn("scored", F.lit(True)), models, with_state=True)
    else:
        before = scored.select(*ACCOUNT_DAY, F.col("total_cost").alias("_before"), F.lit(True).alias("_known"))
        changed = totals.join(before, ACCOUNT_DAY, "left").where(F.col("_known").isNull() | ~F.col("total_cost").eqNullSafe(F.col("_before")))
        since = changed.groupBy(*SERIES).agg(F.min("date").alias("_since"))
        rows = totals.join(since, SERIES).where(F.col("date") >= F.col("_since")).withColumn("scored", F.lit(True))
        kept = scored.join(since, SERIES).where(F.col("date") < F.col("_since"))
        out = timeseries.rolling_forecast(rows, timeseries.resumed(models, kept), with_state=True)
    out.withColumn("batch", F.lit(number)).write.parquet(f"{store_dir}/forecasts/run={run}")
    storage.commit(spark, store_dir, run, "batch", high=key)


def current_forecasts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Spend, forecast, interval, residual flag and score of every account-day so far, one row each."""
    runs = _runs(spark, store_dir)
    if not runs:
        schema = "account_id bigint, provider string, date date, total_cost double, forecast double, lower double, upper double, residual double, arima_prediction int, arima_score double"
        return spark.createDataFrame([], schema)
    return _latest(_stored(spark, store_dir, "forecasts", runs), ACCOUNT_DAY).select(
        *ACCOUNT_DAY,
        "total_cost",
        F.col("arima_forecast").alias("forecast"),
        F.col("arima_lower_ci").alias("lower"),
        F.col("arima_upper_ci").alias("upper"),
        F.col("arima_residual").alias("residual"),
        "arima_prediction",
        "arima_score",
    )


def start(lines: DataFrame, models: DataFrame, store_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Merge every micro-batch of arriving lines, with the stored forecast ``models``."""
    tag = hashlib.sha1(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]
    return (
        lines.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, models, store_dir, tag))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
