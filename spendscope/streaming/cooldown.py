"""Suppress repeat alerts per key within a cooldown, on predictions arriving as a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spendscope.operators.alerts import ALERT_TIERS, DEFAULT_COOLDOWN_HOURS, micros_since_epoch
from spendscope.sources.shipping import ship_package

KEY = ["account_id", "provider", "severity"]

OUTPUT = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("emitted_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]
)
STATE = T.StructType([T.StructField("last_fired_us", T.LongType())])


def _walker(cooldown_us: int):
    def walk(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["_arrival_us", "_t", "prediction_id"], kind="mergesort")
        last = state.get[0] if state.exists else None
        status = []
        for t in pdf["_t"].to_numpy():
            t = int(t)
            if last is not None and t < last:
                status.append("late")
            elif last is not None and t - last < cooldown_us:
                status.append("suppressed")
            else:
                status.append("fired")
                last = t
        if last is not None:
            state.update((last,))
        out = pdf[["prediction_id", "account_id", "provider", "severity", "emitted_at"]].copy()
        out["status"] = status
        yield out

    return walk


def cooldown_statuses(predictions: DataFrame, hours: float = DEFAULT_COOLDOWN_HOURS) -> DataFrame:
    """Status of each alert candidate (fired, suppressed or late) in arrival order.

    Each key keeps only the event time of its last fired alert as state. A
    candidate older than that time is late and changes nothing; otherwise it
    is suppressed within the cooldown, else fired.
    """
    ship_package(predictions.sparkSession)
    cooldown_us = int(round(hours * 3600 * 1_000_000))
    cands = predictions.where(
        (F.col("ensemble_prediction") == 1) & F.col("alert_severity").isin(ALERT_TIERS)
    ).select(
        "prediction_id",
        "account_id",
        "provider",
        F.col("alert_severity").alias("severity"),
        "emitted_at",
        micros_since_epoch("emitted_at").alias("_t"),
        micros_since_epoch("arrival_ts").alias("_arrival_us"),
    )
    return cands.groupBy(*KEY).applyInPandasWithState(
        _walker(cooldown_us), OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout
    )


def start(predictions: DataFrame, sink_dir: str, checkpoint_dir: str, hours: float = DEFAULT_COOLDOWN_HOURS) -> StreamingQuery:
    """Append candidate statuses to a Parquet table, keeping per-key state in the checkpoint."""
    return (
        cooldown_statuses(predictions, hours)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
