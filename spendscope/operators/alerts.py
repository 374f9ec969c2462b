"""Alerts: candidates, cooldown, messages, routing, digest and summaries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.operators.cooldown_pieces import blocked_cooldown
from spendscope.sources.shipping import ship_package
from spendscope.functions.columns import (
    EPS,
    SEVERITY_ORDER,
    money_with_commas,
    plain_whole,
    round_half_up,
    severity_rank,
    signed_whole,
    whole_with_commas,
)

ALERT_TIERS = ["low", "medium", "high", "critical"]
COOLDOWN_KEY = ["account_id", "provider", "severity"]
DEFAULT_COOLDOWN_HOURS = 4.0
# Above this many alerts in one key, the cooldown walk is split into pieces.
BUSY_KEY_ROWS = 1_000_000

# Marks that open an alert message, by severity.
SEVERITY_MARKS = {"critical": "🚨", "high": "⚠️", "medium": "⚡", "low": "ℹ️"}


def micros_since_epoch(ts: str | Column) -> Column:
    """Wall-clock microseconds of a timestamp_ntz, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def alert_candidates(predictions: DataFrame, min_severity: str | None = None) -> DataFrame:
    """Flagged predictions that become alerts.

    With no ``min_severity`` only the four alert tiers, written exactly, pass.
    With one, severities (as written; other words, case or NULL rank as none)
    at or above it pass.
    """
    flagged = predictions.where(F.col("ensemble_prediction") == 1)
    if min_severity is None:
        flagged = flagged.where(F.col("alert_severity").isin(ALERT_TIERS))
    else:
        flagged = flagged.where(severity_rank("alert_severity") >= SEVERITY_ORDER.index(min_severity))
    return flagged.withColumnRenamed("alert_severity", "severity")


def alert_fields(cands: DataFrame) -> DataFrame:
    """Id, forecast deviation and rounded money and score columns of each alert.

    A missing forecast stands in as 0.6 of the actual cost.
    """
    forecast = F.coalesce(F.col("arima_forecast"), 0.6 * F.col("total_cost"))
    pct = 100 * (F.col("total_cost") - forecast) / (forecast + EPS)
    return cands.withColumns(
        {
            "id": F.concat_ws(
                "_", F.col("account_id").cast("string"), "provider", F.date_format("date", "yyyy-MM-dd"), "severity"
            ),
            "timestamp": F.col("emitted_at"),
            "pct_above_forecast": round_half_up(pct, 1),
            "forecast_cost": round_half_up(forecast, 2),
            "actual_cost": round_half_up("total_cost", 2),
            "ensemble_score": round_half_up("ensemble_score", 4),
        }
    )


_COOLDOWN_OUT = T.StructType([T.StructField("prediction_id", T.LongType()), T.StructField("suppressed", T.BooleanType())])


def _cooldown_walk(cooldown_us: int, keys: Sequence[str]):
    """Walk a partition's rows, sorted by key, run and time, across its Arrow batches."""

    def walk(batches):
        current, last = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            group = list(zip(*[pdf[k].to_numpy() for k in [*keys, "_run"]]))
            times = pdf["_t"].to_numpy(dtype=np.int64)
            suppressed = np.zeros(len(times), dtype=bool)
            for i, t in enumerate(times):
                if group[i] != current:
                    current, last = group[i], None
                if last is not None and t - last < cooldown_us:
                    suppressed[i] = True
                else:
                    last = t
            yield pd.DataFrame({"prediction_id": pdf["prediction_id"].to_numpy(), "suppressed": suppressed})

    return walk


def cooldown(
    alerts: DataFrame,
    keys: Sequence[str] = COOLDOWN_KEY,
    hours: float = DEFAULT_COOLDOWN_HOURS,
    ts: str = "emitted_at",
    busy_key_rows: int = BUSY_KEY_ROWS,
    pieces: int | None = None,
) -> DataFrame:
    """Mark alerts suppressed within ``hours`` of the last unsuppressed alert of their key.

    Order is event time, then prediction_id. The decision is sequential
    (a suppressed alert never restarts the clock), but a gap of at least the
    cooldown between consecutive alerts of a key always fires, so each key is
    first cut at such gaps into independent runs. Runs are hash-partitioned
    (a busy key's runs spread over tasks), sorted within each partition, and
    walked as a stream of Arrow batches, so memory stays at one batch however
    long a run is. When some key holds more than ``busy_key_rows`` alerts,
    every key is instead split into time-ordered pieces that are summarised,
    stitched and labelled separately (``cooldown_pieces``), so no task walks
    a whole busy key.
    """
    ship_package(alerts.sparkSession)
    keys = list(keys)
    cooldown_us = int(round(hours * 3600 * 1_000_000))
    t = alerts.select(*keys, "prediction_id", micros_since_epoch(ts).alias("_t"))
    busiest = t.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if busiest > busy_key_rows:
        flags = blocked_cooldown(t, keys, cooldown_us, pieces)
        return alerts.join(flags, "prediction_id", "left")
    w = Window.partitionBy(*keys).orderBy("_t", "prediction_id")
    gap = F.col("_t") - F.lag("_t").over(w)
    t = t.withColumn("_new", F.when(gap.isNull() | (gap >= cooldown_us), 1).otherwise(0))
    t = t.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ordered = t.repartition(*keys, "_run").sortWithinPartitions(*keys, "_run", "_t", "prediction_id")
    flags = ordered.select(*keys, "_run", "_t", "prediction_id").mapInPandas(
        _cooldown_walk(cooldown_us, keys), _COOLDOWN_OUT
    )
    return alerts.join(flags, "prediction_id", "left")


def alert_run(predictions: DataFrame, hours: float = DEFAULT_COOLDOWN_HOURS) -> DataFrame:
    """Flagged predictions of the four alert tiers as alerts, with per-key cooldown."""
    alerts = alert_fields(alert_candidates(predictions))
    return cooldown(alerts, hours=hours).select(
        "prediction_id",
        "id",
        "timestamp",
        "account_id",
        "provider",
        "date",
        "severity",
        "ensemble_score",
        "actual_cost",
        "forecast_cost",
        "pct_above_forecast",
        "suppressed",
    )


def _driver_line(d) -> Column:
    return F.concat(
        F.lit("  • "),
        d["service"],
        F.lit(" ("),
        d["region"],
        F.lit("): $"),
        whole_with_commas(d["actual_cost"]),
        F.lit(" vs $"),
        whole_with_commas(d["baseline_cost"]),
        F.lit(" baseline ("),
        signed_whole(d["pct_above_baseline"]),
        F.lit("%, "),
        plain_whole(d["share_of_excess_pct"]),
        F.lit("% of excess)"),
    )


def severity_mark(sev: Column) -> Column:
    expr = F.lit("ℹ️")
    for name, mark in SEVERITY_MARKS.items():
        expr = F.when(sev == F.lit(name), F.lit(mark)).otherwise(expr)
    return expr


def alert_message(alerts: DataFrame, root_causes: str | None = "root_causes") -> Column:
    """The human-readable message of an alert, with a line per root cause if present."""
    sev = F.col("severity")
    head = F.concat_ws(
        "\n",
        F.concat(severity_mark(sev), F.lit(" ["), F.upper(sev), F.lit("] Cloud cost anomaly detected")),
        F.concat(
            F.lit("Provider: "),
            F.col("provider"),
            F.lit(" | Account: "),
            F.col("account_id").cast("string"),
            F.lit(" | Date: "),
            F.date_format("date", "yyyy-MM-dd"),
        ),
        F.concat(
            F.lit("Actual: $"),
            money_with_commas("actual_cost"),
            F.lit(" | Forecast: $"),
            money_with_commas("forecast_cost"),
        ),
        F.concat(
            F.lit("Deviation: "),
            F.format_string("%+.1f", round_half_up("pct_above_forecast", 1)),
            F.lit("% vs expected"),
        ),
    )
    if root_causes is None:
        return head
    rc = F.col(root_causes)
    lines = F.array_join(F.transform(rc, _driver_line), "\n")
    return F.when(
        F.size(rc) > 0, F.concat(head, F.lit("\nTop drivers:\n"), lines)
    ).otherwise(head)


def route_alerts(alerts: DataFrame, policies: DataFrame, policy: str = "default") -> DataFrame:
    """One outbox row per active alert and enabled channel whose minimum severity it meets.

    Each channel is expanded to the (at most five) severity ranks it accepts,
    so routing is an equi-join on rank, whose strategy is left to adaptive
    execution.
    """
    channels = (
        policies.where((F.col("policy") == policy) & F.col("enabled"))
        .select("channel", severity_rank("min_severity").alias("_min_rank"))
        .dropDuplicates(["channel"])
        .select("channel", F.explode(F.sequence("_min_rank", F.lit(len(SEVERITY_ORDER) - 1))).alias("_rank"))
    )
    active = alerts.where(~F.col("suppressed")).withColumn("_rank", severity_rank("severity"))
    return active.join(channels, "_rank", "inner").select(
        "prediction_id", "id", "channel", "severity", "account_id", "provider", "date"
    )


def alert_digest(alerts: DataFrame) -> DataFrame:
    """One digest of the active high and critical alerts, or no row when there are none."""
    urgent = alerts.where(~F.col("suppressed") & F.col("severity").isin("high", "critical"))
    urgent = urgent.withColumn("_message", alert_message(urgent, root_causes=None))
    agg = urgent.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.sort_array(F.collect_set("id")).alias("ids"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("id", "_message"))), lambda s: s["_message"]), "\n\n"
        ).alias("body"),
    )
    return agg.where(F.col("alerts") > 0).select(
        "alerts",
        F.concat(F.lit("🚨 Cloud Cost Alert — "), F.col("alerts").cast("string"), F.lit(" anomalies detected")).alias(
            "subject"
        ),
        "ids",
        "body",
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """One row: totals, counts by severity and provider, deviation and score statistics.

    One grouping-sets aggregate produces the overall, per-severity and
    per-provider counts in a single pass; a final global aggregate folds them
    into one row (one row of zeros and empty maps when there are no alerts).
    """
    parts = (
        alerts.withColumn("_sup", F.col("suppressed").cast("int"))
        .groupingSets([[], ["severity"], ["provider"]], "severity", "provider")
        .agg(
            F.grouping_id().alias("_g"),
            F.count(F.lit(1)).alias("n"),
            F.sum("_sup").alias("sup"),
            F.sum("pct_above_forecast").alias("pct_sum"),
            F.count("pct_above_forecast").alias("pct_n"),
            F.max("pct_above_forecast").alias("pct_max"),
            F.sum("ensemble_score").alias("score_sum"),
            F.count("ensemble_score").alias("score_n"),
        )
    )
    overall = F.col("_g") == 3
    by_sev = F.col("_g") == 1
    by_prov = F.col("_g") == 2
    folded = parts.agg(
        F.coalesce(F.max(F.when(overall, F.col("n"))), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.max(F.when(overall, F.col("sup"))), F.lit(0)).cast("bigint").alias("suppressed"),
        F.map_from_entries(F.sort_array(F.collect_list(F.when(by_sev, F.struct("severity", "n"))))).alias("by_severity"),
        F.map_from_entries(F.sort_array(F.collect_list(F.when(by_prov, F.struct("provider", "n"))))).alias("by_provider"),
        F.max(F.when(overall, F.col("pct_sum") / F.col("pct_n"))).alias("_mean_pct"),
        F.max(F.when(overall, F.col("pct_max"))).alias("_max_pct"),
        F.max(F.when(overall, F.col("score_sum") / F.col("score_n"))).alias("_mean_score"),
    )
    return folded.select(
        "total",
        "suppressed",
        (F.col("total") - F.col("suppressed")).alias("active"),
        F.col("by_severity").cast("map<string,bigint>").alias("by_severity"),
        F.col("by_provider").cast("map<string,bigint>").alias("by_provider"),
        round_half_up("_mean_pct", 1).alias("mean_pct_above"),
        round_half_up("_max_pct", 1).alias("max_pct_above"),
        round_half_up("_mean_score", 4).alias("mean_score"),
    )


def severity_share(alerts: DataFrame) -> DataFrame:
    """Alerts per severity with whole-number percentages, most severe first."""
    counts = alerts.groupBy("severity").agg(F.count(F.lit(1)).alias("alerts"))
    total = F.sum("alerts").over(Window.partitionBy())
    rank = (F.lit(len(SEVERITY_ORDER)) - severity_rank("severity")).cast("int")
    return counts.select(
        "severity",
        "alerts",
        round_half_up(100 * F.col("alerts") / total, 0).cast("int").alias("pct"),
        rank.alias("rank"),
    ).orderBy("rank")


def _optional_filters(df: DataFrame, provider: str | None, severity: str | None, severity_col: str) -> DataFrame:
    if provider is not None:
        df = df.where(F.lower("provider") == F.lit(provider.lower()))
    if severity is not None:
        df = df.where(F.lower(severity_col) == F.lit(severity.lower()))
    return df


def top_alerts(alerts: DataFrame, provider: str | None = None, severity: str | None = None, limit: int = 20) -> DataFrame:
    """The highest-scoring alerts, suppressed ones included."""
    rows = _optional_filters(alerts, provider, severity, "severity")
    return rows.orderBy(F.col("ensemble_score").desc(), "date", "account_id", "prediction_id").limit(limit).select(
        "prediction_id",
        "id",
        "date",
        "account_id",
        "provider",
        "severity",
        "ensemble_score",
        "actual_cost",
        "forecast_cost",
        "pct_above_forecast",
        "suppressed",
    )


def top_anomalies(
    predictions: DataFrame,
    provider: str | None = None,
    severity: str | None = None,
    start_date=None,
    end_date=None,
    limit: int = 50,
) -> DataFrame:
    """The highest-scoring flagged predictions with optional filters."""
    rows = _optional_filters(predictions.where(F.col("ensemble_prediction") == 1), provider, severity, "alert_severity")
    if start_date is not None:
        rows = rows.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        rows = rows.where(F.col("date") <= F.lit(end_date).cast("date"))
    return rows.orderBy(F.col("ensemble_score").desc(), "date", "account_id", "prediction_id").limit(limit).select(
        "prediction_id",
        "date",
        "account_id",
        "provider",
        "total_cost",
        "ensemble_score",
        F.coalesce("alert_severity", F.lit("none")).alias("alert_severity"),
        F.coalesce("arima_forecast", F.lit(0.0)).alias("arima_forecast"),
    )
