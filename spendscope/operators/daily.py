"""Account-day aggregates and their rolling statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import EPS

ACCOUNT = ["account_id", "provider"]
ACCOUNT_DAY = ["account_id", "provider", "date"]


def daily_aggregate_columns() -> list[Column]:
    """Aggregates of one account-day over its clean service-days.

    Service-days are unique per service, so the row count of a day is its
    number of distinct services; counting rows avoids a distinct aggregate.
    """
    return [
        F.sum("cost").alias("total_cost"),
        F.count(F.lit(1)).alias("service_count"),
        F.max("cost").alias("max_service_cost"),
        F.stddev_samp("cost").alias("cost_std"),
        F.bool_or("is_anomaly").alias("has_anomaly"),
        F.count_if(F.col("is_anomaly")).alias("anomaly_count"),
    ]


def daily_aggregates(clean_days: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Roll clean service-days up to one row per account and day."""
    return clean_days.groupBy(*keys, "date").agg(*daily_aggregate_columns())


def rolling_mean_std(value: str, keys: Sequence[str], k: int, include_current: bool = True) -> tuple[Column, Column, Column]:
    """Mean, sample deviation and count of the non-null values in a row frame.

    The frame holds the current row and up to ``k - 1`` earlier rows, or with
    ``include_current=False`` the ``k`` rows before the current one. The
    deviation is 0 for one value and NULL for none.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    w = w.rowsBetween(1 - k, 0) if include_current else w.rowsBetween(-k, -1)
    v = F.col(value)
    n = F.count(v).over(w)
    mean = F.avg(v).over(w)
    std = F.when(n >= 2, F.stddev_samp(v).over(w)).when(n == 1, F.lit(0.0))
    return mean, std, n


def rolling_stats(df: DataFrame, value: str, keys: Sequence[str], windows: Sequence[int] = (7, 14, 30)) -> DataFrame:
    """Add ``rolling_mean_{k}d`` and ``rolling_std_{k}d`` for each row frame size k."""
    cols = {}
    for k in windows:
        mean, std, _ = rolling_mean_std(value, keys, k)
        cols[f"rolling_mean_{k}d"] = mean
        cols[f"rolling_std_{k}d"] = std
    return df.withColumns(cols)


def sigma_bands(daily: DataFrame, keys: Sequence[str] = ACCOUNT) -> DataFrame:
    """Rolling 7/14/30-row statistics of the daily total, two-sigma bands and z-score.

    The z-score frame includes the current row, so |z| stays below 6/sqrt(7).
    """
    out = rolling_stats(daily, "total_cost", keys)
    return out.withColumns(
        {
            "upper_bound_2sigma": F.col("rolling_mean_7d") + 2 * F.col("rolling_std_7d"),
            "lower_bound_2sigma": F.col("rolling_mean_7d") - 2 * F.col("rolling_std_7d"),
            "z_score": (F.col("total_cost") - F.col("rolling_mean_7d")) / (F.col("rolling_std_7d") + EPS),
        }
    )


def densify_daily(daily: DataFrame, keys: Sequence[str] = ACCOUNT, value: str = "total_cost") -> DataFrame:
    """One row per calendar day from each series' first to last date.

    A missing day carries the value of the latest earlier existing day. The
    gap end is projected first, because a window cannot sit inside explode.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    spans = daily.select(
        *keys,
        "date",
        value,
        F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.col("date")).alias("_end"),
    )
    return spans.select(
        *keys,
        F.explode(F.sequence("date", "_end")).alias("_day"),
        "date",
        value,
    ).select(
        *keys,
        F.col("_day").alias("date"),
        F.col(value),
        (F.col("_day") != F.col("date")).alias("filled"),
    )


def spending_slice(daily: DataFrame, provider: str | None = None, start_date=None, end_date=None) -> DataFrame:
    """Daily account spend for an optional provider (any case) and inclusive date range."""
    out = daily
    if provider is not None:
        out = out.where(F.upper("provider") == F.lit(provider.upper()))
    if start_date is not None:
        out = out.where(F.col("date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        out = out.where(F.col("date") <= F.lit(end_date).cast("date"))
    return out.select(*ACCOUNT_DAY, F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"), "has_anomaly")
