"""Time-based splits of the billing days and the history check.

Splits work on the distinct dates only, a set bounded by the calendar span of
the data (at most a few thousand rows), never on the billing rows themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_HISTORY_DAYS = 60


class InsufficientHistory(ValueError):
    """Raised when the input holds too few distinct billing days for detection."""


def _numbered_dates(days: DataFrame) -> DataFrame:
    dates = days.select("date").where(F.col("date").isNotNull()).distinct()
    w = Window.orderBy("date")
    return dates.withColumns({"_k": F.row_number().over(w) - 1, "_n": F.count(F.lit(1)).over(Window.partitionBy())})


def temporal_split(days: DataFrame, train_cut: float = 0.70, val_cut: float = 0.85) -> DataFrame:
    """Label each distinct date ``train``, ``val`` or ``test`` by its position.

    With n dates numbered from 0, ``i = floor(n * train_cut)`` and
    ``j = floor(n * val_cut)`` in double precision; dates up to i are train,
    up to j validation, the rest test (a cut date belongs to the earlier part).
    """
    numbered = _numbered_dates(days)
    i = F.floor(F.col("_n").cast("double") * F.lit(float(train_cut)))
    j = F.floor(F.col("_n").cast("double") * F.lit(float(val_cut)))
    split = F.when(F.col("_k") <= i, "train").when(F.col("_k") <= j, "val").otherwise("test")
    return numbered.select("date", split.alias("split"))


def detection_window(n: int) -> int:
    """Length of the recent detection window for n distinct dates."""
    return min(45, max(14, math.floor(n / 4)))


def count_dates(days: DataFrame) -> int:
    return days.select("date").where(F.col("date").isNotNull()).distinct().count()


def require_history(days: DataFrame, minimum: int = MIN_HISTORY_DAYS) -> int:
    """Fail when all series together have fewer than ``minimum`` distinct dates."""
    n = count_dates(days)
    if n < minimum:
        raise InsufficientHistory(
            f"detection needs at least {minimum} distinct billing days; the input has {n}"
        )
    return n


def recent_window_split(days: DataFrame) -> DataFrame:
    """Label the last ``min(45, max(14, floor(n/4)))`` dates ``detect``, the rest ``train``."""
    n = require_history(days)
    w = detection_window(n)
    numbered = _numbered_dates(days)
    split = F.when(F.col("_k") >= F.col("_n") - F.lit(w), "detect").otherwise("train")
    return numbered.select("date", split.alias("split"))


def history_check(days: DataFrame, keys=("account_id", "provider")) -> DataFrame:
    """Per series: first and last date, distinct days, and whether it has 60 of them."""
    require_history(days)
    per_day = days.select(*keys, "date").distinct()
    return per_day.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
    ).withColumn("passes", F.col("days") >= MIN_HISTORY_DAYS)
