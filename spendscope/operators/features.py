"""Service-day features: calendar parts, rolling, lag and share columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import EPS
from spendscope.operators.daily import rolling_stats

SERIES = ["account_id", "provider", "service"]

# The ten daily detector features, in vector order.
DAILY_FEATURES = [
    "total_cost",
    "cost_std",
    "max_service_cost",
    "rolling_mean_7d",
    "rolling_std_7d",
    "rolling_mean_14d",
    "rolling_std_14d",
    "rolling_mean_30d",
    "rolling_std_30d",
    "z_score",
]

# The eight service-day features of the correlation matrix.
CORRELATION_FEATURES = [
    "cost",
    "deviation_7d",
    "deviation_30d",
    "growth_1d",
    "growth_7d",
    "cost_percentile",
    "rolling_mean_7d",
    "rolling_std_7d",
]

# The fourteen features of a service-day, in vector order.
SERVICE_FEATURES = [
    "cost",
    "deviation_7d",
    "deviation_30d",
    "growth_1d",
    "growth_7d",
    "cost_percentile",
    "service_share",
    "day_of_week",
    "is_weekend",
    "day_of_month",
    "month",
    "rolling_mean_7d",
    "rolling_std_7d",
    "rolling_mean_30d",
]

# Those of them that no later day can change, fit for detection.
PAST_SERVICE_FEATURES = [name for name in SERVICE_FEATURES if name != "cost_percentile"]


def calendar_features(df: DataFrame) -> DataFrame:
    """Weekday (Monday 0), day of month, month, quarter, weekend flag and ISO week."""
    d = F.col("date")
    return df.withColumns(
        {
            "day_of_week": F.weekday(d),
            "day_of_month": F.dayofmonth(d),
            "month": F.month(d),
            "quarter": F.quarter(d),
            "is_weekend": F.when(F.weekday(d) >= 5, 1).otherwise(0),
            "week_of_year": F.weekofyear(d),
        }
    )


def service_rolling_stats(days: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Rolling 7/14/30-row means and deviations of cost, and deviation scores."""
    out = rolling_stats(days, "cost", keys)
    return out.withColumns(
        {
            "deviation_7d": (F.col("cost") - F.col("rolling_mean_7d")) / (F.col("rolling_std_7d") + EPS),
            "deviation_30d": (F.col("cost") - F.col("rolling_mean_30d")) / (F.col("rolling_std_30d") + EPS),
        }
    )


def lag_growth(days: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Cost 1 and 7 rows earlier, and relative growth against each."""
    w = Window.partitionBy(*keys).orderBy("date")
    out = days.withColumns({"cost_lag_1d": F.lag("cost", 1).over(w), "cost_lag_7d": F.lag("cost", 7).over(w)})
    return out.withColumns(
        {
            "growth_1d": (F.col("cost") - F.col("cost_lag_1d")) / (F.col("cost_lag_1d") + EPS),
            "growth_7d": (F.col("cost") - F.col("cost_lag_7d")) / (F.col("cost_lag_7d") + EPS),
        }
    )


def month_to_date_cost(days: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Running cost within each calendar month of each series."""
    out = days.withColumn("month_key", F.date_format("date", "yyyy-MM"))
    w = Window.partitionBy(*keys, "month_key").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return out.withColumn("cumulative_monthly_cost", F.sum("cost").over(w))


def cost_percentile(days: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Percentile rank of cost within its whole series; ties share their average rank.

    ``(less + (equal + 1) / 2) / n`` with ``less = rank - 1`` and ``equal`` the
    peers of the same cost. It looks at future rows, so it is a descriptive
    column, never a detector input.
    """
    w_order = Window.partitionBy(*keys).orderBy(F.col("cost").asc_nulls_last())
    w_peers = w_order.rangeBetween(0, 0)
    w_all = Window.partitionBy(*keys)
    less = F.rank().over(w_order) - 1
    equal = F.count("cost").over(w_peers)
    n = F.count("cost").over(w_all)
    return days.withColumn(
        "cost_percentile",
        F.when(F.col("cost").isNotNull(), (less + (equal + 1) / 2.0) / n),
    )


def service_share(days: DataFrame) -> DataFrame:
    """Each service-day's account daily total and its share of it."""
    w = Window.partitionBy("account_id", "provider", "date")
    total = F.coalesce(F.sum("cost").over(w), F.lit(None).cast("double"))
    out = days.withColumn("provider_daily_total", total)
    return out.withColumn("service_share", F.col("cost") / (F.col("provider_daily_total") + EPS))


def daily_feature_vectors(bands: DataFrame) -> DataFrame:
    """The ten daily detector features as one array (NULL as 0) and a 0/1 label."""
    return bands.select(
        "account_id",
        "provider",
        "date",
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in DAILY_FEATURES]).alias("features"),
        F.when(F.col("has_anomaly"), 1).otherwise(0).alias("label"),
    )


def service_feature_vectors(days: DataFrame, names: Sequence[str] = SERVICE_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """The features of each clean service-day as one array (NULL as 0) and a 0/1 label, and the columns of ``keep``.

    Where all costs of a rolling frame are equal, its deviation and the
    scores that divide by it are exactly 0, whatever rounding leaves of them.
    """
    rows = service_share(cost_percentile(lag_growth(service_rolling_stats(calendar_features(days)))))
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    level = {}
    for k, columns in ((7, ["rolling_std_7d", "deviation_7d"]), (30, ["deviation_30d"])):
        frame = by_date.rowsBetween(1 - k, 0)
        equal = F.min("cost").over(frame) == F.max("cost").over(frame)
        level |= {c: F.when(equal, F.lit(0.0)).otherwise(F.col(c)) for c in columns}
    return rows.withColumns(level).select(
        *SERIES,
        "date",
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names]).alias("features"),
        F.when(F.col("is_anomaly"), 1).otherwise(0).alias("label"),
        *keep,
    )


def fit_scaler(vectors: DataFrame, width: int = len(DAILY_FEATURES)) -> tuple[list[float], list[float]]:
    """Means and population deviations of each vector position (0 becomes 1).

    The result is one row of 2 x ``width`` numbers, so it is returned to the
    caller and applied as literals rather than joined to every row.
    """
    aggs = []
    for i in range(width):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = vectors.agg(*aggs).first()
    means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(width)]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] not in (None, 0.0) else 1.0 for i in range(width)]
    return means, stds


def apply_scaler(vectors: DataFrame, means: list[float], stds: list[float]) -> DataFrame:
    scaled = F.array(
        *[(F.col("features")[i] - F.lit(means[i])) / F.lit(stds[i]) for i in range(len(means))]
    )
    return vectors.select("account_id", "provider", "date", scaled.alias("scaled"))


def feature_correlation(rows: DataFrame, features: Sequence[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair of features, on pairwise-complete rows.

    One aggregate pass computes the centred sums of every unordered pair with
    ``regr_sxx``/``regr_syy``/``regr_sxy`` (numerically stable merges); the
    matrix is then mirrored, so it is exactly symmetric. NULL with fewer than
    two complete rows or a constant feature; the diagonal is exactly 1.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(features):
        for b in features[i:]:
            tag = f"{i}_{features.index(b)}"
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_sxx(ya, xb).alias(f"sxx_{tag}"),
                F.regr_syy(ya, xb).alias(f"syy_{tag}"),
                F.regr_sxy(ya, xb).alias(f"sxy_{tag}"),
            ]
            pairs.append((a, b, tag))
    sums = rows.agg(*aggs)
    entries = []
    for a, b, tag in pairs:
        sxx, syy, sxy = F.col(f"sxx_{tag}"), F.col(f"syy_{tag}"), F.col(f"sxy_{tag}")
        ok = (sxx > 0) & (syy > 0)
        corr = F.when(ok, F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy))
        entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), corr.alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), corr.alias("corr")))
    return sums.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
