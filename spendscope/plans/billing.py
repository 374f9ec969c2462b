"""Billing jobs: from delivered line items to clean series, features and drivers.

Every function here takes a SparkSession and the folder holding the input
tables and returns a DataFrame; nothing is collected except one-row
statistics. The matching reference SQL lives in ``billing_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import attribution, daily, features, servicedays, splits
from spendscope.sources import storage
from spendscope.sources.tables import job_folder, read_table

SERVICE_DAY = ["account_id", "provider", "service", "date"]
ACCOUNT_DAY = ["account_id", "provider", "date"]


#: Into how many parts a shuffle deals its rows at first. Adaptive execution joins small ones, but cannot split
#: large ones, which would have to be sorted on disk.
SHUFFLE_PARTS = 400
SHUFFLE_PARTS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def billing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered line items. Sets the session's ``SHUFFLE_PARTS``, unless the user chose a number."""
    if spark.conf.get(SHUFFLE_PARTS_SETTING, None) is None:
        spark.conf.set(SHUFFLE_PARTS_SETTING, max(SHUFFLE_PARTS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return read_table(spark, base_dir, "billing_lines")


def service_days_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return servicedays.labelled_service_days(billing_lines(spark, base_dir))


def shared_service_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled service-days written once as a Parquet table, for jobs that branch.

    Jobs that need the service-days twice (for example bands and drivers, or
    features and split dates) would otherwise scan and shuffle every line item
    once per branch. Writing the much smaller service-day table to the shared
    storage folder and reading it back cuts the lineage after the one pass that
    matters, and a lost executor recomputes from the table, not from the lines.
    """
    path = storage.write_snapshot(service_days_of(spark, base_dir), job_folder(spark, "service_days", base_dir))
    return spark.read.parquet(path)


def shared_clean_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean service-days written once, for jobs that read the cleaned costs on several branches."""
    path = storage.write_snapshot(clean_days_of(spark, base_dir), job_folder(spark, "clean_days", base_dir))
    return spark.read.parquet(path)


def clean_days_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return servicedays.impute_and_floor_cost(service_days_of(spark, base_dir))


def daily_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.daily_aggregates(clean_days_of(spark, base_dir))


def bands_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily.sigma_bands(daily_of(spark, base_dir))


def baselines_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribution.trailing_baseline(clean_days_of(spark, base_dir))


def drivers_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return attribution.spike_drivers(baselines_of(spark, base_dir))


# Jobs ----------------------------------------------------------------------------


def labelled_service_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled service-days of the current line items: cost, main region, lines, labels."""
    return service_days_of(spark, base_dir).select(
        *SERVICE_DAY, "cost", "region", "lines", "is_anomaly", "anomaly_severity"
    )


def dedupe_service_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """First current line of each service-day, as the historical row dedupe kept it."""
    return servicedays.dedupe_service_days(billing_lines(spark, base_dir)).select(
        *SERVICE_DAY, "line_id", "region", "cost"
    )


def collapse_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed current lines summed per account, day, provider, service and region."""
    return servicedays.collapse_line_items(billing_lines(spark, base_dir)).select(
        "account_id", "date", "provider", "service", "region", "cost", "lines"
    )


def impute_and_floor_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service-day costs filled forward (median before the first) and floored at zero."""
    return clean_days_of(spark, base_dir).select(*SERVICE_DAY, "cost", "imputed")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts of each labelled service-day."""
    return features.calendar_features(service_days_of(spark, base_dir)).select(
        *SERVICE_DAY, "day_of_week", "day_of_month", "month", "quarter", "is_weekend", "week_of_year"
    )


def daily_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account-day: total, service count, largest cost, spread and labels."""
    return daily_of(spark, base_dir).select(
        *ACCOUNT_DAY, "total_cost", "service_count", "max_service_cost", "cost_std", "has_anomaly", "anomaly_count"
    )


def sigma_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling statistics of each account's daily total with two-sigma bands and z-score."""
    return bands_of(spark, base_dir).select(
        *ACCOUNT_DAY,
        "total_cost",
        "rolling_mean_7d",
        "rolling_std_7d",
        "rolling_mean_14d",
        "rolling_std_14d",
        "rolling_mean_30d",
        "rolling_std_30d",
        "upper_bound_2sigma",
        "lower_bound_2sigma",
        "z_score",
    )


def densify_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar day of each account series, missing days carrying the last total."""
    return daily.densify_daily(daily_of(spark, base_dir)).select(*ACCOUNT_DAY, "total_cost", "filled")


def spending_slice(
    spark: SparkSession, base_dir: str, provider: str | None = None, start_date=None, end_date=None
) -> DataFrame:
    """Daily account spend, optionally for one provider and an inclusive date range."""
    return daily.spending_slice(daily_of(spark, base_dir), provider, start_date, end_date)


def service_rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 7/14/30-row cost statistics and deviation scores of each service series."""
    return features.service_rolling_stats(clean_days_of(spark, base_dir)).select(
        *SERVICE_DAY,
        "rolling_mean_7d",
        "rolling_std_7d",
        "rolling_mean_14d",
        "rolling_std_14d",
        "rolling_mean_30d",
        "rolling_std_30d",
        "deviation_7d",
        "deviation_30d",
    )


def lag_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost 1 and 7 rows back in each service series, and growth against them."""
    return features.lag_growth(clean_days_of(spark, base_dir)).select(
        *SERVICE_DAY, "cost_lag_1d", "cost_lag_7d", "growth_1d", "growth_7d"
    )


def month_to_date_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running month-to-date cost of each service series."""
    return features.month_to_date_cost(clean_days_of(spark, base_dir)).select(
        *SERVICE_DAY, "month_key", "cumulative_monthly_cost"
    )


def cost_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentile rank of each service-day's cost within its whole series."""
    return features.cost_percentile(clean_days_of(spark, base_dir)).select(*SERVICE_DAY, "cost_percentile")


def service_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each service-day's account daily total and share of it."""
    return features.service_share(clean_days_of(spark, base_dir)).select(
        *SERVICE_DAY, "cost", "provider_daily_total", "service_share"
    )


def trailing_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of the previous 30 rows of each service series."""
    return baselines_of(spark, base_dir).select(*SERVICE_DAY, "cost", "baseline_mean", "baseline_std")


def spike_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three services per account-day that rose most above their baseline."""
    return drivers_of(spark, base_dir)


def band_breach_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account-days above their two-sigma band with the three services that drove each.

    One lineage: service-days, series baselines, account-day excess ranking,
    a day aggregate that nests the drivers, then the rolling bands.
    """
    days = attribution.days_with_drivers(clean_days_of(spark, base_dir))
    return attribution.breaches_with_drivers(daily.sigma_bands(days))


def service_band_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service-days more than two deviations above their trailing baseline."""
    return attribution.service_band_breaches(baselines_of(spark, base_dir))


def temporal_split(spark: SparkSession, base_dir: str, train_cut: float = 0.70, val_cut: float = 0.85) -> DataFrame:
    """Distinct billing days labelled train, val or test by time."""
    return splits.temporal_split(service_days_of(spark, base_dir), train_cut, val_cut)


def recent_window_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct billing days split into training history and the recent detection window."""
    return splits.recent_window_split(service_days_of(spark, base_dir))


def history_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing history of each account series and whether it is long enough to detect on."""
    return splits.history_check(service_days_of(spark, base_dir))


def labelled_anomaly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account-days with labelled service-days, and the spend of those services."""
    clean = clean_days_of(spark, base_dir).where(F.col("is_anomaly"))
    return clean.groupBy(*ACCOUNT_DAY).agg(
        F.count(F.lit(1)).alias("labelled_services"), F.sum("cost").alias("labelled_cost")
    )


def daily_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten daily detector features of each account-day as one vector, with a label."""
    return features.daily_feature_vectors(bands_of(spark, base_dir))


def service_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen features of each service-day as one vector, with a label."""
    return features.service_feature_vectors(clean_days_of(spark, base_dir))


def scale_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily feature vectors standardised with statistics of the training days only."""
    days = shared_service_days(spark, base_dir)
    vectors = features.daily_feature_vectors(daily.sigma_bands(daily.daily_aggregates(servicedays.impute_and_floor_cost(days))))
    train_dates = splits.temporal_split(days, 0.70, 0.85).where(F.col("split") == "train").select("date")
    means, stds = features.fit_scaler(vectors.join(train_dates, "date", "left_semi"))
    return features.apply_scaler(vectors, means, stds)


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of eight service-day features over the training days."""
    days = shared_service_days(spark, base_dir)
    clean = servicedays.impute_and_floor_cost(days)
    rows = features.cost_percentile(features.lag_growth(features.service_rolling_stats(clean)))
    train_dates = splits.temporal_split(days, 0.70, 0.80).where(F.col("split") == "train").select("date")
    return features.feature_correlation(rows.join(train_dates, "date", "left_semi"))
