"""Billing jobs against reference SQL in DuckDB, on the small and odd tables."""

import pytest

from spendscope.plans import billing, billing_sql, report_drivers
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    ("labelled_service_days", billing.labelled_service_days, billing_sql.LABELLED_SERVICE_DAYS_SQL),
    ("dedupe_service_days", billing.dedupe_service_days, billing_sql.DEDUPE_SERVICE_DAYS_SQL),
    ("collapse_line_items", billing.collapse_line_items, billing_sql.COLLAPSE_LINE_ITEMS_SQL),
    ("impute_and_floor_cost", billing.impute_and_floor_cost, billing_sql.IMPUTE_AND_FLOOR_COST_SQL),
    ("calendar_features", billing.calendar_features, billing_sql.CALENDAR_FEATURES_SQL),
    ("daily_aggregates", billing.daily_aggregates, billing_sql.DAILY_AGGREGATES_SQL),
    ("sigma_bands", billing.sigma_bands, billing_sql.SIGMA_BANDS_SQL),
    ("densify_daily", billing.densify_daily, billing_sql.DENSIFY_DAILY_SQL),
    ("spending_slice", billing.spending_slice, billing_sql.SPENDING_SLICE_SQL),
    ("service_rolling_stats", billing.service_rolling_stats, billing_sql.SERVICE_ROLLING_STATS_SQL),
    ("lag_growth", billing.lag_growth, billing_sql.LAG_GROWTH_SQL),
    ("month_to_date_cost", billing.month_to_date_cost, billing_sql.MONTH_TO_DATE_COST_SQL),
    ("cost_percentile", billing.cost_percentile, billing_sql.COST_PERCENTILE_SQL),
    ("service_share", billing.service_share, billing_sql.SERVICE_SHARE_SQL),
    ("trailing_baseline", billing.trailing_baseline, billing_sql.TRAILING_BASELINE_SQL),
    ("spike_drivers", billing.spike_drivers, billing_sql.SPIKE_DRIVERS_SQL),
    ("band_breach_drivers", billing.band_breach_drivers, billing_sql.BAND_BREACH_DRIVERS_SQL),
    ("service_band_breaches", billing.service_band_breaches, billing_sql.SERVICE_BAND_BREACHES_SQL),
    ("temporal_split", billing.temporal_split, billing_sql.TEMPORAL_SPLIT_SQL),
    ("recent_window_split", billing.recent_window_split, billing_sql.RECENT_WINDOW_SPLIT_SQL),
    ("history_check", billing.history_check, billing_sql.HISTORY_CHECK_SQL),
    ("labelled_anomaly_spend", billing.labelled_anomaly_spend, billing_sql.LABELLED_ANOMALY_SPEND_SQL),
    ("daily_feature_vectors", billing.daily_feature_vectors, billing_sql.DAILY_FEATURE_VECTORS_SQL),
    ("feature_correlation", billing.feature_correlation, billing_sql.FEATURE_CORRELATION_SQL),
    ("service_feature_vectors", billing.service_feature_vectors, billing_sql.SERVICE_FEATURE_VECTORS_SQL),
    ("provider_cost_drivers", report_drivers.provider_cost_drivers, billing_sql.PROVIDER_COST_DRIVERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, base), duckdb_result(base, sql), rel=1e-7, abs_=1e-6)
    assert n > 0


def test_scaled_training_rows_have_zero_mean_and_unit_deviation(spark, small_dir):
    import numpy as np
    from pyspark.sql import functions as F

    scaled = billing.scale_features(spark, small_dir)
    train = billing.temporal_split(spark, small_dir).where("split = 'train'").select("date")
    rows = np.array([r.scaled for r in scaled.join(train, "date", "left_semi").collect()])
    assert np.allclose(rows.mean(axis=0), 0.0, atol=1e-6)
    stds = rows.std(axis=0)
    assert all(abs(s - 1.0) < 1e-6 or s < 1e-9 for s in stds)
    assert scaled.count() == billing.daily_feature_vectors(spark, small_dir).count()
