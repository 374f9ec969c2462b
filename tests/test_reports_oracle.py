"""Report, profile and storage jobs against reference SQL in DuckDB."""

import pytest
from pyspark.sql import functions as F

from spendscope.plans import billing, reports, reports_sql
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    ("monthly_spend", reports.monthly_spend, reports_sql.MONTHLY_SPEND_SQL),
    ("monthly_spend_pivot", reports.monthly_spend_pivot, reports_sql.MONTHLY_SPEND_PIVOT_SQL),
    ("recent_months", reports.recent_months, reports_sql.RECENT_MONTHS_SQL),
    ("anomaly_heatmap", reports.anomaly_heatmap, reports_sql.ANOMALY_HEATMAP_SQL),
    ("anomaly_type_share", reports.anomaly_type_share, reports_sql.ANOMALY_TYPE_SHARE_SQL),
    ("cost_distribution", reports.cost_distribution, reports_sql.COST_DISTRIBUTION_SQL),
    ("dataset_profile", reports.dataset_profile, reports_sql.DATASET_PROFILE_SQL),
    ("arrival_lag_profile", reports.arrival_lag_profile, reports_sql.ARRIVAL_LAG_PROFILE_SQL),
    ("validate_billing_lines", reports.validate_billing_lines, reports_sql.VALIDATE_BILLING_LINES_SQL),
    ("write_by_provider", reports.write_by_provider, reports_sql.WRITE_BY_PROVIDER_SQL),
    ("upsert_line_items", reports.upsert_line_items, reports_sql.UPSERT_LINE_ITEMS_SQL),
    ("overlay_incidents", reports.overlay_incidents, reports_sql.OVERLAY_INCIDENTS_SQL),
    ("overlay_surge", reports.overlay_surge, reports_sql.OVERLAY_SURGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duckdb_result(base, sql))


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    costs = billing.clean_days_of(spark, medium_dir).where(F.col("cost").isNotNull()).select("provider", "cost").toPandas()
    for row in reports.approx_cost_quantiles(spark, medium_dir).collect():
        vals = costs[costs.provider == row.provider].cost.sort_values().to_numpy()
        n = len(vals)
        assert row.n == n and row.q1 <= row.median <= row.q3
        for p, q in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, "an approximate quartile must be one of the costs"
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_rerun_of_stored_jobs_is_stable(spark, small_dir):
    first = reports.upsert_line_items(spark, small_dir).count()
    assert reports.upsert_line_items(spark, small_dir).count() == first
    a = reports.write_by_provider(spark, small_dir).count()
    assert reports.write_by_provider(spark, small_dir).count() == a
    aws = reports.read_provider(spark, small_dir, "AWS")
    assert aws.count() == reports.write_by_provider(spark, small_dir).where("provider = 'AWS'").count()


def test_upsert_in_many_batches_equals_one(spark, small_dir, tmp_path):
    from spendscope.plans import reports as r

    one = {(x.line_id, x.ingested_at) for x in r.upsert_line_items(spark, small_dir).collect()}
    # A second job folder fed in 30-day windows must give the same current table.
    import spendscope.plans.reports as mod

    original = mod.job_folder
    mod.job_folder = lambda s, job, src: str(tmp_path / job)
    try:
        many = {(x.line_id, x.ingested_at) for x in r.upsert_line_items(spark, small_dir, batch_days=30).collect()}
    finally:
        mod.job_folder = original
    assert one == many
