"""Detector-output jobs against reference SQL in DuckDB, on the small and odd tables."""

import pytest

from spendscope.plans import alerting, alerting_sql
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    ("rule_score", alerting.rule_score, alerting_sql.RULE_SCORE_SQL),
    ("residual_score", alerting.residual_score, alerting_sql.RESIDUAL_SCORE_SQL),
    ("blend_detector_scores", alerting.blend_detector_scores, alerting_sql.BLEND_DETECTOR_SCORES_SQL),
    ("alert_cooldown", alerting.alert_cooldown, alerting_sql.ALERT_COOLDOWN_SQL),
    ("alert_run", alerting.alert_run, alerting_sql.ALERT_RUN_SQL),
    ("severity_share", alerting.severity_share, alerting_sql.SEVERITY_SHARE_SQL),
    ("top_alerts", alerting.top_alerts, alerting_sql.TOP_ALERTS_SQL),
    ("top_anomalies", alerting.top_anomalies, alerting_sql.TOP_ANOMALIES_SQL),
    ("route_alerts", alerting.route_alerts, alerting_sql.ROUTE_ALERTS_SQL),
    ("detection_metrics", alerting.detection_metrics, alerting_sql.DETECTION_METRICS_SQL),
    ("approx_roc_auc", alerting.approx_roc_auc, alerting_sql.APPROX_ROC_AUC_SQL),
    ("tune_ensemble", alerting.tune_ensemble, alerting_sql.TUNE_ENSEMBLE_SQL),
    ("compare_models", alerting.compare_models, alerting_sql.COMPARE_MODELS_SQL),
    ("actual_vs_forecast", alerting.actual_vs_forecast, alerting_sql.ACTUAL_VS_FORECAST_SQL),
    ("incident_review", alerting.incident_review, alerting_sql.INCIDENT_REVIEW_SQL),
    ("driver_summary", alerting.driver_summary, alerting_sql.DRIVER_SUMMARY_SQL),
    ("append_alert_log", alerting.append_alert_log, alerting_sql.APPEND_ALERT_LOG_SQL),
    ("generate_alerts", alerting.generate_alerts, alerting_sql.GENERATE_ALERTS_SQL),
    ("ranked_findings", alerting.ranked_findings, alerting_sql.RANKED_FINDINGS_SQL),
    ("alert_summary", alerting.alert_summary, alerting_sql.ALERT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duckdb_result(base, sql), rel=1e-7, abs_=1e-6)
