"""Single clauses of jobs, on rows built for them."""

from pyspark.sql import functions as F

from spendscope.operators import evaluation, reports
from spendscope.plans import alerting
from spendscope.plans import exports as export_plans
from spendscope.plans import reports as report_plans
from spendscope.sources import storage
from spendscope.sources.tables import job_folder


def test_no_band_without_a_forecast(spark, small_dir):
    rows = alerting.actual_vs_forecast(spark, small_dir)
    assert rows.where("forecast is null and (lower_band is not null or upper_band is not null)").isEmpty()


def test_a_region_named_unknown_is_not_missing(spark):
    lines = spark.createDataFrame(
        [(1, "unknown"), (2, " \t"), (3, None), (4, "eu")], "line_id long, region string"
    ).withColumns({"ingested_at": F.lit("2024-01-01").cast("timestamp_ntz"), "cost": F.lit(1.0)})
    assert {r.check: r.rows for r in reports.validate_lines(lines).collect()}["missing_region"] == 2


def test_auc_of_scores_that_differ_by_little(spark):
    pairs = spark.createDataFrame([("g", True, 0.5 + 1e-9), ("g", False, 0.5)], "g string, label boolean, score double")
    assert evaluation.approx_roc_auc(pairs, ["g"]).first().auc == 1.0


def test_late_lines_with_the_last_stored_time_are_taken(spark, tmp_path):
    schema = "line_id long, usage_start timestamp_ntz, ingested_at timestamp_ntz, cost decimal(28,10)"
    row = "2024-01-01 00:00:00"
    base = str(tmp_path)

    def make(ids):
        rows = spark.createDataFrame([(i, None, None, None) for i in ids], schema)
        return rows.withColumn("ingested_at", F.lit(row).cast("timestamp_ntz"))
    make([1]).write.parquet(f"{base}/billing_lines.parquet")
    assert report_plans.upsert_line_items(spark, base).count() == 1
    make([2]).write.mode("append").parquet(f"{base}/billing_lines.parquet")
    assert report_plans.upsert_line_items(spark, base).count() == 2
    commits = len(storage.read_commits(spark, job_folder(spark, "current_lines", base)))
    assert report_plans.upsert_line_items(spark, base).count() == 2
    assert len(storage.read_commits(spark, job_folder(spark, "current_lines", base))) == commits


def test_rejected_rows_are_quarantined(spark, small_dir):
    counts = export_plans.reject_invalid_rows(spark, small_dir).agg(F.sum("rows")).first()[0]
    kept = storage.latest_snapshot(spark, f"{job_folder(spark, 'ingest_exports', small_dir)}/quarantine")
    assert spark.read.parquet(kept).where("reason is not null").count() == counts > 0


def test_an_alert_run_keeps_its_log_and_summary(spark, small_dir):
    alerts = alerting.alert_run(spark, small_dir)
    log = storage.read_batches(spark, job_folder(spark, "alert_log", small_dir))
    assert log.count() == alerts.select("id").distinct().count()
    alerting.alert_run(spark, small_dir)
    assert storage.read_batches(spark, job_folder(spark, "alert_log", small_dir)).count() == log.count()
    assert storage.latest_snapshot(spark, job_folder(spark, "alert_summary", small_dir))
