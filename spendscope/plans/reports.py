"""Report, profile and storage jobs over the billing lines."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import overlays, reports, servicedays, splits
from spendscope.plans import billing
from spendscope.sources import storage
from spendscope.sources.tables import job_folder, read_table

SERVICE_DAY = ["account_id", "provider", "service", "date"]


def monthly_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly spend per provider with the count of labelled anomalous account-days."""
    return reports.monthly_spend(billing.daily_of(spark, base_dir))


def monthly_spend_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-by-provider spend with one column per provider and a row total."""
    return reports.monthly_spend_pivot(reports.monthly_spend(billing.daily_of(spark, base_dir)))


def recent_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six most recent months of the month-by-provider spend table."""
    return reports.recent_months(monthly_spend_pivot(spark, base_dir))


def anomaly_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled service-days per provider and month, for a heat map."""
    return reports.anomaly_heatmap(billing.service_days_of(spark, base_dir))


def anomaly_type_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled current line items per incident type and each type's percentage."""
    current = servicedays.current_lines(billing.billing_lines(spark, base_dir), ["is_anomaly", "anomaly_type"])
    return reports.anomaly_type_share(current)


def cost_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact box-plot statistics of service-day cost per provider."""
    return reports.cost_distribution(billing.clean_days_of(spark, base_dir))


def approx_cost_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quartiles of service-day cost per provider, for very large inputs."""
    return reports.approx_quantiles(billing.clean_days_of(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the labelled billing data and its split sizes."""
    days = billing.shared_service_days(spark, base_dir)
    return reports.dataset_profile(days, splits.temporal_split(days, 0.70, 0.85))


def arrival_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late line items arrive after their usage day, with restatement counts."""
    return reports.arrival_lag_profile(billing.billing_lines(spark, base_dir))


def validate_billing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per delivery check; lines with unusable costs go to a quarantine table."""
    lines = billing.billing_lines(spark, base_dir)
    bad = lines.where(F.col("cost").isNull() | (F.col("cost") < 0)).withColumn(
        "reason", F.when(F.col("cost").isNull(), "null_cost").otherwise("negative_cost")
    )
    storage.write_snapshot(bad, f"{job_folder(spark, 'billing_quarantine', base_dir)}")
    return reports.validate_lines(lines)


def write_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical billing rows written as a table partitioned by provider, then read back.

    Each run commits a new snapshot folder; readers take the latest commit,
    so a rerun replaces the table without deleting earlier files.
    """
    rows = servicedays.collapse_line_items(billing.billing_lines(spark, base_dir)).select(
        "account_id", "date", "provider", "service", "region", "cost"
    )
    folder = job_folder(spark, "billing_by_provider", base_dir)
    path = storage.write_snapshot(rows, folder, partition_by=["provider"])
    back = spark.read.schema(rows.schema).option("basePath", path).parquet(path)
    return back.select("account_id", "date", "provider", "service", "region", "cost")


def read_provider(spark: SparkSession, base_dir: str, provider: str) -> DataFrame:
    """The latest by-provider snapshot of one provider, reading only its folder."""
    path = storage.latest_snapshot(spark, job_folder(spark, "billing_by_provider", base_dir))
    return spark.read.parquet(f"{path}/provider={provider}")


def upsert_line_items(spark: SparkSession, base_dir: str, batch_days: int | None = None) -> DataFrame:
    """Merge billing deliveries, in ingested_at order, into a current line-item table.

    Each run takes the deliveries from the last committed ingestion time on,
    without those of that very time that are stored already, as one batch (``batch_days`` splits a backfill into windows), so a rerun
    finds nothing new and a stopped run resumes where its last commit ended.
    The current table is the latest version of each line_id over all
    committed batches.
    """
    lines = billing.billing_lines(spark, base_dir)
    folder = job_folder(spark, "current_lines", base_dir)
    mark = storage.high_watermark(spark, folder)
    pending = lines
    if mark is not None:
        last = _ntz(datetime.datetime.fromisoformat(mark))
        stored = storage.read_batches(spark, folder, lines.schema).where(F.col("ingested_at") == last)
        known = stored.select("line_id", "ingested_at").distinct()
        pending = lines.where(F.col("ingested_at") >= last).join(known, ["line_id", "ingested_at"], "left_anti")
        pending = pending.select(*lines.columns)
    bounds = pending.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if bounds["hi"] is not None:
        start = bounds["lo"] - datetime.timedelta(microseconds=1)
        step = datetime.timedelta(days=batch_days) if batch_days else bounds["hi"] - start
        while start < bounds["hi"]:
            end = min(start + step, bounds["hi"])
            batch = pending.where((F.col("ingested_at") > _ntz(start)) & (F.col("ingested_at") <= _ntz(end)))
            storage.append_batch(batch, folder, low=start.isoformat(sep=" "), high=end.isoformat(sep=" "))
            start = end
    merged = storage.read_batches(spark, folder, lines.schema)
    if merged is None:
        return lines.limit(0)
    return servicedays.current_lines(merged).select(*lines.columns)


def _ntz(value: datetime.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def overlay_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing.clean_days_of(spark, base_dir)


def overlay_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean service-days with the incidents table overlaid, for back-tests."""
    return overlays.overlay_incidents(overlay_input(spark, base_dir), read_table(spark, base_dir, "incidents"))


def overlay_surge(spark: SparkSession, base_dir: str, surge_date=None) -> DataFrame:
    """Clean service-days with a three-day traffic surge planted on chosen services."""
    return overlays.overlay_surge(overlay_input(spark, base_dir), surge_date).select(
        *SERVICE_DAY, "cost", "is_anomaly", "anomaly_type", "anomaly_severity"
    )
