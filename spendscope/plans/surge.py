"""Would the detectors catch a traffic surge? Plant one in real billing and see."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import attribution, overlays
from spendscope.plans import detection
from spendscope.sources import storage
from spendscope.sources.tables import job_folder

ACCOUNT_DAY = ["account_id", "provider", "date"]


def surge_backtest(spark: SparkSession, base_dir: str, surge_date: datetime.date | None = None) -> DataFrame:
    """The account-days of a planted three-day surge: their cost, whether they were flagged, and the service blamed.

    The detectors learn from the training days, which the surge does not touch,
    and the days up to the surge only advance the forecasts, so the surge
    changes no earlier score. By default it begins 14 days before the last day.
    """
    clean, bands = detection.prepared(spark, base_dir)
    if surge_date is None:
        last = bands.agg(F.max("date")).first()[0]
        surge_date = last - datetime.timedelta(days=14) if last else datetime.date(1970, 1, 1)
    surged = overlays.overlay_surge(clean, surge_date)
    # Bands, drivers and the list of surged days all read the surged billing.
    surged = spark.read.parquet(storage.write_snapshot(surged, job_folder(spark, "surged_days", base_dir)))
    surge_day = F.datediff("date", F.lit(surge_date)) + 1
    hit = surged.where((F.col("anomaly_type") == overlays.SURGE_TYPE) & F.col("cost").isNotNull())
    hit = hit.select(*ACCOUNT_DAY, surge_day.cast("int").alias("surge_day")).distinct()

    split = bands.select("date", "split").distinct()
    part = F.when(F.col("split") == "train", "train").when(surge_day < 1, "before").when(surge_day <= len(overlays.SURGE_PROFILE), "surge")
    new_bands = detection.shared_bands(spark, base_dir, surged, split).withColumn("split", F.coalesce(part, F.lit("after")))
    scored = detection.detect(new_bands, "train", "before", "surge")
    last_surged = surge_date + datetime.timedelta(days=len(overlays.SURGE_PROFILE) - 1)
    blamed = attribution.spike_drivers_between(surged, surge_date, last_surged).where(F.col("rank") == 1)
    return (
        hit.join(bands.select(*ACCOUNT_DAY, F.col("total_cost").alias("usual_cost")), ACCOUNT_DAY)
        .join(scored, ACCOUNT_DAY)
        .join(blamed.select(*ACCOUNT_DAY, F.col("service").alias("top_service"), "share_of_excess_pct"), ACCOUNT_DAY, "left")
        .select(
            *ACCOUNT_DAY,
            "surge_day",
            "usual_cost",
            F.col("total_cost").alias("surged_cost"),
            F.col("arima_forecast").alias("forecast"),
            "ensemble_score",
            (F.col("ensemble_prediction") == 1).alias("detected"),
            F.col("alert_severity").alias("severity"),
            "top_service",
            "share_of_excess_pct",
        )
    )
