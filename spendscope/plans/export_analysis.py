"""From raw billing exports of unknown layout to findings.

Every export is recognised by its headers, normalised and analysed on its own:
its older days train the detectors, its recent days are scored, and flagged
days name the services behind them. An export that cannot be analysed fails
with its reason, and the others go on.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.operators import attribution, daily, splits
from spendscope.plans import detection
from spendscope.plans.alerting import ROOT_CAUSE_FIELDS
from spendscope.plans.exports import EXPORT_TABLES, read_export
from spendscope.sources import exports, storage
from spendscope.sources.tables import job_folder

log = logging.getLogger(__name__)

DRIVERS = (
    "array<struct<rank:int,service:string,region:string,actual_cost:double,baseline_cost:double,excess_usd:double,"
    "pct_above_baseline:double,z_score:double,share_of_excess_pct:double>>"
)
FINDINGS = (
    "source string, provider string, date date, total_cost decimal(38,10), forecast_cost double, ensemble_score double, "
    f"flagged int, severity string, drivers {DRIVERS}"
)


def recognised(sources: Mapping[str, DataFrame], default_provider: str = exports.DEFAULT_GENERIC_PROVIDER) -> tuple[DataFrame | None, dict[str, str]]:
    """Canonical rows of all exports that have a date and a cost column, and why the others have none."""
    found, failures = None, {}
    for source, raw in sources.items():
        mapping = exports.detect_layout(raw.columns)
        missing = [field for field in ("date", "cost") if not mapping.headers.get(field)]
        if missing:
            failures[source] = f"no {' or '.join(missing)} column among the headers: {', '.join(raw.columns)}"
            continue
        rows = exports.normalize_export(raw, source, mapping, default_provider)
        found = rows if found is None else found.unionByName(rows)
    return (None if found is None else exports.canonical_rows(found)), failures


def service_days(canonical: DataFrame) -> DataFrame:
    """One row per source, provider, service and day, summed over regions, with the costliest region.

    The source stands in the place of the account, so that all operators on
    account series apply to the providers of an export.
    """
    return canonical.groupBy(F.col("source").alias("account_id"), "provider", "service", "date").agg(
        F.sum("cost").cast("decimal(38,10)").alias("exact_cost"),
        F.sum("cost").cast("double").alias("cost"),
        F.min_by("region", F.struct((-F.col("cost")).alias("c"), F.col("region").alias("r"))).alias("region"),
        F.lit(False).alias("is_anomaly"),
    )


def recent_split(days: DataFrame) -> DataFrame:
    """Each source's distinct dates, the recent ones labelled ``detect`` and the older ones ``train``."""
    dates = days.select("account_id", "date").distinct()
    whole = Window.partitionBy("account_id")
    n = F.count(F.lit(1)).over(whole)
    window = F.least(F.lit(45), F.greatest(F.lit(14), F.floor(n / 4)))
    recent = F.row_number().over(whole.orderBy(F.desc("date"))) <= window
    return dates.select("account_id", "date", n.alias("days"), F.when(recent, "detect").otherwise("train").alias("split"))


def analyze(sources: Mapping[str, DataFrame], folder: str, default_provider: str = exports.DEFAULT_GENERIC_PROVIDER) -> tuple[DataFrame, dict[str, str]]:
    """Findings of all exports with enough history, and the reason why each other one failed.

    ``folder`` takes the service-days, which several steps read.
    """
    spark = next(iter(sources.values())).sparkSession
    canonical, failures = recognised(sources, default_provider)
    if canonical is None:
        return spark.createDataFrame([], FINDINGS), failures
    days = spark.read.parquet(storage.write_snapshot(service_days(canonical), folder))
    split = recent_split(days)
    history = {r["account_id"]: r["days"] for r in split.select("account_id", "days").distinct().collect()}
    for source in sources:
        n = history.get(source, 0)
        if source not in failures and n < splits.MIN_HISTORY_DAYS:
            failures[source] = f"detection needs at least {splits.MIN_HISTORY_DAYS} distinct billing days; the export has {n}"
    if len(failures) == len(sources):
        return spark.createDataFrame([], FINDINGS), failures
    days = days.where(~F.col("account_id").isin(list(failures)))
    bands = daily.sigma_bands(daily.daily_aggregates(days)).join(split.drop("days"), ["account_id", "date"])
    scored = detection.detect(bands, "train", None, "detect")
    exact = days.groupBy("account_id", "provider", "date").agg(F.sum("exact_cost").cast("decimal(38,10)").alias("exact_total"))
    flagged = F.col("ensemble_prediction") == 1
    drivers = attribution.spike_drivers(attribution.trailing_baseline(days))
    rows = attribution.attach_drivers(scored.join(exact, ["account_id", "provider", "date"]), drivers, ROOT_CAUSE_FIELDS)
    return rows.select(
        F.col("account_id").alias("source"),
        "provider",
        "date",
        F.col("exact_total").alias("total_cost"),
        F.col("arima_forecast").alias("forecast_cost"),
        "ensemble_score",
        F.col("ensemble_prediction").alias("flagged"),
        F.col("alert_severity").alias("severity"),
        F.when(flagged, F.col("drivers")).otherwise(F.array().cast(DRIVERS)).alias("drivers"),
    ), failures


def analyze_export(spark: SparkSession, base_dir: str, default_provider: str = exports.DEFAULT_GENERIC_PROVIDER) -> DataFrame:
    """Findings of the stored raw exports; those that fail are logged and kept in a table with their reasons."""
    folder = job_folder(spark, "export_analysis", base_dir)
    findings, failures = analyze({name: read_export(spark, base_dir, name) for name in EXPORT_TABLES}, f"{folder}/service_days", default_provider)
    for source, reason in failures.items():
        log.warning("%s was not analysed: %s", source, reason)
    storage.write_snapshot(spark.createDataFrame(list(failures.items()), "source string, reason string"), f"{folder}/failures")
    return findings
