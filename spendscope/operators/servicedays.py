"""From delivered line items to clean service-day series.

The grain of every detector input is the service-day: one row per account,
provider, service and usage day. These operators build it from line items
that may be re-delivered or restated, and then clean each series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import dimension, label_severity_name, label_severity_rank

SERIES = ["account_id", "provider", "service"]
SERVICE_DAY = ["account_id", "provider", "service", "date"]


def current_lines(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each line_id's latest delivery (greatest ingested_at).

    Rows equal in line_id and ingested_at are exact copies, so which copy wins
    does not matter. Only ``columns`` are carried through the shuffle.
    """
    cols = [c for c in (columns or lines.columns) if c != "line_id"]
    if "ingested_at" not in cols:
        cols = cols + ["ingested_at"]
    # Dealt out by line first, rows are sorted once, after the shuffle, rather than on both sides of it; few lines have several versions.
    latest = lines.select("line_id", *cols).repartition("line_id").groupBy("line_id").agg(
        F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_row")
    )
    return latest.select("line_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def with_usage_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("date", F.to_date("usage_start"))


def labelled_service_days(lines: DataFrame) -> DataFrame:
    """One labelled row per account, provider, service and usage day.

    ``cost`` is the exact decimal sum of the non-null line costs (credits
    included), ``region`` the region with the greatest summed cost (ties to the
    smallest name, ``unknown`` when no line has a cost), ``lines`` the number
    of current lines, and the labels say whether any line belongs to a planted
    incident and the highest severity among them. ``anomaly_type`` is the type
    of the most severe labelled line (ties to the smallest type name).
    """
    _type_order = F.struct((-F.coalesce(label_severity_rank("anomaly_severity"), F.lit(0))).alias("s"), F.col("anomaly_type").alias("t"))
    cur = with_usage_date(
        current_lines(
            lines,
            [
                "usage_start",
                "account_id",
                "provider",
                "service",
                "region",
                "cost",
                "is_anomaly",
                "anomaly_type",
                "anomaly_severity",
            ],
        )
    ).withColumn("region", dimension("region"))
    # Dealt out by service-day at once, lines need neither a second shuffle nor a second sort for the sums over regions.
    cur = cur.repartition(*SERVICE_DAY)
    per_region = cur.groupBy(*SERVICE_DAY, "region").agg(
        F.sum("cost").alias("region_cost"),
        F.count(F.lit(1)).alias("lines"),
        F.bool_or("is_anomaly").alias("is_anomaly"),
        F.max(F.when(F.col("is_anomaly"), label_severity_rank("anomaly_severity"))).alias("sev"),
        F.min(F.when(F.col("is_anomaly") & F.col("anomaly_type").isNotNull(), _type_order)).alias("_type"),
    )
    ranked_region = F.when(
        F.col("region_cost").isNotNull(), F.struct((-F.col("region_cost")).alias("c"), F.col("region").alias("r"))
    )
    return per_region.groupBy(*SERVICE_DAY).agg(
        F.sum("region_cost").cast("decimal(38,10)").alias("cost"),
        F.coalesce(F.min_by("region", ranked_region), F.lit("unknown")).alias("region"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.bool_or("is_anomaly").alias("is_anomaly"),
        label_severity_name(F.max("sev")).alias("anomaly_severity"),
        F.min("_type").getField("t").alias("anomaly_type"),
    )


def dedupe_service_days(lines: DataFrame) -> DataFrame:
    """Keep only the first current line of each service-day.

    First means earliest usage_start, ties to the smallest line_id. Other lines
    of the day, including other regions, are dropped: this reproduces the
    row-level dedupe that detection historically applied.
    """
    cur = with_usage_date(
        current_lines(lines, ["usage_start", "account_id", "provider", "service", "region", "cost"])
    )
    first = cur.groupBy(*SERVICE_DAY).agg(
        F.min_by(
            F.struct("line_id", "region", "cost"), F.struct("usage_start", "line_id")
        ).alias("_first")
    )
    return first.select(
        *SERVICE_DAY,
        F.col("_first.line_id").alias("line_id"),
        F.col("_first.region").alias("region"),
        F.col("_first.cost").alias("cost"),
    )


def billed_lines(lines: DataFrame) -> DataFrame:
    """Current lines with a usable cost (not null, not negative; zero counts)."""
    cur = current_lines(lines, ["usage_start", "account_id", "provider", "service", "region", "cost"])
    return with_usage_date(cur).where(F.col("cost").isNotNull() & (F.col("cost") >= 0))


def collapse_line_items(lines: DataFrame) -> DataFrame:
    """Sum billed current lines to one row per account, day, provider, service and region."""
    billed = billed_lines(lines).withColumn("region", dimension("region"))
    return billed.groupBy("account_id", "date", "provider", "service", "region").agg(
        F.sum("cost").cast("decimal(38,10)").alias("cost"),
        F.count(F.lit(1)).alias("lines"),
    )


def impute_and_floor_cost(days: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Fill missing costs of each series and floor negative costs at zero.

    A NULL cost takes the latest earlier non-null cost of its series; NULLs
    before the first non-null cost take the median of the series' non-null
    costs (before flooring). A series with no cost stays NULL. Then negative
    costs become 0. ``imputed`` marks rows whose input cost was NULL. All other
    columns of ``days`` are kept.
    """
    w_prev = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    raw = F.col("cost").cast("double")
    filled = F.coalesce(
        F.last(raw, ignorenulls=True).over(w_prev),
        F.median(raw).over(w_all),
    )
    return (
        days.withColumn("imputed", F.col("cost").isNull())
        .withColumn("_filled", filled)
        .withColumn("cost", F.when(F.col("_filled") < 0, F.lit(0.0)).otherwise(F.col("_filled")))
        .drop("_filled")
    )


def clean_service_days(lines: DataFrame) -> DataFrame:
    """Labelled service-days with imputed, floored double costs."""
    return impute_and_floor_cost(labelled_service_days(lines))
