"""Report tables: monthly spend, heat maps, shares, distributions and data profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import round_half_up, strip_ws

PROVIDERS = ["AWS", "Azure", "GCP"]


def monthly_spend(daily: DataFrame) -> DataFrame:
    """Spend per month (yyyy-MM) and provider, with the count of labelled account-days."""
    return daily.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "provider").agg(
        F.sum("total_cost").alias("total_cost"),
        F.count_if(F.col("has_anomaly")).alias("anomaly_days"),
    )


def monthly_spend_pivot(monthly: DataFrame, providers: Sequence[str] = PROVIDERS) -> DataFrame:
    """One column per provider (0 where it has no spend that month) and a row total."""
    pivot = monthly.groupBy("month").pivot("provider", list(providers)).agg(F.sum("total_cost"))
    filled = pivot.select("month", *[F.coalesce(F.col(p), F.lit(0.0)).alias(p) for p in providers])
    total = sum((F.col(p) for p in providers), F.lit(0.0))
    return filled.withColumn("total", total)


def recent_months(pivot: DataFrame, months: int = 6) -> DataFrame:
    """The rows of the latest ``months`` months present, by calendar order."""
    return pivot.orderBy(F.col("month").desc()).limit(months)


def anomaly_heatmap(labelled_days: DataFrame) -> DataFrame:
    """Labelled service-days per provider and month, 0 for gaps between present ones.

    A pivot over the providers that have labelled rows fills the gaps, then
    the columns unpivot back to rows; no cross join is needed.
    """
    labelled = labelled_days.where(F.col("is_anomaly")).select(
        "provider", F.date_format("date", "yyyy-MM").alias("month")
    )
    providers = [r["provider"] for r in labelled.select("provider").distinct().collect()]
    if not providers:
        return labelled.select("provider", "month", F.lit(0).cast("bigint").alias("labelled_rows")).limit(0)
    pivot = labelled.groupBy("month").pivot("provider", providers).count()
    stacked = pivot.select(
        "month",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(p).alias("provider"), F.coalesce(F.col(f"`{p}`"), F.lit(0)).cast("bigint").alias("n"))
                    for p in providers
                ]
            )
        ).alias("e"),
    )
    return stacked.select(F.col("e.provider").alias("provider"), "month", F.col("e.n").alias("labelled_rows"))


def anomaly_type_share(current: DataFrame) -> DataFrame:
    """Labelled current lines per incident type and the type's share in percent."""
    labelled = current.where(F.col("is_anomaly") & F.col("anomaly_type").isNotNull())
    counts = labelled.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("anomaly_type", "rows", round_half_up(100 * F.col("rows") / total, 1).alias("pct"))


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact linearly interpolated quantiles per group, without one task per group.

    Position ``p (n - 1)`` (from 0) interpolates between two order statistics.
    A sketch, whose rank error is at most n/accuracy, brackets each one. The
    values below the bracket are only counted, and those inside it (about
    6n/accuracy) are counted by value, so however many rows share a value,
    they are one row when the values are put in order. Returns
    ``group..., n, q0, q1, ...``.
    """
    g = list(group)
    base = df.where(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("_v"))
    delta = 3.0 / accuracy
    fracs = []
    for p in probs:
        fracs += [max(0.0, p - delta), min(1.0, p + delta)]
    sketch = base.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", fracs, accuracy).alias("_b"),
    )
    # With so few rows, a bracket would not reach the neighbouring ranks; all of them are counted.
    few = F.col("n") <= accuracy
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        lo_rank = F.floor(pos) + 1
        targets.append(
            F.struct(
                F.lit(i).alias("qi"),
                pos.alias("pos"),
                lo_rank.alias("r"),
                F.when(few, F.lit(float("-inf"))).otherwise(F.col("_b")[2 * i]).alias("lo"),
                F.when(few, F.lit(float("inf"))).otherwise(F.col("_b")[2 * i + 1]).alias("hi"),
            )
        )
    brackets = sketch.select(*g, "n", F.explode(F.array(*targets)).alias("t")).select(*g, "n", "t.*")

    # The bracket table has one row per group and quantile, so it is sent to the values;
    # a shuffle by group would bring all values of a group to one task. Values below all share one row.
    inside = F.when(F.col("_v") >= F.col("lo"), F.col("_v"))
    counts = base.join(F.broadcast(brackets), g).where(F.col("_v") <= F.col("hi")).groupBy(*g, "qi", "n", "pos", "r", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*g, "qi").orderBy(F.col("_v").asc_nulls_first())
    ranked = counts.withColumn("_upto", F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_rows") < rank), F.col("_v")))

    picked = ranked.groupBy(*g, "qi", "n", "pos", "r").agg(at(F.col("r")).alias("x_lo"), at(F.col("r") + 1).alias("x_hi"))
    frac = F.col("pos") - (F.col("r") - 1)
    value_at = F.when(F.col("x_hi").isNull(), F.col("x_lo")).otherwise(
        F.col("x_lo") + frac * (F.col("x_hi") - F.col("x_lo"))
    )
    per_q = picked.select(*g, "n", "qi", value_at.alias("q"))
    return per_q.groupBy(*g, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))]
    )


def cost_distribution(days: DataFrame, group: str = "provider") -> DataFrame:
    """Box-plot statistics per provider: quartiles, IQR, whiskers and outlier count."""
    quart = exact_quantiles(days, [group], "cost", [0.25, 0.5, 0.75]).select(
        group, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    vals = days.where(F.col("cost").isNotNull()).select(group, F.col("cost").cast("double").alias("_v"))
    # Quartiles and whiskers are one row per group; the values stay where they are.
    fenced = vals.join(F.broadcast(quart.select(group, "q1", "q3", "iqr")), group)
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    whiskers = fenced.groupBy(group).agg(
        F.min(F.when(F.col("_v") >= low_fence, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= high_fence, F.col("_v"))).alias("whisker_high"),
    )
    out = fenced.join(F.broadcast(whiskers), group).groupBy(group).agg(
        F.count_if((F.col("_v") < F.col("whisker_low")) | (F.col("_v") > F.col("whisker_high"))).alias("outliers")
    )
    return quart.join(whiskers, group).join(out, group).select(
        group, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers"
    )


def approx_quantiles(days: DataFrame, group: str = "provider", accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a mergeable sketch; each is a data value within n/accuracy ranks."""
    vals = days.where(F.col("cost").isNotNull())
    agg = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("cost").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def arrival_lag_profile(lines: DataFrame) -> DataFrame:
    """How many whole days after the usage day line items arrive, with restatements.

    Rows first collapse to (line_id, ingested_at, lag) counts; the earliest
    delivery of each line comes from an aggregate joined back, so a line with
    many versions never needs a window over raw rows.
    """
    lag = F.datediff(F.to_date("ingested_at"), F.to_date("usage_start")).cast("int")
    versions = lines.groupBy("line_id", "ingested_at", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("n"))
    first = versions.groupBy("line_id").agg(F.min("ingested_at").alias("_first"))
    tagged = versions.join(first, "line_id").withColumn("_restated", F.col("ingested_at") > F.col("_first"))
    per_lag = tagged.groupBy("lag_days").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("_restated"), F.col("n")).otherwise(0)).alias("restated"),
    )
    w = Window.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("rows").over(Window.partitionBy())
    return per_lag.select(
        "lag_days",
        F.col("rows").cast("bigint").alias("rows"),
        (F.sum("rows").over(w) / total).alias("cumulative_share"),
        F.col("restated").cast("bigint").alias("restated"),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Rows failing each delivery check: repeats, superseded versions, bad costs, no region."""
    missing_region = F.coalesce(strip_ws("region"), F.lit("")) == ""
    versions = lines.groupBy("line_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cost").isNull()).alias("null_cost"),
        F.count_if(F.col("cost") < 0).alias("negative_cost"),
        F.count_if(missing_region).alias("missing_region"),
    )
    per_line = versions.groupBy("line_id").agg(
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"),
        (F.count(F.lit(1)) - 1).alias("superseded"),
        F.sum("null_cost").alias("null_cost"),
        F.sum("negative_cost").alias("negative_cost"),
        F.sum("missing_region").alias("missing_region"),
    )
    checks = ["repeated", "superseded", "null_cost", "negative_cost", "missing_region"]
    totals = per_line.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in checks])
    return totals.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("rows")) for c in checks])).alias("e")
    ).select("e.check", "e.rows")


def dataset_profile(days: DataFrame, split: DataFrame) -> DataFrame:
    """One-row profile of labelled service-days and the size of each split part."""
    prof = days.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("account_id").alias("accounts"),
        F.sort_array(F.collect_set("provider")).alias("providers"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.sum("cost").cast("decimal(38,10)").alias("total_cost"),
    )
    parts = split.agg(
        F.count_if(F.col("split") == "train").alias("train_days"),
        F.count_if(F.col("split") == "val").alias("val_days"),
        F.count_if(F.col("split") == "test").alias("test_days"),
    )
    sizes = parts.first().asDict()
    return prof.select(
        "records",
        "accounts",
        "providers",
        "first_date",
        "last_date",
        "days",
        "anomalies",
        round_half_up(F.try_divide(100 * F.col("anomalies"), F.col("records")), 2).alias("anomaly_rate_pct"),
        "total_cost",
        *[F.lit(sizes[k]).cast("bigint").alias(k) for k in ("train_days", "val_days", "test_days")],
    )
