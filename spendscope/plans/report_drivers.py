"""Which services explain the monthly changes of a provider's spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import round_half_up
from spendscope.plans.billing import clean_days_of

TOP_SERVICES = 3


def monthly_changes(clean_days: DataFrame) -> DataFrame:
    """Each service's cost of a month beside that of the month before, for months whose predecessor has data.

    A service without service-days in one of the two months counts as 0 there,
    so services that appear or vanish are part of the provider's change.
    """
    month = F.trunc("date", "month")
    costs = clean_days.groupBy("provider", "service", month.alias("month")).agg(F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))
    # Every row counts once for its own month and once as the past of the next one.
    both = costs.select(
        "provider",
        "service",
        F.explode(
            F.array(
                F.struct("month", "cost", F.lit(0.0).alias("previous_cost"), F.lit(1).alias("own"), F.lit(0).alias("past")),
                F.struct(
                    F.add_months("month", 1).alias("month"), F.lit(0.0).alias("cost"), F.col("cost").alias("previous_cost"), F.lit(0).alias("own"), F.lit(1).alias("past")
                ),
            )
        ).alias("m"),
    ).select("provider", "service", "m.*")
    paired = both.groupBy("provider", "month", "service").agg(
        F.sum("previous_cost").alias("previous_cost"), F.sum("cost").alias("cost"), F.max("own").alias("own"), F.max("past").alias("past")
    )
    whole = Window.partitionBy("provider", "month")
    return paired.withColumns({"_own": F.max("own").over(whole), "_past": F.max("past").over(whole)}).where("_own = 1 and _past = 1").drop("own", "past", "_own", "_past")


def cost_drivers(clean_days: DataFrame, top: int = TOP_SERVICES) -> DataFrame:
    """Per provider and month, the services that grew most, with their share of all growth.

    The share is taken before the cut to ``top`` services. A month in which no
    service grew has no rows.
    """
    whole = Window.partitionBy("provider", "month")
    growth = round_half_up(F.col("cost") - F.col("previous_cost"), 2)
    rows = monthly_changes(clean_days).withColumn("growth_usd", growth)
    rows = rows.withColumns(
        {
            "provider_change_usd": round_half_up(F.sum("cost").over(whole) - F.sum("previous_cost").over(whole), 2),
            "_grown": F.sum(F.greatest("growth_usd", F.lit(0.0))).over(whole),
            "rank": F.row_number().over(whole.orderBy(F.desc("growth_usd"), "service")),
        }
    )
    return rows.where((F.col("growth_usd") > 0) & (F.col("rank") <= top)).select(
        "provider",
        F.date_format("month", "yyyy-MM").alias("month"),
        "rank",
        "service",
        "previous_cost",
        "cost",
        "growth_usd",
        (100 * F.col("growth_usd") / F.col("_grown")).alias("share_of_growth_pct"),
        "provider_change_usd",
    )


def provider_cost_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three services behind each provider's monthly change, over all accounts."""
    return cost_drivers(clean_days_of(spark, base_dir))


