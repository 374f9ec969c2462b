"""What to make of detections: spend incidents that last several days, and predictions made before the bill was complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import round_half_up

SERIES = ["account_id", "provider"]
INCIDENT = [*SERIES, "first_date"]
ACCOUNT_DAY = [*SERIES, "date"]
MONEY = "decimal(38,10)"


def spend_incidents(findings: DataFrame) -> DataFrame:
    """One row for each run of consecutive calendar days with a finding, per account and provider.

    ``findings`` holds one row per flagged account-day with its nested
    ``drivers``. The service behind an incident is the one with the greatest
    excess over all its days, ties to the smallest name. All steps share one
    shuffle by series, and a series has at most one row a day.
    """
    series = Window.partitionBy(*SERIES).orderBy("date")
    # Consecutive dates less their place in the series give the same day.
    runs = findings.withColumn("_run", F.date_sub("date", F.row_number().over(series)))
    lines = runs.select("*", F.posexplode_outer("drivers").alias("_at", "_driver"))
    # What belongs to the day counts on the line of its first driver only.
    own = F.coalesce("_at", F.lit(0)) == 0
    services = lines.groupBy(*SERIES, "_run", F.col("_driver.service").alias("service")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(own).alias("days"),
        F.max("ensemble_score").alias("max_score"),
        F.sum(F.when(own, F.col("actual_cost"))).alias("actual_cost"),
        F.sum(F.when(own & (F.col("excess_usd") > 0), F.col("excess_usd"))).alias("excess_usd"),
        round_half_up(F.sum("_driver.excess_usd"), 2).alias("_excess"),
    )
    top = F.min(F.when(F.col("service").isNotNull(), F.struct((-F.col("_excess")).alias("less"), "service")))
    incidents = services.groupBy(*SERIES, "_run").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days").alias("days"),
        F.max("max_score").alias("max_score"),
        round_half_up(F.sum("actual_cost"), 2).alias("actual_cost"),
        round_half_up(F.coalesce(F.sum("excess_usd"), F.lit(0.0)), 2).alias("excess_usd"),
        top.alias("_top"),
    )
    return incidents.select(
        *INCIDENT,
        "last_date",
        "days",
        "max_score",
        "actual_cost",
        "excess_usd",
        F.col("_top.service").alias("top_service"),
        (-F.col("_top.less")).alias("top_service_excess_usd"),
    )


def prediction_completeness(predictions: DataFrame, lines: DataFrame) -> DataFrame:
    """How many lines, and how much cost, of a prediction's day were known when it was made, and in the end.

    A delivered version of a line counts on its account-day from its arrival
    until the line's next version arrives. So what was known at any time is a
    running sum of arrivals less replacements, and no prediction is joined
    with the lines of its day. A repeated delivery is replaced at once and
    adds nothing. Arrivals are summed by time before they are shuffled by day.
    """
    versions = Window.partitionBy("line_id").orderBy("ingested_at")
    version = lines.select(*SERIES, F.to_date("usage_start").alias("date"), "ingested_at", F.coalesce("cost", F.lit(0)).cast(MONEY).alias("cost"), F.lead("ingested_at").over(versions).alias("replaced_at"))
    change = F.array(
        F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("lines"), F.col("cost").alias("cost")),
        F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("lines"), (-F.col("cost")).cast(MONEY).alias("cost")),
    )
    changes = version.select(*ACCOUNT_DAY, F.explode(change).alias("change")).select(*ACCOUNT_DAY, "change.*").where("at is not null")
    changes = changes.groupBy(*ACCOUNT_DAY, "at").agg(F.sum("lines").alias("lines"), F.sum("cost").cast(MONEY).alias("cost"))
    made = predictions.select(*ACCOUNT_DAY, F.col("emitted_at").alias("at"), "prediction_id")
    day = Window.partitionBy(*ACCOUNT_DAY)
    # The frame takes in everything that happened at the same time.
    until = day.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(MONEY)
    sums = changes.unionByName(made, allowMissingColumns=True).withColumns(
        {
            "known_lines": F.coalesce(F.sum("lines").over(until), F.lit(0)),
            "known_cost": F.coalesce(F.sum("cost").over(until).cast(MONEY), zero),
            "final_lines": F.coalesce(F.sum("lines").over(day), F.lit(0)),
            "final_cost": F.coalesce(F.sum("cost").over(day).cast(MONEY), zero),
        }
    )
    complete = (F.col("known_lines") == F.col("final_lines")) & (F.col("known_cost") == F.col("final_cost"))
    return sums.where("prediction_id is not null").select(
        "prediction_id", *ACCOUNT_DAY, F.col("at").alias("emitted_at"), "known_lines", "known_cost", "final_lines", "final_cost", complete.alias("complete")
    )
