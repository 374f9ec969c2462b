"""Back-test inputs: plant known incidents on clean service-day costs."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERVICE_DAY = ["account_id", "provider", "service", "date"]

# Services that a planted traffic surge hits by default, one per provider.
SURGE_SERVICES = ["Compute Instances", "Virtual Machines Plus", "Cloud VMs"]
# Cost multipliers of a planted surge on its first, second and third day.
SURGE_PROFILE = [5.2, 4.1, 2.3]
SURGE_TYPE = "simulated_traffic_surge"


def incident_severity(multiplier) -> F.Column:
    """critical above 8, high above 4, else medium."""
    m = F.col(multiplier) if isinstance(multiplier, str) else multiplier
    return F.when(m > 8, "critical").when(m > 4, "high").otherwise("medium")


def overlay_incidents(days: DataFrame, incidents: DataFrame) -> DataFrame:
    """Multiply matching service-day costs by ``multiplier / (1 + 0.4 d)`` per incident.

    An incident covers its provider and service for ``duration_days`` days,
    for its account or, with a NULL account, for every account. Overlapping
    incidents compound. A matched day is labelled from the matching incident
    with the latest start (ties to the largest id). Incidents expand to at
    most five days each, and the two kinds join separately, each on equality.
    """
    per_day = incidents.select(
        "incident_id",
        F.col("account_id").alias("_acct"),
        "provider",
        "service",
        "start_date",
        "multiplier",
        "anomaly_type",
        F.posexplode(F.sequence(F.lit(0), F.col("duration_days") - 1)).alias("_d", "_unused"),
    ).select(
        "incident_id",
        "_acct",
        "provider",
        "service",
        "start_date",
        "multiplier",
        "anomaly_type",
        F.date_add("start_date", F.col("_d")).alias("date"),
        (F.col("multiplier") / (1 + 0.4 * F.col("_d"))).alias("_factor"),
    )
    keys = days.select(*SERVICE_DAY)
    own = per_day.where(F.col("_acct").isNotNull()).withColumnRenamed("_acct", "account_id").join(keys, SERVICE_DAY)
    every = per_day.where(F.col("_acct").isNull()).drop("_acct").join(keys, ["provider", "service", "date"])
    hits = own.unionByName(every)
    effect = hits.groupBy(*SERVICE_DAY).agg(
        F.aggregate(F.collect_list("_factor"), F.lit(1.0), lambda acc, x: acc * x).alias("_factor"),
        F.max_by(F.struct("anomaly_type", "multiplier"), F.struct("start_date", "incident_id")).alias("_label"),
    )
    out = days.join(effect, SERVICE_DAY, "left")
    hit = F.col("_factor").isNotNull()
    return out.select(
        *SERVICE_DAY,
        F.when(hit, F.col("cost") * F.col("_factor")).otherwise(F.col("cost")).alias("cost"),
        F.when(hit, F.lit(True)).otherwise(F.col("is_anomaly")).alias("is_anomaly"),
        F.when(hit, F.col("_label.anomaly_type")).otherwise(F.col("anomaly_type")).alias("anomaly_type"),
        F.when(hit, incident_severity(F.col("_label.multiplier"))).otherwise(F.col("anomaly_severity")).alias(
            "anomaly_severity"
        ),
    )


def overlay_surge(
    days: DataFrame,
    surge_date: datetime.date | str | None = None,
    services: Sequence[str] = SURGE_SERVICES,
    profile: Sequence[float] = SURGE_PROFILE,
) -> DataFrame:
    """Plant a surge on ``services`` for all accounts: the profile's multipliers on successive days.

    The default surge starts 14 days before the last date of the input.
    """
    if surge_date is None:
        last = days.agg(F.max("date")).first()[0]
        surge_date = last - datetime.timedelta(days=14) if last is not None else datetime.date(1970, 1, 1)
    d = F.datediff(F.col("date"), F.lit(str(surge_date)).cast("date"))
    hit = F.col("service").isin(list(services)) & (d >= 0) & (d < len(profile))
    factor = F.element_at(F.array(*[F.lit(float(x)) for x in profile]), (d + 1).cast("int"))
    return days.withColumns(
        {
            "cost": F.when(hit, F.col("cost") * factor).otherwise(F.col("cost")),
            "is_anomaly": F.when(hit, F.lit(True)).otherwise(F.col("is_anomaly")),
            "anomaly_type": F.when(hit, F.lit(SURGE_TYPE)).otherwise(F.col("anomaly_type")),
            "anomaly_severity": F.when(hit, F.lit("critical")).otherwise(F.col("anomaly_severity")),
        }
    )
