"""Jobs that follow up on detections: incidents to handle once, and days that were scored too early."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import incidents
from spendscope.plans.alerting import predictions_of, ranked_findings
from spendscope.sources.tables import read_table


def spend_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged account-days that follow one another as one incident, with its length, excess and main service."""
    return incidents.spend_incidents(ranked_findings(spark, base_dir))


def prediction_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each prediction's day had been billed when it was made."""
    return incidents.prediction_completeness(predictions_of(spark, base_dir), read_table(spark, base_dir, "billing_lines"))
