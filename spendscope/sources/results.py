"""Saved results of a detection run, for dashboards and reports.

A run's results lie in one folder: alerts with their nested root causes and
detector quality as JSON lines, daily spend and predictions as CSV. Loading
gives them their types back, so that saving what was loaded changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spendscope.sources import files

log = logging.getLogger(__name__)

ROOT_CAUSES = (
    "array<struct<rank:int,service:string,region:string,actual_cost:double,baseline_cost:double,excess_usd:double,"
    "pct_above_baseline:double,z_score:double,share_of_excess_pct:double>>"
)
#: Format and columns of each result.
RESULTS = {
    "alerts": (
        "json",
        "prediction_id bigint, id string, account_id bigint, provider string, date date, severity string, ensemble_score double, "
        f"actual_cost double, forecast_cost double, pct_above_forecast double, root_causes {ROOT_CAUSES}",
    ),
    "daily_spend": (
        "csv",
        "account_id bigint, provider string, date date, total_cost double, service_count bigint, max_service_cost double, "
        "cost_std double, has_anomaly boolean, anomaly_count bigint",
    ),
    "predictions": (
        "csv",
        "prediction_id bigint, account_id bigint, provider string, date date, emitted_at timestamp_ntz, arrival_ts timestamp_ntz, "
        "total_cost double, arima_forecast double, ensemble_prediction int, ensemble_score double, alert_severity string",
    ),
    "detector_quality": (
        "json",
        "model string, tp bigint, fp bigint, tn bigint, fn bigint, precision double, recall double, f1 double, "
        "fp_rate double, fn_rate double, auc double",
    ),
}


def save_results(results: Mapping[str, DataFrame], folder: str) -> None:
    """Write results under their names into ``folder``, which must not hold them yet."""
    for name, rows in results.items():
        write = files.write_csv if RESULTS[name][0] == "csv" else files.write_json
        write(rows, f"{folder}/{name}")


def load_results(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], list[str]]:
    """All results that ``folder`` holds, and the names of those that are missing."""
    found, missing = {}, []
    for name, (kind, schema) in RESULTS.items():
        path = f"{folder}/{name}"
        try:
            found[name] = files.read_results(spark, path, schema, kind)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no saved %s in %s", name, folder)
            missing.append(name)
    return found, missing
