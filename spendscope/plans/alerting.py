"""Detector-output jobs: scoring, alerts, findings, routing and evaluation.

These read the prediction feed (and the billing lines for drivers and labels)
and return DataFrames; jobs that keep a stored table (outbox, audit log)
write it under the session's shared storage folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.functions.columns import EPS, round_half_up
from spendscope.operators import alerts as al
from spendscope.operators import attribution, evaluation, scoring
from spendscope.plans import billing
from spendscope.sources import storage
from spendscope.sources.tables import job_folder, read_table

ACCOUNT_DAY = ["account_id", "provider", "date"]
ROOT_CAUSE_FIELDS = [
    "rank",
    "service",
    "region",
    "actual_cost",
    "baseline_cost",
    "excess_usd",
    "pct_above_baseline",
    "z_score",
    "share_of_excess_pct",
]
FINDING_DRIVER_FIELDS = ["rank", "service", "region", "excess_usd", "share_of_excess_pct"]


def predictions_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prediction_feed")


def alerts_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return al.alert_run(predictions_of(spark, base_dir))


# Scoring ---------------------------------------------------------------------------


def rule_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-free score, flag and tier of every distinct spend reading."""
    readings = scoring.distinct_readings(read_table(spark, base_dir, "spend_readings"))
    return scoring.rule_score(readings).select(
        "reading_id",
        "account_id",
        "provider",
        "reading_date",
        "if_score",
        "upper_bound",
        "arima_score",
        "ensemble_score",
        "pct_above_mean",
        "is_anomaly",
        "severity",
    )


def residual_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast residuals scored against each account's residual spread, both directions."""
    return scoring.residual_score(predictions_of(spark, base_dir)).select(
        "prediction_id", "account_id", "provider", "date", "residual", "sigma", "arima_prediction", "arima_score"
    )


def blended_rows(predictions: DataFrame) -> DataFrame:
    """Stand-in detector outputs per scored prediction, blended into one score and flag.

    The feed's own blended score and flag stand in for the forest side, and
    the residual score for the forecast side.
    """
    res = scoring.residual_score(predictions).withColumns(
        {"if_score": F.col("ensemble_score"), "if_prediction": F.col("ensemble_prediction")}
    )
    return scoring.blend_scores(res)


def blend_detector_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted blend of forest-style and forecast-style scores with flag and tier."""
    return blended_rows(predictions_of(spark, base_dir)).select(
        "prediction_id", "if_score", "arima_score", "blended_score", "flagged", "severity"
    )


# Alerts ----------------------------------------------------------------------------


def alert_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raise alerts: log new ones, route them to the outbox, store the summary, and return them all.

    The log and the outbox only take what they don't hold yet, so a rerun adds nothing to them.
    """
    append_alert_log(spark, base_dir)
    route_alerts(spark, base_dir)
    storage.write_snapshot(alert_summary(spark, base_dir), job_folder(spark, "alert_summary", base_dir))
    return alerts_of(spark, base_dir)


def alert_cooldown(spark: SparkSession, base_dir: str, hours: float = al.DEFAULT_COOLDOWN_HOURS) -> DataFrame:
    """Whether each alert candidate is suppressed by its key's cooldown, by event time."""
    cands = al.alert_candidates(predictions_of(spark, base_dir))
    return al.cooldown(cands, hours=hours).select(
        "prediction_id", "account_id", "provider", "severity", "emitted_at", "suppressed"
    )


def generated_alerts(spark: SparkSession, base_dir: str, min_severity: str = "low") -> DataFrame:
    cands = al.alert_fields(al.alert_candidates(predictions_of(spark, base_dir), min_severity=min_severity))
    drivers = billing.drivers_of(spark, base_dir)
    return attribution.attach_drivers(cands, drivers, ROOT_CAUSE_FIELDS, "root_causes")


def generate_alerts(spark: SparkSession, base_dir: str, min_severity: str = "low") -> DataFrame:
    """Flagged predictions at or above a severity as alerts with nested root causes."""
    return generated_alerts(spark, base_dir, min_severity).select(
        "prediction_id",
        "id",
        "account_id",
        "provider",
        "date",
        "severity",
        "ensemble_score",
        "actual_cost",
        "forecast_cost",
        "pct_above_forecast",
        "root_causes",
    )


def alert_message(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readable message of each generated alert, with its driver lines."""
    rows = generated_alerts(spark, base_dir)
    return rows.select("prediction_id", "id", al.alert_message(rows).alias("message"))


def findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged account-days (latest prediction) with excess over forecast and drivers."""
    latest = scoring.latest_prediction(predictions_of(spark, base_dir)).where(F.col("ensemble_prediction") == 1)
    excess = F.col("total_cost") - F.col("arima_forecast")
    rows = latest.select(
        *ACCOUNT_DAY,
        "ensemble_score",
        F.col("total_cost").alias("actual_cost"),
        F.col("arima_forecast").alias("forecast_cost"),
        round_half_up(excess, 2).alias("excess_usd"),
        round_half_up(100 * excess / (F.col("arima_forecast") + EPS), 1).alias("pct_above_forecast"),
    )
    drivers = billing.drivers_of(spark, base_dir)
    return attribution.attach_drivers(rows, drivers, ROOT_CAUSE_FIELDS, "all_drivers")


def ranked_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged account-days ranked by score, with excess over forecast and nested drivers."""
    rows = findings(spark, base_dir)
    narrow = F.transform("all_drivers", lambda d: F.struct(*[d[f].alias(f) for f in FINDING_DRIVER_FIELDS]))
    return rows.select(
        *ACCOUNT_DAY,
        "ensemble_score",
        "actual_cost",
        "forecast_cost",
        "excess_usd",
        "pct_above_forecast",
        narrow.alias("drivers"),
    ).orderBy(F.col("ensemble_score").desc(), "date", "account_id")


def driver_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One readable line per flagged account-day naming the services that drove it."""
    rows = findings(spark, base_dir)
    return rows.select(*ACCOUNT_DAY, attribution.driver_summary(F.col("all_drivers")).alias("summary"))


OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


def deliver_to_outbox(routed: DataFrame, outbox_dir: str) -> None:
    """Append routed rows whose (prediction_id, channel) the outbox does not hold yet."""
    spark = routed.sparkSession
    existing = storage.read_batches(spark, outbox_dir, OUTBOX_SCHEMA)
    fresh = routed if existing is None else routed.join(
        existing.select("prediction_id", "channel"), ["prediction_id", "channel"], "left_anti"
    )
    fresh = fresh.cache()
    if fresh.take(1):
        storage.append_batch(fresh, outbox_dir)
    fresh.unpersist()


def route_alerts(spark: SparkSession, base_dir: str, policy: str = "default") -> DataFrame:
    """Route each active alert to the channels of a policy, appending new pairs to the outbox."""
    routed = al.route_alerts(alerts_of(spark, base_dir), read_table(spark, base_dir, "alert_policies"), policy)
    deliver_to_outbox(routed, job_folder(spark, f"outbox_{policy}", base_dir))
    return routed


def alert_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One digest of the active high and critical alerts, or no row when there are none."""
    return al.alert_digest(alerts_of(spark, base_dir))


def alert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of all alerts: counts, maps by severity and provider, statistics."""
    return al.alert_summary(alerts_of(spark, base_dir))


def severity_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per severity with whole-number percentages, most severe first."""
    return al.severity_share(alerts_of(spark, base_dir))


def top_alerts(spark: SparkSession, base_dir: str, provider=None, severity=None, limit: int = 20) -> DataFrame:
    """The highest-scoring alerts, suppressed ones included."""
    return al.top_alerts(alerts_of(spark, base_dir), provider, severity, limit)


def top_anomalies(
    spark: SparkSession, base_dir: str, provider=None, severity=None, start_date=None, end_date=None, limit: int = 50
) -> DataFrame:
    """The highest-scoring flagged predictions."""
    return al.top_anomalies(predictions_of(spark, base_dir), provider, severity, start_date, end_date, limit)


# Evaluation ------------------------------------------------------------------------


def labelled_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest prediction of each account-day that also has billing, with its label."""
    latest = scoring.latest_prediction(predictions_of(spark, base_dir))
    labels = billing.daily_of(spark, base_dir).select(*ACCOUNT_DAY, F.col("has_anomaly").alias("label"))
    return latest.join(labels, ACCOUNT_DAY, "inner")


def detection_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, rates and AUC of the feed's detections, per provider and overall."""
    pairs = labelled_pairs(spark, base_dir).select(
        "provider", "label", F.col("ensemble_prediction").alias("flag"), F.col("ensemble_score").alias("score")
    )
    return evaluation.detection_metrics(pairs).select(
        "provider", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "fp_rate", "fn_rate", "auc"
    )


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC per provider and overall from a bounded score histogram."""
    pairs = labelled_pairs(spark, base_dir).select("provider", "label", F.col("ensemble_score").alias("score"))
    return evaluation.approx_roc_auc(evaluation.with_overall(pairs, "provider"), ["provider"]).select(
        "provider", "positives", "negatives", "auc"
    )


def scored_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both detectors' scores of each account-day's latest prediction, with the label from its billing."""
    preds = predictions_of(spark, base_dir)
    latest = scoring.latest_prediction(preds).select("prediction_id")
    blended = blended_rows(preds).join(latest, "prediction_id", "left_semi")
    labels = billing.daily_of(spark, base_dir).select(*ACCOUNT_DAY, F.col("has_anomaly").alias("label"))
    return blended.join(labels, ACCOUNT_DAY, "inner")


def tune_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detection quality of the blended score for every weight and threshold, with the best setting marked."""
    return evaluation.ensemble_grid(scored_pairs(spark, base_dir))


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per detector (forest, forecast, ensemble) with quality metrics against labels."""
    pairs = scored_pairs(spark, base_dir)
    models = F.explode(
        F.array(
            F.struct(F.lit("forest").alias("model"), F.col("if_prediction").alias("flag"), F.col("if_score").alias("score")),
            F.struct(F.lit("forecast").alias("model"), F.col("arima_prediction").alias("flag"), F.col("arima_score").alias("score")),
            F.struct(F.lit("ensemble").alias("model"), F.col("flagged").alias("flag"), F.col("blended_score").alias("score")),
        )
    )
    stacked = pairs.select("label", models.alias("m")).select(
        "label",
        "m.model",
        F.coalesce(F.col("m.flag"), F.lit(0)).alias("flag"),
        F.coalesce(F.col("m.score"), F.lit(0.0)).alias("score"),
    )
    conf = evaluation.confusion_metrics(stacked, ["model"])
    auc = evaluation.roc_auc(stacked, ["model"]).select("model", round_half_up("auc", 4).alias("auc"))
    return conf.join(auc, "model", "left").select(
        "model", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "fp_rate", "fn_rate",
        F.coalesce("auc", F.lit(0.0)).alias("auc"),
    )


# Views beside the billing ----------------------------------------------------------


def actual_vs_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account-day's actual spend beside the latest forecast, band, label and flag."""
    latest = scoring.latest_prediction(predictions_of(spark, base_dir)).select(
        *ACCOUNT_DAY, "arima_forecast", "ensemble_prediction"
    )
    daily = billing.daily_of(spark, base_dir).select(*ACCOUNT_DAY, "total_cost", "has_anomaly")
    f = F.col("arima_forecast")
    return daily.join(latest, ACCOUNT_DAY, "left").select(
        *ACCOUNT_DAY,
        "total_cost",
        f.alias("forecast"),
        F.when(f.isNotNull(), F.greatest(F.lit(0.0), 0.85 * f)).alias("lower_band"),
        (1.15 * f).alias("upper_band"),
        "has_anomaly",
        (F.col("ensemble_prediction") == 1).alias("detected"),
    )


def incident_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost, forecast band, detection and severity on each day of each known incident.

    An incident without an account covers every account of its provider; the
    two kinds are joined separately, each as an equi-join.
    """
    incidents = read_table(spark, base_dir, "incidents")
    days = incidents.select(
        "incident_id",
        F.col("account_id").alias("_acct"),
        "provider",
        F.explode(F.sequence("start_date", F.date_add("start_date", F.col("duration_days") - 1))).alias("date"),
    )
    daily = billing.daily_of(spark, base_dir).select(*ACCOUNT_DAY, "total_cost", "has_anomaly")
    one = days.where(F.col("_acct").isNotNull()).withColumnRenamed("_acct", "account_id").join(daily, ACCOUNT_DAY)
    every = days.where(F.col("_acct").isNull()).drop("_acct").join(daily, ["provider", "date"])
    hit = one.unionByName(every)
    latest = scoring.latest_prediction(predictions_of(spark, base_dir)).select(
        *ACCOUNT_DAY, "arima_forecast", "ensemble_prediction", "alert_severity"
    )
    f = F.col("arima_forecast")
    return hit.join(latest, ACCOUNT_DAY, "left").select(
        "incident_id",
        *ACCOUNT_DAY,
        "total_cost",
        f.alias("forecast"),
        (0.85 * f).alias("band_low"),
        (1.15 * f).alias("band_high"),
        (F.col("ensemble_prediction") == 1).alias("detected"),
        F.col("alert_severity").alias("severity"),
        "has_anomaly",
    )


# Audit log -------------------------------------------------------------------------

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("prediction_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("severity", T.StringType()),
        T.StructField("suppressed", T.BooleanType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


def append_to_log(alerts: DataFrame, log_dir: str, high: str | None = None) -> int:
    """Append the first alert of each id not yet in the log (arrival order). Returns rows added."""
    spark = alerts.sparkSession
    first = alerts.groupBy("id").agg(
        F.min_by(
            F.struct(*[c for c in LOG_SCHEMA.fieldNames() if c != "id"]), F.struct("logged_at", "prediction_id")
        ).alias("_a")
    ).select("id", "_a.*")
    existing = storage.read_batches(spark, log_dir, LOG_SCHEMA)
    fresh = first if existing is None else first.join(existing.select("id"), "id", "left_anti")
    fresh = fresh.select(*LOG_SCHEMA.fieldNames()).cache()
    n = fresh.count()
    if n or high:
        storage.append_batch(fresh, log_dir, high=high)
    fresh.unpersist()
    return n


def _ntz(value: datetime.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def append_alert_log(spark: SparkSession, base_dir: str, batch_days: int | None = None) -> DataFrame:
    """Keep an audit log of alerts, appending ids not yet logged, in arrival order.

    Each run appends, as one batch, the alerts that arrived from the log's
    last committed arrival time on (others may share that very time); ``batch_days`` splits a backfill into
    windows of that many days. Ids already logged are skipped, so reruns and
    restarts change nothing.
    """
    preds = predictions_of(spark, base_dir).select("prediction_id", "arrival_ts")
    alerts = alerts_of(spark, base_dir).join(preds, "prediction_id").withColumnRenamed("arrival_ts", "logged_at")
    log_dir = job_folder(spark, "alert_log", base_dir)
    mark = storage.high_watermark(spark, log_dir)
    if mark is not None:
        alerts = alerts.where(F.col("logged_at") >= _ntz(datetime.datetime.fromisoformat(mark)))
    # The arrival bounds and every window filter the same alerts; compute them
    # once (a lost block is recomputed from lineage).
    alerts = alerts.persist()
    bounds = alerts.agg(F.min("logged_at").alias("lo"), F.max("logged_at").alias("hi")).first()
    if bounds["lo"] is not None:
        step = datetime.timedelta(days=batch_days) if batch_days else bounds["hi"] - bounds["lo"]
        start = bounds["lo"]
        while start <= bounds["hi"]:
            end = min(start + step, bounds["hi"])
            last = end >= bounds["hi"]
            upper = (F.col("logged_at") <= _ntz(end)) if last else (F.col("logged_at") < _ntz(end))
            batch = alerts.where((F.col("logged_at") >= _ntz(start)) & upper)
            high = end.isoformat(sep=" ")
            append_to_log(batch, log_dir, high=high if last and high != mark else None)
            if last:
                break
            start = end
    alerts.unpersist()
    log = storage.read_batches(spark, log_dir, LOG_SCHEMA)
    return log if log is not None else storage.empty_like(spark, LOG_SCHEMA)
