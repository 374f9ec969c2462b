"""Model jobs and end-to-end runs: forests, stationarity, seasonal forecasts, back-tests.

Series are accounts (``account_id``, ``provider``). Models are fitted per
series on the executors and kept as model tables; scoring co-groups rows with
their series' model. The end-to-end runs chain these with the billing,
attribution and alerting operators.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.columns import EPS, round_half_up
from spendscope.operators import alerts as al
from spendscope.operators import attribution, daily, evaluation, features, forest, reports, scoring, servicedays, splits, timeseries
from spendscope.plans import billing
from spendscope.plans.routine import stored_models
from spendscope.sources import files, storage
from spendscope.sources.tables import job_folder, read_table

SERIES = ["account_id", "provider"]
ACCOUNT_DAY = ["account_id", "provider", "date"]
#: About how many service-days a task holds while it computes all features of their series.
SERVICE_DAYS_IN_TASK = 100_000


def prepared(spark: SparkSession, base_dir: str, train_cut: float = 0.70, val_cut: float = 0.85):
    """Clean service-days, and the daily bands with the part of the time split that each day belongs to."""
    clean = billing.shared_clean_days(spark, base_dir)
    return clean, shared_bands(spark, base_dir, clean, splits.temporal_split(clean, train_cut, val_cut))


def shared_bands(spark: SparkSession, base_dir: str, clean: DataFrame, split: DataFrame) -> DataFrame:
    """Daily bands with their ``split``, written once.

    Fitting and scoring both detectors reads them on five branches, each of
    which would otherwise compute all rolling statistics again.
    """
    bands = daily.sigma_bands(daily.daily_aggregates(clean)).join(split, "date", "left")
    return spark.read.parquet(storage.write_snapshot(bands, job_folder(spark, "daily_bands", base_dir)))


def _train_vectors(bands: DataFrame) -> DataFrame:
    return features.daily_feature_vectors(bands.where(F.col("split") == "train"))


def _train_series(bands: DataFrame) -> DataFrame:
    return daily.densify_daily(bands.where(F.col("split") == "train").select(*ACCOUNT_DAY, "total_cost"))


# Models ------------------------------------------------------------------------------


def forest_models(spark: SparkSession, base_dir: str, bands: DataFrame | None = None) -> DataFrame:
    if bands is None:
        _, bands = prepared(spark, base_dir)
    return forest.fit_forests(_train_vectors(bands))


def forest_fit(spark: SparkSession, base_dir: str, bands: DataFrame | None = None) -> DataFrame:
    """Fit one isolation forest per account on its training days; store the model table.

    Returns one summary row per model; the trees themselves are in the stored
    table (one row per account, its nodes packed as bytes). ``bands`` are those
    of ``prepared``, for callers that fit several kinds of models on them.
    """
    models = forest_models(spark, base_dir, bands)
    path = storage.write_snapshot(models, job_folder(spark, "forests", base_dir))
    stored = spark.read.parquet(path)
    return stored.select(
        *SERIES,
        "n_train",
        "n_features",
        "psi",
        "n_trees",
        "depth_limit",
        "offset",
        "score_min",
        "score_max",
        (F.length("features") / 2).cast("int").alias("nodes"),
    )


def forest_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every account-day's feature vector with its account's stored forest."""
    models = stored_models(spark, base_dir, "forests")
    return forest.score_forests(features.daily_feature_vectors(billing.bands_of(spark, base_dir)), models)


def stationarity_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """ADF test of each account's densified training series; decides the differencing."""
    _, bands = prepared(spark, base_dir)
    return timeseries.stationarity(_train_series(bands))


def sarima_models(spark: SparkSession, base_dir: str, bands: DataFrame | None = None) -> DataFrame:
    if bands is None:
        _, bands = prepared(spark, base_dir)
    return timeseries.fit_models(_train_series(bands))


def sarima_fit(spark: SparkSession, base_dir: str, bands: DataFrame | None = None) -> DataFrame:
    """Fit SARIMA(2,d,2)(1,0,1,7) per account with fallbacks; store and return the model table."""
    models = sarima_models(spark, base_dir, bands)
    path = storage.write_snapshot(models, job_folder(spark, "sarima_models", base_dir))
    return spark.read.parquet(path)


def _forecast_rows(bands: DataFrame, warm_up: str | None, scored: str) -> DataFrame:
    parts = [scored] + ([warm_up] if warm_up else [])
    return bands.where(F.col("split").isin(parts)).select(
        *ACCOUNT_DAY, "total_cost", (F.col("split") == scored).alias("scored")
    )


def rolling_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-step forecasts for the test days, the validation days only advancing the state."""
    _, bands = prepared(spark, base_dir)
    models = sarima_models(spark, base_dir, bands)
    return timeseries.rolling_forecast(_forecast_rows(bands, "val", "test"), models)


# End-to-end runs --------------------------------------------------------------------------


def _combine(forecasts: DataFrame, forest_scores: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Forecast rows with the forest columns of the same account-day, blended and tiered."""
    both = forecasts.join(
        forest_scores.select(*ACCOUNT_DAY, "if_prediction", "if_score", "if_confidence"), ACCOUNT_DAY, "left"
    ).withColumns(
        {
            "if_prediction": F.coalesce("if_prediction", F.lit(0)),
            "if_score": F.coalesce("if_score", F.lit(0.0)),
        }
    )
    blended = scoring.blend_scores(both).withColumnsRenamed(
        {"blended_score": "ensemble_score", "flagged": "ensemble_prediction", "severity": "alert_severity"}
    )
    if labels is not None:
        blended = blended.join(labels, ACCOUNT_DAY, "left")
    return blended


def detect(bands: DataFrame, train: str, warm_up: str | None, scored: str) -> DataFrame:
    """Fit both detectors on the days of one part of ``split``, and score and blend those of another.

    The days of ``warm_up`` only advance the forecasts.
    """
    train_bands = bands.withColumn("split", F.when(F.col("split") == train, "train").otherwise(F.col("split")))
    forests = forest.fit_forests(_train_vectors(train_bands))
    scored_vectors = features.daily_feature_vectors(bands.where(F.col("split") == scored))
    forest_scores = forest.score_forests(scored_vectors, forests)
    models = timeseries.fit_models(_train_series(train_bands))
    forecasts = timeseries.rolling_forecast(_forecast_rows(bands, warm_up, scored), models)
    labels = bands.select(*ACCOUNT_DAY, "has_anomaly")
    return _combine(forecasts, forest_scores, labels)


def backtest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    _, bands = prepared(spark, base_dir)
    return detect(bands, "train", "val", "test")


def backtest_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled back-test: fit on training days, score test days, blend, evaluate, alert.

    Stores the test-day predictions, the alerts with cooldown and an outbox of
    the default routing policy; returns one quality row per detector.
    """
    folder = job_folder(spark, "backtest", base_dir)
    preds = backtest_predictions(spark, base_dir)
    path = storage.write_snapshot(preds, f"{folder}/predictions")
    preds = spark.read.parquet(path)
    alerts = al.alert_fields(
        al.alert_candidates(
            preds.withColumn("emitted_at", F.col("date").cast("timestamp_ntz")).withColumn(
                "prediction_id", F.xxhash64("account_id", "provider", "date")
            )
        )
    )
    alerts = al.cooldown(alerts)
    storage.write_snapshot(alerts, f"{folder}/alerts")
    routed = al.route_alerts(alerts, read_table(spark, base_dir, "alert_policies"))
    storage.write_snapshot(routed, f"{folder}/outbox")
    stacked = preds.select(
        F.col("has_anomaly").alias("label"),
        F.explode(
            F.array(
                F.struct(F.lit("forest").alias("model"), F.col("if_prediction").alias("flag"), F.col("if_score").alias("score")),
                F.struct(F.lit("forecast").alias("model"), F.col("arima_prediction").alias("flag"), F.col("arima_score").alias("score")),
                F.struct(F.lit("ensemble").alias("model"), F.col("ensemble_prediction").alias("flag"), F.col("ensemble_score").alias("score")),
            )
        ).alias("m"),
    ).select("label", "m.model", F.coalesce("m.flag", F.lit(0)).alias("flag"), F.coalesce("m.score", F.lit(0.0)).alias("score"))
    conf = evaluation.confusion_metrics(stacked, ["model"])
    auc = evaluation.roc_auc(stacked, ["model"]).select("model", round_half_up("auc", 4).alias("auc"))
    metrics = conf.join(auc, "model", "left")
    # The quality figures of each run are also kept as JSON lines for reports and dashboards.
    files.write_json(metrics, storage.new_folder(f"{folder}/metrics", "json"))
    return metrics


def analyze_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-free analysis: train on older days, score the recent window, explain flagged days."""
    clean = billing.shared_clean_days(spark, base_dir)
    bands = shared_bands(spark, base_dir, clean, splits.recent_window_split(clean))
    preds = detect(bands, "train", None, "detect")
    flagged = preds.where(F.col("ensemble_prediction") == 1)
    excess = F.col("total_cost") - F.col("arima_forecast")
    rows = flagged.select(
        *ACCOUNT_DAY,
        F.col("alert_severity").alias("severity"),
        round_half_up("ensemble_score", 4).alias("ensemble_score"),
        round_half_up("total_cost", 2).alias("actual_cost"),
        round_half_up("arima_forecast", 2).alias("forecast_cost"),
        round_half_up(excess, 2).alias("excess_usd"),
        round_half_up(100 * excess / (F.col("arima_forecast") + EPS), 1).alias("pct_above_forecast"),
    )
    window = bands.where(F.col("split") == "detect").agg(F.min("date"), F.max("date")).first()
    drivers = attribution.spike_drivers_between(clean, *window)
    fields = ["rank", "service", "region", "actual_cost", "baseline_cost", "excess_usd", "pct_above_baseline", "z_score", "share_of_excess_pct"]
    return attribution.attach_drivers(rows, drivers, fields, "root_causes").orderBy(
        F.col("ensemble_score").desc(), "date", "account_id"
    )


def service_features(clean: DataFrame) -> DataFrame:
    """All descriptive features of clean service-days.

    A task sorts its rows several times over, so tasks grow in number with the
    billing, not in size.
    """
    tasks = max(clean.sparkSession.sparkContext.defaultParallelism, math.ceil(clean.count() / SERVICE_DAYS_IN_TASK))
    shares = features.service_share(features.calendar_features(clean.repartition(tasks, *ACCOUNT_DAY)))
    series = shares.repartition(tasks, *servicedays.SERIES)
    return features.cost_percentile(features.month_to_date_cost(features.lag_growth(features.service_rolling_stats(series))))


def prepare_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean service-days, service features, daily bands and a 70/10/20 split, saved as tables.

    Returns the daily table with its split; the service features and the
    daily table are stored under the job's folder.
    """
    clean, bands = prepared(spark, base_dir, 0.70, 0.80)
    folder = job_folder(spark, "prepared", base_dir)
    storage.write_snapshot(service_features(clean), f"{folder}/service_features", partition_by=["provider"])
    path = storage.write_snapshot(bands, f"{folder}/daily", partition_by=["split"])
    return spark.read.parquet(path)


def spend_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periodic spend report as one long table of (section, item, metric, value, text).

    Sections: monthly spend by provider, recent months, alert severity shares,
    top alerts, detector comparison and the data profile.
    """
    from spendscope.plans import alerting

    days = billing.shared_service_days(spark, base_dir)
    pivot = reports.monthly_spend_pivot(reports.monthly_spend(daily.daily_aggregates(servicedays.impute_and_floor_cost(days))))

    def long(df: DataFrame, section: str, item: str, metrics: list[str], text: str | None = None) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            F.col(item).cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("e"),
            (F.col(text).cast("string") if text else F.lit(None).cast("string")).alias("text"),
        ).select("section", "item", "e.metric", "e.value", "text")

    alerts = al.alert_run(read_table(spark, base_dir, "prediction_feed"))
    profile = reports.dataset_profile(days, splits.temporal_split(days, 0.70, 0.85))
    parts = [
        long(pivot, "monthly_spend", "month", ["AWS", "Azure", "GCP", "total"]),
        long(reports.recent_months(pivot), "recent_months", "month", ["AWS", "Azure", "GCP", "total"]),
        long(al.severity_share(alerts), "severity_share", "severity", ["alerts", "pct"]),
        long(al.top_alerts(alerts, limit=10), "top_alerts", "id", ["ensemble_score", "actual_cost", "forecast_cost", "pct_above_forecast"], "severity"),
        long(alerting.compare_models(spark, base_dir), "model_comparison", "model", ["precision", "recall", "f1", "auc", "tp", "fp", "tn", "fn"]),
        long(profile.withColumn("item", F.lit("billing")), "data_profile", "item", ["records", "accounts", "days", "anomalies", "anomaly_rate_pct", "total_cost", "train_days", "val_days", "test_days"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def findings_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the label-free analysis of the recent window.

    Days analysed and trained on, the window's length, first and last day, the
    providers, the flagged account-days, their total positive excess over forecast and the
    spend of the window.
    """
    clean = billing.shared_clean_days(spark, base_dir)
    split = splits.recent_window_split(clean)
    bands = shared_bands(spark, base_dir, clean, split)
    preds = detect(bands, "train", None, "detect")
    # Several one-row aggregates read the predictions; write them once.
    path = storage.write_snapshot(preds, job_folder(spark, "recent_window_predictions", base_dir))
    preds = spark.read.parquet(path)
    flagged = preds.where(F.col("ensemble_prediction") == 1).agg(
        F.count(F.lit(1)).alias("flagged_account_days"),
        F.coalesce(
            F.sum(F.greatest(F.lit(0.0), round_half_up(F.col("total_cost") - F.col("arima_forecast"), 2))), F.lit(0.0)
        ).alias("total_excess_usd"),
    )
    window = bands.where(F.col("split") == "detect").agg(
        F.count_distinct("date").alias("days_analyzed"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sort_array(F.collect_set("provider")).alias("providers"),
        F.sum("total_cost").alias("window_cost"),
    )
    trained = split.agg(F.count_if(F.col("split") == "train").alias("training_days"))
    sizes = trained.first()
    f = flagged.first()
    return window.select(
        "days_analyzed",
        F.lit(sizes["training_days"]).cast("bigint").alias("training_days"),
        F.col("days_analyzed").alias("window_days"),
        "first_date",
        "last_date",
        "providers",
        F.lit(f["flagged_account_days"]).cast("bigint").alias("flagged_account_days"),
        F.lit(f["total_excess_usd"]).cast("double").alias("total_excess_usd"),
        round_half_up("window_cost", 2).alias("window_cost"),
    )


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row summary of the labelled back-test: cost monitored, scored days, detections, quality."""
    # Several one-row aggregates read the predictions; write them once.
    path = storage.write_snapshot(backtest_predictions(spark, base_dir), job_folder(spark, "backtest_predictions", base_dir))
    preds = spark.read.parquet(path)
    alerts = al.alert_candidates(preds.withColumn("emitted_at", F.col("date").cast("timestamp_ntz")))
    pairs = preds.select(
        F.lit("ensemble").alias("model"),
        F.col("has_anomaly").alias("label"),
        F.col("ensemble_prediction").alias("flag"),
        F.col("ensemble_score").alias("score"),
    )
    quality = evaluation.confusion_metrics(pairs, ["model"]).join(evaluation.roc_auc(pairs, ["model"]), "model").first()
    counts = preds.agg(
        round_half_up(F.sum("total_cost"), 2).alias("total_cost_monitored"),
        F.count(F.lit(1)).alias("total_days_analyzed"),
        F.count_if(F.col("ensemble_prediction") == 1).alias("anomalies_detected"),
    )
    return counts.select(
        "total_cost_monitored",
        "total_days_analyzed",
        "anomalies_detected",
        F.lit(alerts.count()).cast("bigint").alias("alerts_generated"),
        F.lit(quality["fp"]).cast("bigint").alias("false_positives"),
        F.lit(quality["f1"]).cast("double").alias("f1"),
        round_half_up(F.lit(quality["auc"]), 4).alias("auc"),
    )
