"""Operators on small hand-built rows, including odd ones (NULLs, ties, gaps, credits).

All rows below are made up for the tests.
"""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendscope.functions.columns import round_half_up
from spendscope.operators import alerts as al
from spendscope.operators import daily, evaluation, features, overlays, reports, scoring, servicedays, splits
from spendscope.operators import grouping
from spendscope.plans import detection

D0 = dt.date(2024, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def series(spark, costs, service="Compute", account=1, provider="AWS", extra=None):
    rows = [(account, provider, service, day(i), c) for i, c in enumerate(costs)]
    return spark.createDataFrame(rows, "account_id bigint, provider string, service string, date date, cost double")


def test_round_half_up_is_the_shared_formula(spark):
    # floor(x * 100 + 0.5) / 100 on the stored double: 1.005 is held as 1.00499..., so it gives 1.0.
    df = spark.createDataFrame([(2.675,), (0.125,), (1.005,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    assert got[:3] == [2.68, 0.13, 1.0] and got[3] == -2.5 and got[4] is None


def test_impute_then_floor(spark):
    days = series(spark, [None, 10.0, None, -4.0, 30.0]).withColumn("is_anomaly", F.lit(False))
    got = [r.cost for r in servicedays.impute_and_floor_cost(days).orderBy("date").collect()]
    assert got == [10.0, 10.0, 10.0, 0.0, 30.0]


def test_leading_nulls_take_median_and_empty_series_stays_null(spark):
    a = series(spark, [None, None, 1.0, 2.0, 3.0, 10.0])
    b = series(spark, [None, None], service="Empty")
    got = servicedays.impute_and_floor_cost(a.unionByName(b)).orderBy("service", "date").collect()
    assert [r.cost for r in got if r.service == "Compute"][:2] == [2.5, 2.5]
    assert all(r.cost is None for r in got if r.service == "Empty")


def test_temporal_split_sizes(spark):
    dates = spark.createDataFrame([(day(i),) for i in range(547)], "date date")
    sizes = {r.split: r["count"] for r in splits.temporal_split(dates, 0.70, 0.85).groupBy("split").count().collect()}
    assert sizes == {"train": 383, "val": 82, "test": 82}
    sizes = {r.split: r["count"] for r in splits.temporal_split(dates, 0.70, 0.80).groupBy("split").count().collect()}
    assert sizes == {"train": 383, "val": 55, "test": 109}


@pytest.mark.parametrize("n,window", [(60, 15), (100, 25), (547, 45)])
def test_recent_window(spark, n, window):
    dates = spark.createDataFrame([(day(i),) for i in range(n)], "date date")
    got = splits.recent_window_split(dates).where("split = 'detect'").count()
    assert got == window


def test_too_little_history_fails(spark):
    dates = spark.createDataFrame([(day(i),) for i in range(59)], "date date")
    with pytest.raises(splits.InsufficientHistory):
        splits.recent_window_split(dates)


def test_cost_percentile_ties_share_average_rank(spark):
    days = series(spark, [10.0, 20.0, 20.0, 40.0, None])
    got = [r.cost_percentile for r in features.cost_percentile(days).orderBy("date").collect()]
    assert got == [0.25, 0.625, 0.625, 1.0, None]


def test_sigma_band_z_score_stays_below_bound(spark):
    d = spark.createDataFrame(
        [(1, "AWS", day(i), c) for i, c in enumerate([100.0] * 6 + [1000.0])],
        "account_id bigint, provider string, date date, total_cost double",
    )
    z = daily.sigma_bands(d).orderBy(F.col("date").desc()).first().z_score
    assert round(z, 4) == 2.2678 and z < 6 / math.sqrt(7)


def test_overlay_compounds_and_labels(spark):
    days = series(spark, [100.0, 100.0, 100.0, None]).withColumns(
        {"is_anomaly": F.lit(False), "anomaly_type": F.lit(None).cast("string"), "anomaly_severity": F.lit(None).cast("string")}
    )
    incidents = spark.createDataFrame(
        [(1, None, "AWS", "Compute", D0, 4, 7.0, "runaway_job")],
        "incident_id bigint, account_id bigint, provider string, service string, start_date date, "
        "duration_days int, multiplier double, anomaly_type string",
    )
    got = overlays.overlay_incidents(days, incidents).orderBy("date").collect()
    assert [round(r.cost, 2) if r.cost is not None else None for r in got] == [700.0, 500.0, 388.89, None]
    assert {r.anomaly_severity for r in got} == {"high"} and all(r.is_anomaly for r in got)


def test_blend_flag_on_agreement_widens(spark):
    df = spark.createDataFrame([(0.5, 0.5, 1, 1)], "if_score double, arima_score double, if_prediction int, arima_prediction int")
    on = scoring.blend_scores(df).first()
    off = scoring.blend_scores(df, flag_on_agreement=False).first()
    assert on.blended_score == 0.5 and on.severity == "low" and on.flagged == 1 and off.flagged == 0


def test_exact_auc_counts_ties_half(spark):
    pairs = spark.createDataFrame(
        [("m", False, 0.1), ("m", False, 0.5), ("m", True, 0.5), ("m", True, 0.9)], "g string, label boolean, score double"
    )
    assert evaluation.roc_auc(pairs, ["g"]).first().auc == 0.875


def test_auc_with_one_class_is_zero(spark):
    pairs = spark.createDataFrame([("m", True, 0.1), ("m", True, 0.4)], "g string, label boolean, score double")
    assert evaluation.roc_auc(pairs, ["g"]).first().auc == 0.0


def test_confusion_rates(spark):
    rows = [("m", True, 1)] * 11 + [("m", False, 1)] * 26 + [("m", False, 0)] * 207 + [("m", True, 0)] * 2
    m = evaluation.confusion_metrics(spark.createDataFrame(rows, "g string, label boolean, flag int"), ["g"]).first()
    assert (m.precision, m.recall, m.f1, m.fp_rate, m.fn_rate) == (0.2973, 0.8462, 0.44, 0.1116, 0.1538)


def test_cooldown_sequence(spark):
    base = dt.datetime(2024, 5, 1)
    rows = [(i, 1, "AWS", "high", base + dt.timedelta(hours=h)) for i, h in enumerate([0, 3, 4, 7, 9])]
    df = spark.createDataFrame(rows, "prediction_id bigint, account_id bigint, provider string, severity string, emitted_at timestamp_ntz")
    got = [r.suppressed for r in al.cooldown(df).orderBy("prediction_id").collect()]
    assert got == [False, True, False, True, False]


def test_cooldown_runs_split_at_long_gaps(spark):
    base = dt.datetime(2024, 5, 1)
    hours = [0, 1, 2, 3, 4, 5, 20, 21, 24.5, 25]
    rows = [(i, 1, "AWS", "low", base + dt.timedelta(hours=h)) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "prediction_id bigint, account_id bigint, provider string, severity string, emitted_at timestamp_ntz")
    got = [r.suppressed for r in al.cooldown(df).orderBy("prediction_id").collect()]
    assert got == [False, True, True, True, False, True, False, True, False, True]


def test_rule_score_example(spark):
    df = spark.createDataFrame(
        [(7500.0, 3100.0, 280.0, 15.8), (100.0, None, None, None)],
        "total_cost double, rolling_mean_7d double, rolling_std_7d double, z_score double",
    )
    a, b = scoring.rule_score(df).collect()
    assert (a.if_score, a.upper_bound, a.arima_score, a.ensemble_score, a.pct_above_mean) == (0.79, 3800.0, 0.9737, 0.891, 141.9)
    assert a.is_anomaly and a.severity == "HIGH"
    assert (b.if_score, b.upper_bound, b.arima_score, b.is_anomaly, b.severity) == (0.0, None, 0.0, False, "NONE")


def _mock_predictions(spark):
    # Ten made-up detector outputs: five AWS days, then five GCP days, forecast 1150.
    costs = [1100, 1220, 4800, 950, 1000, 870, 1050, 1180, 5200, 990]
    rows = []
    for i, c in enumerate(costs):
        provider = "AWS" if i < 5 else "GCP"
        flagged = c in (4800, 5200)
        rows.append(
            (i + 1, 7, provider, dt.date(2024, 5, 1) + dt.timedelta(days=i), dt.datetime(2024, 5, 2) + dt.timedelta(days=i),
             float(c), 1150.0, int(flagged), 0.88 if c == 4800 else (0.91 if c == 5200 else 0.3),
             "critical" if flagged else "none")
        )
    return spark.createDataFrame(
        rows,
        "prediction_id bigint, account_id bigint, provider string, date date, emitted_at timestamp_ntz, total_cost double, "
        "arima_forecast double, ensemble_prediction int, ensemble_score double, alert_severity string",
    )


def test_alerts_and_summary_of_mock_predictions(spark):
    alerts = al.alert_run(_mock_predictions(spark))
    got = {r.id: r.pct_above_forecast for r in alerts.collect()}
    assert got == {"7_AWS_2024-05-03_critical": 317.4, "7_GCP_2024-05-09_critical": 352.2}
    s = al.alert_summary(alerts).first()
    assert (s.total, s.active, s.mean_pct_above, s.max_pct_above, s.mean_score) == (2, 2, 334.8, 352.2, 0.895)
    assert s.by_severity == {"critical": 2} and s.by_provider == {"AWS": 1, "GCP": 1}


def test_alert_summary_of_no_alerts(spark):
    alerts = al.alert_run(_mock_predictions(spark).where("ensemble_prediction = 0"))
    s = al.alert_summary(alerts).first()
    assert (s.total, s.suppressed, s.active, s.by_severity, s.mean_score) == (0, 0, 0, {}, None)


def test_digest_and_message(spark):
    alerts = al.alert_run(_mock_predictions(spark))
    d = al.alert_digest(alerts).first()
    assert d.alerts == 2 and d.subject == "🚨 Cloud Cost Alert — 2 anomalies detected"
    assert "Actual: $4,800.00 | Forecast: $1,150.00" in d.body and "Deviation: +317.4% vs expected" in d.body
    assert al.alert_digest(alerts.where("severity = 'low'")).count() == 0


def test_message_driver_lines(spark):
    rc = "array<struct<rank:int,service:string,region:string,actual_cost:double,baseline_cost:double,excess_usd:double,pct_above_baseline:double,z_score:double,share_of_excess_pct:double>>"
    df = spark.createDataFrame(
        [("high", "AWS", 7, D0, 4800.0, 1150.0, 317.4, [(1, "Compute", "us-east", 3500.5, 1000.0, 2500.5, 250.05, 9.1, 80.5)])],
        f"severity string, provider string, account_id bigint, date date, actual_cost double, forecast_cost double, "
        f"pct_above_forecast double, root_causes {rc}",
    )
    msg = df.select(al.alert_message(df).alias("m")).first().m
    assert msg.splitlines() == [
        "⚠️ [HIGH] Cloud cost anomaly detected",
        "Provider: AWS | Account: 7 | Date: 2024-01-01",
        "Actual: $4,800.00 | Forecast: $1,150.00",
        "Deviation: +317.4% vs expected",
        "Top drivers:",
        "  • Compute (us-east): $3,501 vs $1,000 baseline (+250%, 81% of excess)",
    ]


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    hot = rng.lognormal(3, 1, 30000).round(2)  # many ties
    cold = rng.normal(50, 5, 999)
    pdf = pd.DataFrame({"provider": ["HOT"] * len(hot) + ["COLD"] * len(cold), "cost": np.concatenate([hot, cold])})
    got = {r.provider: r for r in reports.exact_quantiles(spark.createDataFrame(pdf), ["provider"], "cost", [0.25, 0.5, 0.75]).collect()}
    for name, vals in [("HOT", hot), ("COLD", cold)]:
        want = np.quantile(vals, [0.25, 0.5, 0.75])
        assert got[name].n == len(vals)
        assert np.allclose([got[name].q0, got[name].q1, got[name].q2], want, rtol=0, atol=1e-9)


def test_cost_distribution_brings_no_group_to_one_task(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        days = spark.range(1000).select(F.when(F.col("id") >= 0, "AWS").alias("provider"), F.col("id").cast("double").alias("cost"))
        out = reports.cost_distribution(days)
        plan = out._jdf.queryExecution().executedPlan().toString()
        row = out.first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # Only the one-row tables of quartiles, whiskers and outliers may meet by a shuffle.
    assert plan.count("BroadcastHashJoin") >= 3
    assert (row.n, row.q1, row.median, row.outliers) == (1000, 249.75, 499.5, 0)


def test_series_are_spread_although_they_are_grouped_already(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism * grouping.SLOTS_PER_CORE)
    try:
        days = spark.range(2000).select((F.col("id") % 100).alias("account_id"), F.col("id").alias("date"))
        grouped = days.groupBy("account_id").agg(F.max("date").alias("date"))
        tasks = grouping.spread_by(grouped, ["account_id"]).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert tasks > 1


def _walk(df: pd.DataFrame, hours: float = 4.0) -> dict:
    out, last = {}, {}
    for r in df.sort_values(["emitted_at", "prediction_id"], kind="mergesort").itertuples(index=False):
        key = (r.account_id, r.provider, r.severity)
        t = r.emitted_at
        if key in last and t - last[key] < pd.Timedelta(hours=hours):
            out[r.prediction_id] = True
        else:
            out[r.prediction_id] = False
            last[key] = t
    return out


@pytest.mark.parametrize("busy_key_rows", [10**9, 0])
def test_cooldown_paths_equal_a_sequential_walk_with_a_busy_key(spark, busy_key_rows):
    rng = np.random.default_rng(11)
    base = dt.datetime(2024, 1, 1)
    rows = []
    pid = 0
    # One key holds most alerts, densely (gaps of minutes to hours, ties included); others are sparse.
    for minutes in np.cumsum(rng.integers(0, 200, 3000)):
        rows.append((pid, 1, "AWS", "high", base + dt.timedelta(minutes=int(minutes))))
        pid += 1
    for k in range(2, 30):
        for minutes in np.cumsum(rng.integers(30, 3000, 20)):
            rows.append((pid, k, "GCP", "low", base + dt.timedelta(minutes=int(minutes))))
            pid += 1
    schema = "prediction_id bigint, account_id bigint, provider string, severity string, emitted_at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    got = {r.prediction_id: r.suppressed for r in al.cooldown(df, busy_key_rows=busy_key_rows, pieces=13).collect()}
    assert got == _walk(pd.DataFrame(rows, columns=["prediction_id", "account_id", "provider", "severity", "emitted_at"]))


def test_busy_key_pieces_shorter_than_the_cooldown(spark):
    rng = np.random.default_rng(5)
    base = dt.datetime(2024, 1, 1)
    minutes = np.cumsum(rng.integers(0, 4, 2000))
    rows = [(i, 1, "AWS", "critical", base + dt.timedelta(minutes=int(m))) for i, m in enumerate(minutes)]
    schema = "prediction_id bigint, account_id bigint, provider string, severity string, emitted_at timestamp_ntz"
    got = {r.prediction_id: r.suppressed for r in al.cooldown(spark.createDataFrame(rows, schema), busy_key_rows=0, pieces=150).collect()}
    assert got == _walk(pd.DataFrame(rows, columns=["prediction_id", "account_id", "provider", "severity", "emitted_at"]))


def test_approx_auc_stays_within_a_thousandth_of_exact(spark):
    rng = np.random.default_rng(21)
    n = 20000
    labels = rng.random(n) < 0.1
    scores = np.clip(rng.normal(0.4 + 0.2 * labels, 0.15), 0, 1)
    scores[:500] = 0.5  # a block of tied scores
    pdf = pd.DataFrame({"g": ["m"] * n, "label": labels, "score": scores})
    pairs = spark.createDataFrame(pdf)
    exact = evaluation.roc_auc(pairs, ["g"]).first()
    approx = evaluation.approx_roc_auc(pairs, ["g"]).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.auc - exact.auc) <= 0.001
    # Brute force over all positive-negative pairs, ties counting half.
    pos, neg = scores[labels], scores[~labels]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert abs(exact.auc - wins / (len(pos) * len(neg))) < 1e-12


def test_split_cut_is_computed_in_double_precision(spark):
    # floor(90 * 0.7) is 62 in double precision (62.99999...), so 63 dates are train.
    dates = spark.createDataFrame([(day(i),) for i in range(90)], "date date")
    assert splits.temporal_split(dates, 0.70, 0.85).where("split = 'train'").count() == 63


def test_service_days_deal_lines_out_twice_only(spark):
    """Once by line for its latest version, once by service-day for all sums."""
    lines = spark.range(3).selectExpr(
        "id AS line_id", "timestamp_ntz'2024-01-01 05:00:00' AS usage_start", "timestamp_ntz'2024-01-02 00:00:00' AS ingested_at",
        "1L AS account_id", "'AWS' AS provider", "'EC2' AS service", "if(id = 0, 'east', 'west') AS region",
        "CAST(id + 1 AS decimal(28,10)) AS cost", "false AS is_anomaly", "CAST(NULL AS string) AS anomaly_type", "CAST(NULL AS string) AS anomaly_severity",
    )
    # As stored rows, so that no key is a constant in the plan.
    days = servicedays.labelled_service_days(spark.createDataFrame(lines.collect(), lines.schema))
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    row = days.first()
    assert (float(row.cost), row.region, row.lines) == (6.0, "west", 3)


def test_shared_bands_are_not_computed_again(spark, tmp_path):
    clean = spark.range(20).selectExpr(
        "1L AS account_id", "'AWS' AS provider", "'EC2' AS service", "date_add(date'2024-01-01', CAST(id AS int)) AS date",
        "CAST(id AS double) AS cost", "false AS is_anomaly",
    )
    bands = detection.shared_bands(spark, str(tmp_path), clean, splits.temporal_split(clean))
    assert "Window" not in bands._jdf.queryExecution().executedPlan().toString()
    assert [r.total_cost for r in bands.orderBy("date").collect()] == [float(i) for i in range(20)]
