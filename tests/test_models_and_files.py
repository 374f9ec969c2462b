"""Stored models, uploaded exports, billing files and saved results, on the small tables and made-up rows."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from spendscope.plans import billing, export_analysis, surge
from spendscope.sources import files, results, storage
from spendscope.sources.tables import job_folder

DAY = ["account_id", "provider", "date"]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def str_key(row):
    return (*row[:2], str(row[2:]))


def export_rows(days, spike=None):
    """Made-up export rows: two services with level costs, one of which jumps on a day near the end."""
    rng, rows = random.Random(1), []
    for i in range(days):
        day = (dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat()
        rows += [(day, "Storage", f"{20 + rng.random():.4f}"), (day, "Compute", f"{(900 if i == spike else 100) + rng.random():.4f}")]
    return rows


def test_exports_are_analysed_apart(spark, tmp_path):
    names = ["Usage Date", "Product", "Amount"]
    sources = {
        "good": spark.createDataFrame(export_rows(120, spike=110), names),
        "short": spark.createDataFrame(export_rows(30), names),
        "no_cost": spark.createDataFrame(export_rows(90), ["Usage Date", "Product", "Note"]),
    }
    found, failures = export_analysis.analyze(sources, f"file://{tmp_path}/days", default_provider="Own")
    assert "30" in failures["short"] and "no cost column" in failures["no_cost"] and "Note" in failures["no_cost"] and len(failures) == 2
    rows = found.collect()
    assert {(r.source, r.provider) for r in rows} == {("good", "Own")} and len(rows) == 30
    flagged = {r.date: r for r in rows if r.flagged}
    spike = flagged[dt.date(2024, 1, 1) + dt.timedelta(days=110)]
    assert spike.drivers[0].service == "Compute" and spike.drivers[0].excess_usd > 700
    assert all(not r.drivers for r in rows if not r.flagged)


def test_a_surge_is_caught(spark, small_dir):
    rows = surge.surge_backtest(spark, small_dir).collect()
    assert rows and {r.surge_day for r in rows} <= {1, 2, 3} and all(r.surged_cost >= r.usual_cost for r in rows)
    assert any(r.detected and r.top_service for r in rows)


def test_csv_files_match_by_name_and_keep_text(spark, tmp_path):
    # Made up for the test: text that CSV readers tend to change.
    texts = [None, "", " a ", "x,y", 'say "so"', "two\nlines", "\r\n", "007", "2024-01-01", "Zürich", "\\", "\\N", "null", "#"]
    columns = [c.split()[0] for c in files.BILLING_SCHEMA.replace("decimal(38,10)", "decimal").split(", ")]
    rows = [(i, "AWS", t, dt.date(2024, 1, 2), None if i % 3 else 1, t, i % 2 == 0, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "a bigint, b string, c string, d date, e int, f string, g boolean, h string").toDF(*columns)
    df = df.withColumn("cost", F.col("cost").cast("decimal(38,10)") / 3).withColumn("cost", F.col("cost").cast("decimal(38,10)"))
    files.write_csv(df.where("account_id < 7"), f"file://{tmp_path}/csv/a")
    files.write_csv(df.where("account_id >= 7").select(*reversed(columns)), f"file://{tmp_path}/csv/b")
    back = files.read_billing(spark, [f"file://{tmp_path}/csv/*"])
    assert back.schema.simpleString() == df.schema.simpleString()
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_saved_results_load_as_they_were(spark, tmp_path):
    cause = (1, "Compute", "eu", 1.1, 0.1, 1.0, 1e-9, 3.3, 100.0)
    alerts = [(1, "a", 2, "AWS", dt.date(2024, 1, 1), "high", 0.1 + 0.2, 1.0, None, 2.0, [cause, (2, *cause[1:])]), (2, "b", 2, "AWS", None, "low", 0.5, 1.0, 1.0, 2.0, []), (3, None, 2, "x", None, "", 0.5, 1.0, 1.0, 2.0, None)]
    at = dt.datetime(2024, 1, 1, 3, 4, 5, 678901)
    predictions = [(1, 2, "AWS", dt.date(2024, 1, 1), at, at, 0.1, None, 1, 0.7, None), (2, 2, "AWS", dt.date(2024, 1, 1), at, at, 0.1, 1e300, 0, 0.7, "")]
    saved = {"alerts": spark.createDataFrame(alerts, results.RESULTS["alerts"][1]), "predictions": spark.createDataFrame(predictions, results.RESULTS["predictions"][1])}
    results.save_results(saved, f"file://{tmp_path}/one")
    found, missing = results.load_results(spark, f"file://{tmp_path}/one")
    assert sorted(missing) == ["daily_spend", "detector_quality"]
    results.save_results(found, f"file://{tmp_path}/two")
    again, _ = results.load_results(spark, f"file://{tmp_path}/two")
    for name, rows in saved.items():
        assert rows.orderBy("prediction_id").collect() == found[name].orderBy("prediction_id").collect() == again[name].orderBy("prediction_id").collect()
