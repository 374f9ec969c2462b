"""How billing jobs deal their rows out to tasks."""

import datetime

from spendscope.operators import servicedays
from spendscope.plans import billing, detection


def test_latest_versions_are_sorted_once(spark):
    lines = spark.createDataFrame([(1, datetime.datetime(2024, 1, 1), "a"), (1, datetime.datetime(2024, 1, 2), "b")], "line_id long, ingested_at timestamp_ntz, service string")
    latest = servicedays.current_lines(lines)
    assert latest._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 2
    assert latest._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert [r.service for r in latest.collect()] == ["b"]


def test_billing_is_dealt_to_many_parts_unless_the_user_chose(spark, small_dir):
    before = spark.conf.get(billing.SHUFFLE_PARTS_SETTING, None)
    spark.conf.unset(billing.SHUFFLE_PARTS_SETTING)
    billing.billing_lines(spark, small_dir)
    assert int(spark.conf.get(billing.SHUFFLE_PARTS_SETTING)) >= billing.SHUFFLE_PARTS
    spark.conf.set(billing.SHUFFLE_PARTS_SETTING, 7)
    billing.billing_lines(spark, small_dir)
    assert spark.conf.get(billing.SHUFFLE_PARTS_SETTING) == "7"
    spark.conf.unset(billing.SHUFFLE_PARTS_SETTING) if before is None else spark.conf.set(billing.SHUFFLE_PARTS_SETTING, before)


def test_service_features_take_more_tasks_for_more_days(spark, monkeypatch):
    start = datetime.date(2024, 1, 1)
    rows = [(a, "AWS", "compute", start + datetime.timedelta(d), float(d)) for a in range(20) for d in range(10)]
    days = spark.createDataFrame(rows, "account_id long, provider string, service string, date date, cost double")
    monkeypatch.setattr(detection, "SERVICE_DAYS_IN_TASK", 2)
    found = detection.service_features(days)
    assert found.rdd.getNumPartitions() == 100
    assert found.count() == 200
