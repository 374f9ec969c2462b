"""Spend incidents and the completeness of billing behind predictions."""

import datetime
from decimal import Decimal

import pytest

from spendscope.operators import incidents
from spendscope.plans import incidents as jobs
from spendscope.plans import incidents_sql
from tests.oracle import assert_same_rows, duckdb_result


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.spend_incidents, incidents_sql.SPEND_INCIDENTS_SQL),
        (jobs.prediction_completeness, incidents_sql.PREDICTION_COMPLETENESS_SQL),
    ],
    ids=["spend_incidents", "prediction_completeness"],
)
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, base), duckdb_result(base, sql), rel=1e-9, abs_=1e-6)


def test_a_day_without_a_finding_ends_an_incident(spark):
    day = lambda d: datetime.date(2025, 5, d)
    rows = [
        (1, "AWS", day(1), 0.7, 10.0, 4.0, [("EC2", 2.0), ("S3", 1.0)]),
        (1, "AWS", day(2), 0.9, 11.0, -3.0, [("S3", 1.0)]),
        (1, "AWS", day(3), 0.8, 12.0, None, []),
        (1, "AWS", day(5), 0.6, 13.0, 5.0, None),
        (1, "GCP", day(4), 0.6, 1.0, 0.5, [("Run", 0.5)]),
    ]
    schema = "account_id long, provider string, date date, ensemble_score double, actual_cost double, excess_usd double, drivers array<struct<service string, excess_usd double>>"
    got = sorted(map(tuple, incidents.spend_incidents(spark.createDataFrame(rows, schema)).collect()))
    assert got == [
        (1, "AWS", day(1), day(3), 3, 0.9, 33.0, 4.0, "EC2", 2.0),
        (1, "AWS", day(5), day(5), 1, 0.6, 13.0, 5.0, None, None),
        (1, "GCP", day(4), day(4), 1, 0.6, 1.0, 0.5, "Run", 0.5),
    ]


def test_a_line_that_moves_to_another_day_leaves_the_first(spark):
    at = lambda d, h: datetime.datetime(2025, 5, d, h)
    # Line 1 is delivered twice, then restated to the next day; line 2 has no cost yet.
    lines = [(1, at(1, 0), at(1, 8), Decimal(5)), (1, at(1, 0), at(1, 8), Decimal(5)), (1, at(2, 0), at(3, 0), Decimal(7)), (2, at(1, 0), at(1, 9), None)]
    lines = spark.createDataFrame([(*r, 1, "AWS") for r in lines], "line_id long, usage_start timestamp_ntz, ingested_at timestamp_ntz, cost decimal(28,10), account_id long, provider string")
    made = [(1, 1, at(1, 7)), (2, 1, at(1, 8)), (3, 1, at(2, 0)), (4, 1, at(3, 0)), (5, 2, at(2, 0)), (6, 9, at(2, 0))]
    predictions = spark.createDataFrame([(i, 1, "AWS", at(d, 0).date(), t) for i, d, t in made], "prediction_id long, account_id long, provider string, date date, emitted_at timestamp_ntz")
    got = incidents.prediction_completeness(predictions, lines).orderBy("prediction_id").collect()
    assert [(r.known_lines, int(r.known_cost), r.final_lines, int(r.final_cost), r.complete) for r in got] == [
        (0, 0, 1, 0, False), (1, 5, 1, 0, False), (2, 5, 1, 0, False), (1, 0, 1, 0, True), (0, 0, 1, 7, False), (0, 0, 0, 0, True)
    ]
