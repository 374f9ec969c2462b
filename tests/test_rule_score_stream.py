"""Scoring of arriving readings: late ones count, re-sent ones count once."""

import os

from pyspark.sql import functions as F

from spendscope.operators import scoring
from spendscope.sources.tables import read_table
from spendscope.streaming import rule_score
from tests.oracle import assert_same_rows


def test_late_and_resent_readings_are_scored_once(spark, odd_dir, tmp_path):
    readings = read_table(spark, odd_dir, "spend_readings")
    cut = readings.agg(F.percentile_approx("arrival_ts", 0.5)).first()[0]
    late, early = readings.where(F.col("arrival_ts") < F.lit(cut)), readings.where(F.col("arrival_ts") >= F.lit(cut))
    store = os.fspath(tmp_path / "store")
    # The older half arrives last, then some readings are sent again, and one batch is replayed.
    for batch_id, batch in enumerate([early, late, readings.where("reading_id % 3 = 0")]):
        rule_score.merge_batch(batch, batch_id, store)
    rule_score.merge_batch(late, 1, store)
    expected = scoring.rule_score(scoring.distinct_readings(readings)).select(*rule_score.OUTPUT_COLUMNS)
    assert_same_rows(rule_score.scored_readings(spark, store), expected.toPandas())
