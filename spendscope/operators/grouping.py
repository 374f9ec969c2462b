"""Spread per-series model work over all task slots.

Model inputs are tiny per series (one row per day) but each group costs real
CPU in Python. Adaptive execution would coalesce such small shuffles into a
few partitions and run the groups one after another, so the grouped jobs
first hash-partition by series key into an explicit number of partitions,
which adaptive execution keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

SLOTS_PER_CORE = 4


def spread_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    n = max(1, df.sparkSession.sparkContext.defaultParallelism * SLOTS_PER_CORE)
    # Spark would take rows that an earlier shuffle dealt to as many partitions as spread already, and then coalesce them.
    conf = df.sparkSession.conf
    usual = [conf.get("spark.sql.shuffle.partitions"), conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)]
    while str(n) in usual:
        n += 1
    return df.repartition(n, *keys)
