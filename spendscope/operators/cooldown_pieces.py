"""Exact alert cooldown for keys too busy for one task.

The cooldown walk is sequential: an alert fires when at least the cooldown
has passed since the last fired alert of its key. For a very busy key the
walk is split into time-ordered pieces (range partitions of key and time),
and each piece is summarised independently:

* entering a piece, the only thing that matters is the last fired time
  ``c`` before it, and only through the first alert at or after
  ``c + cooldown``; since ``c`` precedes the piece, that alert is one of the
  alerts in the piece's first cooldown span (or none of them);
* for every such entry alert, the walk inside the piece is fixed, so its
  exit (the last fired time in the piece) is computed once, with next-alert
  pointers found by binary search.

The per-key stitch then walks only these small summaries in piece order,
and a final pass labels each piece from its chosen entry. Every step holds
at most one piece in memory, and a busy key spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.operators.grouping import spread_by
from spendscope.sources import storage
from spendscope.sources.shipping import ship_package
from spendscope.sources.tables import storage_root


def _next_and_last(t: np.ndarray, cooldown_us: int) -> tuple[np.ndarray, np.ndarray]:
    m = len(t)
    nxt = np.searchsorted(t, t + cooldown_us, side="left")
    last = np.arange(m)
    for i in range(m - 1, -1, -1):
        if nxt[i] < m:
            last[i] = last[nxt[i]]
    return nxt, last


def blocked_cooldown(
    cands: DataFrame, keys: Sequence[str], cooldown_us: int, pieces: int | None = None
) -> DataFrame:
    """``prediction_id, suppressed`` for every candidate; ``cands`` has keys, ``_t`` and ``prediction_id``."""
    spark = cands.sparkSession
    ship_package(spark)
    keys = list(keys)
    n = pieces or max(2, spark.sparkContext.defaultParallelism * 4)
    folder = storage.new_folder(f"{storage_root(spark)}/cooldown_pieces", "run")
    ranged = (
        cands.select(*keys, "_t", "prediction_id")
        .repartitionByRange(n, *keys, "_t", "prediction_id")
        .withColumn("_piece", F.spark_partition_id())
    )
    ranged.write.parquet(folder)
    table = spark.read.parquet(folder)
    key_fields = [T.StructField(k, table.schema[k].dataType) for k in keys]

    summary_schema = T.StructType(
        key_fields
        + [
            T.StructField("_piece", T.IntegerType()),
            T.StructField("first_t", T.LongType()),
            T.StructField("entry", T.IntegerType()),
            T.StructField("entry_t", T.LongType()),
            T.StructField("exit_t", T.LongType()),
        ]
    )

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "prediction_id"], kind="mergesort")
        t = pdf["_t"].to_numpy(dtype=np.int64)
        m = len(t)
        _, last = _next_and_last(t, cooldown_us)
        k1 = int(np.searchsorted(t, t[0] + cooldown_us, side="left"))
        rows = []
        base = {k: pdf[k].iloc[0] for k in keys}
        for j in range(min(k1, m - 1) + 1):
            rows.append({**base, "_piece": int(pdf["_piece"].iloc[0]), "first_t": int(t[0]), "entry": j,
                         "entry_t": int(t[j]), "exit_t": int(t[last[j]])})
        if k1 >= m:
            rows.append({**base, "_piece": int(pdf["_piece"].iloc[0]), "first_t": int(t[0]), "entry": m,
                         "entry_t": None, "exit_t": None})
        return pd.DataFrame(rows, columns=summary_schema.fieldNames())

    summaries = table.groupBy(*keys, "_piece").applyInPandas(summarise, summary_schema)

    chosen_schema = T.StructType(
        key_fields + [T.StructField("_piece", T.IntegerType()), T.StructField("entry", T.IntegerType())]
    )

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["first_t", "_piece", "entry"], kind="mergesort")
        carry = None
        out = []
        for piece, part in pdf.groupby(["first_t", "_piece"], sort=False):
            real = part[part["entry_t"].notna()]
            if carry is None:
                pick = part.iloc[0]
            else:
                ok = real[real["entry_t"].astype("int64") >= carry + cooldown_us]
                pick = ok.iloc[0] if len(ok) else part[part["entry_t"].isna()].iloc[0]
            out.append({**{k: pick[k] for k in keys}, "_piece": int(pick["_piece"]), "entry": int(pick["entry"])})
            if not pd.isna(pick["exit_t"]):
                carry = int(pick["exit_t"])
        return pd.DataFrame(out, columns=chosen_schema.fieldNames())

    chosen = spread_by(summaries, keys).groupBy(*keys).applyInPandas(stitch, chosen_schema)

    out_schema = T.StructType([T.StructField("prediction_id", T.LongType()), T.StructField("suppressed", T.BooleanType())])

    def label(pdf: pd.DataFrame, pick: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=out_schema.fieldNames())
        pdf = pdf.sort_values(["_t", "prediction_id"], kind="mergesort")
        t = pdf["_t"].to_numpy(dtype=np.int64)
        m = len(t)
        nxt = np.searchsorted(t, t + cooldown_us, side="left")
        suppressed = np.ones(m, dtype=bool)
        j = int(pick["entry"].iloc[0]) if not pick.empty else 0
        while j < m:
            suppressed[j] = False
            j = int(nxt[j])
        return pd.DataFrame({"prediction_id": pdf["prediction_id"].to_numpy(), "suppressed": suppressed})

    return (
        table.groupBy(*keys, "_piece")
        .cogroup(chosen.groupBy(*keys, "_piece"))
        .applyInPandas(label, out_schema)
    )
