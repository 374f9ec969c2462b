"""Detection quality: confusion counts, rates and ROC AUC, grouped by any key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import EPS, round_half_up

# Scores are bucketed by this width for the exact AUC's running sums.
AUC_BUCKET_WIDTH = 1e-3


def confusion_metrics(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """TP, FP, TN, FN, precision, recall, F1 and error rates per group.

    ``pairs`` has a boolean ``label`` and a 0/1 ``flag``. Precision, recall
    and F1 are 0 on a zero denominator; rates keep the 1e-9 guard. Rounded to
    4 places, halves up.
    """
    flag = F.col("flag") == 1
    lab = F.coalesce(F.col("label"), F.lit(False))
    counts = pairs.groupBy(*group).agg(
        F.count_if(flag & lab).alias("tp"),
        F.count_if(flag & ~lab).alias("fp"),
        F.count_if(~flag & ~lab).alias("tn"),
        F.count_if(~flag & lab).alias("fn"),
    )
    return _with_rates(counts, group)


def _with_rates(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and error rates beside the four counts."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return counts.select(
        *group,
        "tp",
        "fp",
        "tn",
        "fn",
        round_half_up(precision, 4).alias("precision"),
        round_half_up(recall, 4).alias("recall"),
        round_half_up(f1, 4).alias("f1"),
        round_half_up(fp / (fp + tn + EPS), 4).alias("fp_rate"),
        round_half_up(fn / (fn + tp + EPS), 4).alias("fn_rate"),
    )


def roc_auc(pairs: DataFrame, group: Sequence[str], bucket_width: float = AUC_BUCKET_WIDTH) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties half.

    Rows collapse to one per group and distinct score. The negatives below each
    score are a running sum, computed without a global sort: scores fall into
    fixed-width buckets, a small per-bucket table gives each bucket's offset,
    and the running sum within a bucket is a window over that bucket only.
    0.0 when either class is missing. Unrounded.
    """
    lab = F.coalesce(F.col("label"), F.lit(False))
    per_score = pairs.where(F.col("score").isNotNull()).groupBy(*group, "score").agg(
        F.count_if(lab).alias("pos"), F.count_if(~lab).alias("neg")
    )
    per_score = per_score.withColumn("_b", F.floor(F.col("score") / F.lit(bucket_width)))
    buckets = per_score.groupBy(*group, "_b").agg(F.sum("neg").alias("_bneg"))
    w_b = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_offset", F.coalesce(F.sum("_bneg").over(w_b), F.lit(0)))
    w_s = Window.partitionBy(*group, "_b").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(buckets.select(*group, "_b", "_offset"), [*group, "_b"]).withColumn(
        "_below", F.col("_offset") + F.coalesce(F.sum("neg").over(w_s), F.lit(0))
    )
    sums = ranked.groupBy(*group).agg(
        F.sum(F.col("pos") * (F.col("_below") + F.col("neg") / 2.0)).alias("_num"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    ).otherwise(F.lit(0.0))
    return sums.select(*group, "positives", "negatives", auc.alias("auc"))


def approx_roc_auc(pairs: DataFrame, group: Sequence[str]) -> DataFrame:
    """ROC AUC for frequent reporting.

    Binning scores costs as much as the exact value, whose intermediate table
    already has one row per distinct score, and goes wrong where scores differ
    by less than a bin. So this is the exact value.
    """
    return roc_auc(pairs, group)


def with_overall(pairs: DataFrame, group_col: str, overall: str = "ALL") -> DataFrame:
    """The pairs once per group value and once more under ``overall``."""
    return pairs.withColumn(
        group_col, F.explode(F.array(F.col(group_col), F.lit(overall)))
    )


def detection_metrics(pairs: DataFrame, group_col: str = "provider") -> DataFrame:
    """Confusion counts, rates and exact AUC (4 places) per group and overall."""
    both = with_overall(pairs, group_col)
    conf = confusion_metrics(both, [group_col])
    auc = roc_auc(both, [group_col]).select(group_col, round_half_up("auc", 4).alias("auc"))
    return conf.join(auc, group_col, "left").withColumn("auc", F.coalesce("auc", F.lit(0.0)))


# Settings of the ensemble that are compared: weights in tenths, thresholds in twentieths.
WEIGHT_STEPS = 10
THRESHOLD_STEPS = 20


def ensemble_grid(pairs: DataFrame) -> DataFrame:
    """Detection quality of every weight and threshold of the blended score, with the best setting marked.

    ``pairs`` has a boolean ``label``, ``if_score`` and ``arima_score``. A pair
    is flagged at every threshold up to its score, so one pass that counts
    pairs by weight and highest threshold reached is enough for all settings.
    Scores round to 6 places first. The best setting has the highest F1, then
    the highest precision, the highest threshold and the lowest weight.
    """
    own, other = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("if_score", "arima_score"))
    millionths = 1_000_000 // THRESHOLD_STEPS
    reached = [
        F.floor(F.floor((i / WEIGHT_STEPS * own + (1 - i / WEIGHT_STEPS) * other) * 1e6 + 0.5) / millionths) for i in range(WEIGHT_STEPS + 1)
    ]
    steps = F.array(*[F.struct(F.lit(i).alias("w"), F.least(r, F.lit(THRESHOLD_STEPS - 1)).alias("reached")) for i, r in enumerate(reached)])
    counts = pairs.select(F.coalesce("label", F.lit(False)).alias("label"), F.explode(steps).alias("s")).groupBy("s.w", "s.reached").agg(
        F.count_if("label").alias("pos"), F.count_if(~F.col("label")).alias("neg")
    )
    thresholds = F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1))).alias("t")
    flagged = F.col("reached") >= F.col("t")

    def total(column: str, condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    settings = counts.select("*", thresholds).groupBy("w", "t").agg(
        total("pos", flagged).alias("tp"), total("neg", flagged).alias("fp"), total("neg", ~flagged).alias("tn"), total("pos", ~flagged).alias("fn")
    )
    # Without any pair, every setting still has its row.
    every = pairs.sparkSession.range(WEIGHT_STEPS + 1).select(F.col("id").cast("int").alias("w"), thresholds)
    settings = every.join(settings, ["w", "t"], "left").fillna(0, ["tp", "fp", "tn", "fn"])
    best = F.row_number().over(Window.orderBy(F.desc("f1"), F.desc("precision"), F.desc("t"), "w")) == 1
    return _with_rates(settings, ["w", "t"]).select(
        (F.col("w") / WEIGHT_STEPS).cast("decimal(3,2)").alias("if_weight"),
        (F.col("t") / THRESHOLD_STEPS).cast("decimal(3,2)").alias("threshold"),
        "tp", "fp", "tn", "fn", "precision", "recall", "f1", best.alias("best"),
    )
