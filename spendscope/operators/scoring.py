"""Model-free and score-combining detectors, as column expressions over any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.columns import EPS, round_half_up, score_tier

ACCOUNT_DAY = ["account_id", "provider", "date"]

# Weights and threshold of the blended score.
IF_WEIGHT = 0.45
ARIMA_WEIGHT = 0.55
SCORE_THRESHOLD = 0.60
# Residuals beyond this many deviations are flagged.
SIGMA_THRESHOLD = 2.5


def rule_score(readings: DataFrame) -> DataFrame:
    """Score daily spend readings without a model.

    ``if_score = min(1, |z|/20)``; the upper bound is ``mean7 + 2.5 std7``;
    ``arima_score = min(1, (cost - bound)/(bound + eps))`` above it, else 0;
    the blended score is ``0.45 if + 0.55 arima`` rounded to 4 places. A day is
    anomalous at a blended score of 0.6, or with ``if_score >= 0.5`` above the
    bound. Severity tiers are upper case and NONE unless anomalous.
    """
    c, m, s, z = F.col("total_cost"), F.col("rolling_mean_7d"), F.col("rolling_std_7d"), F.col("z_score")
    # least() skips NULLs, so a missing z-score is handled before it.
    if_score = F.when(z.isNull(), F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.abs(z) / 20.0))
    upper = m + SIGMA_THRESHOLD * s
    above = c > upper
    arima = F.when(above, F.least(F.lit(1.0), (c - upper) / (upper + EPS))).otherwise(F.lit(0.0))
    out = readings.withColumns({"_if": if_score, "_upper": upper, "_arima": arima})
    blended = round_half_up(IF_WEIGHT * F.col("_if") + ARIMA_WEIGHT * F.col("_arima"), 4)
    out = out.withColumn("ensemble_score", blended)
    anomalous = (F.col("ensemble_score") >= SCORE_THRESHOLD) | (
        (F.col("_if") >= 0.5) & F.coalesce(F.col("total_cost") > F.col("_upper"), F.lit(False))
    )
    return out.withColumns(
        {
            "if_score": round_half_up("_if", 4),
            "upper_bound": round_half_up("_upper", 2),
            "arima_score": round_half_up("_arima", 4),
            "pct_above_mean": round_half_up(100 * (c - m) / (m + EPS), 1),
            "is_anomaly": anomalous,
            "severity": F.when(anomalous, F.upper(score_tier("ensemble_score"))).otherwise(F.lit("NONE")),
        }
    ).drop("_if", "_upper", "_arima")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading_id; a re-sent reading repeats the whole row."""
    return readings.dropDuplicates(["reading_id"])


def residual_score(predictions: DataFrame, keys: Sequence[str] = ("account_id", "provider")) -> DataFrame:
    """Score forecast residuals against the population spread of each account's residuals.

    Both directions are flagged: ``|r| > 2.5 (sigma + eps)``; the score is
    ``min(1, |r| / 4 (sigma + eps))``.
    """
    rows = predictions.where(F.col("arima_forecast").isNotNull())
    rows = rows.withColumn("residual", F.col("total_cost") - F.col("arima_forecast"))
    # Aggregate then join back: partial aggregation absorbs a hot account,
    # where a window over the account would put all its rows in one task.
    spread = rows.groupBy(*keys).agg(F.stddev_pop("residual").alias("sigma"))
    rows = rows.join(spread, list(keys), "left")
    s = F.col("sigma") + EPS
    return rows.withColumns(
        {
            "arima_prediction": F.when(F.abs("residual") > SIGMA_THRESHOLD * s, 1).otherwise(0),
            "arima_score": F.least(F.lit(1.0), F.abs("residual") / (4 * s)),
        }
    )


def blend_scores(
    df: DataFrame,
    if_weight: float = IF_WEIGHT,
    arima_weight: float = ARIMA_WEIGHT,
    threshold: float = SCORE_THRESHOLD,
    flag_on_agreement: bool = True,
) -> DataFrame:
    """Weighted blend of the two detector scores, its flag and severity tier.

    A missing score counts as 0. With ``flag_on_agreement`` a row is also
    flagged when both detectors flag it, so the option widens the flagged set.
    """
    if_s = F.coalesce(F.col("if_score"), F.lit(0.0))
    ar_s = F.coalesce(F.col("arima_score"), F.lit(0.0))
    blended = if_weight * if_s + arima_weight * ar_s
    flagged = blended >= threshold
    if flag_on_agreement:
        flagged = flagged | ((F.coalesce(F.col("if_prediction"), F.lit(0)) == 1) & (F.coalesce(F.col("arima_prediction"), F.lit(0)) == 1))
    return df.withColumns(
        {
            "blended_score": blended,
            "flagged": F.when(flagged, 1).otherwise(0),
            "severity": score_tier(blended),
        }
    )


def latest_prediction(predictions: DataFrame) -> DataFrame:
    """The latest prediction of each account-day: latest emitted_at, ties to the largest id."""
    cols = [c for c in predictions.columns if c not in ACCOUNT_DAY]
    latest = predictions.groupBy(*ACCOUNT_DAY).agg(
        F.max_by(F.struct(*cols), F.struct("emitted_at", "prediction_id")).alias("_p")
    )
    return latest.select(*ACCOUNT_DAY, *[F.col(f"_p.{c}").alias(c) for c in cols])
