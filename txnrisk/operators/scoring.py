"""Fusion of the model score and detector flags: composite score, band, reason, decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.stats import format_two_decimals
from txnrisk.config import (
    DECISION_BLOCK,
    DECISION_CLEAR,
    DECISION_OTP,
    DEFAULTS,
    NO_SIGNAL_REASON,
    REASON_PHRASES,
)

SIGNAL_FLAGS = (
    "stat_is_iso_anomaly", "stat_is_velocity_anomaly", "stat_is_fraud_ring", "stat_is_maha_anomaly",
    "stat_is_zscore_anomaly", "stat_is_mad_anomaly", "stat_is_structuring", "stat_is_odd_hour",
    "stat_is_poisson_anomaly", "stat_is_iqr_anomaly",
)

# Points per raised flag in the composite score; the model score weighs 55 points.
COMPOSITE_WEIGHTS = (
    ("stat_is_iso_anomaly", 7), ("stat_is_velocity_anomaly", 7), ("stat_is_fraud_ring", 7),
    ("stat_is_poisson_anomaly", 5), ("stat_is_maha_anomaly", 4), ("stat_is_zscore_anomaly", 3),
    ("stat_is_structuring", 3), ("stat_is_odd_hour", 2),
)
AI_WEIGHT = 55

# Right-closed risk bands: LOW <= 30 < MEDIUM <= 55 < HIGH <= 75 < CRITICAL.
RISK_BANDS = (("LOW", 30.0), ("MEDIUM", 55.0), ("HIGH", 75.0))


def positive_probability(probs) -> F.Column:
    """Probability of the first entry with label 1 in a [{label, prob}] list; 0.0 when there is none."""
    probs = F.col(probs) if isinstance(probs, str) else probs
    positives = F.filter(probs, lambda e: e["label"] == 1)
    return F.when(F.size(positives) > 0, positives[0]["prob"]).otherwise(F.lit(0.0))


def attach_model_scores(rows: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Adds ai_fraud_score = the largest positive probability over the transaction's
    scored rows, 0 if it has none. Scores are pre-aggregated per transaction id,
    so the join never multiplies rows."""
    best = (
        model_outputs.select("transaction_id", positive_probability("predicted_is_fraud_probs").alias("_p"))
        .groupBy("transaction_id").agg(F.max("_p").alias("_best"))
    )
    return rows.join(best, "transaction_id", "left").withColumn(
        "ai_fraud_score", F.coalesce(F.col("_best"), F.lit(0.0))).drop("_best")


def _flag_sum(names) -> F.Column:
    total = F.lit(0).cast("long")
    for n in names:
        total = total + F.coalesce(F.col(n), F.lit(0)).cast("long")
    return total


def composite(df: DataFrame) -> DataFrame:
    """Adds stat_signal_count, composite_risk_score (0-100, 2 decimals, half-even) and risk_band."""
    score = F.col("ai_fraud_score") * AI_WEIGHT
    for name, w in COMPOSITE_WEIGHTS:
        score = score + F.coalesce(F.col(name), F.lit(0)) * w
    clipped = F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0))
    band = F.when(F.col("composite_risk_score") <= RISK_BANDS[0][1], RISK_BANDS[0][0])
    for name, upper in RISK_BANDS[1:]:
        band = band.when(F.col("composite_risk_score") <= upper, name)
    band = band.otherwise("CRITICAL")
    return (
        df.withColumn("stat_signal_count", _flag_sum(SIGNAL_FLAGS))
        .withColumn("composite_risk_score", F.bround(clipped, 2))
        .withColumn("risk_band", band)
    )


def risk_reason(df: DataFrame, ai_block: float = DEFAULTS.ai_block) -> DataFrame:
    """Adds risk_reason: the model score (when high) and one phrase per raised flag, ' | '-joined."""
    ai_text = F.when(
        F.col("ai_fraud_score") >= ai_block,
        F.concat(F.lit("AI high score ("), format_two_decimals("ai_fraud_score"), F.lit(")")),
    )
    parts = [ai_text] + [F.when(F.col(flag) == 1, F.lit(text)) for flag, text in REASON_PHRASES]
    joined = F.concat_ws(" | ", *parts)
    return df.withColumn("risk_reason", F.when(joined == "", NO_SIGNAL_REASON).otherwise(joined))


def final_decision(df: DataFrame, ai_quantile_value: float, cfg=DEFAULTS) -> DataFrame:
    """Adds final_ciso_decision: block, one-time-password challenge or clear; first rule wins."""
    ai = F.col("ai_fraud_score")
    comp = F.col("composite_risk_score")
    block = (ai >= cfg.ai_block) | (comp >= cfg.composite_block)
    q = F.lit(ai_quantile_value) if ai_quantile_value is not None else F.lit(None).cast("double")
    otp = (
        (ai >= q) | (comp >= cfg.composite_otp)
        | (F.col("stat_is_velocity_anomaly") == 1) | (F.col("stat_is_fraud_ring") == 1)
        | (F.col("stat_signal_count") >= cfg.signals_otp)
        | ((F.col("stat_is_iso_anomaly") == 1) & (F.col("stat_is_maha_anomaly") == 1))
    )
    return df.withColumn(
        "final_ciso_decision",
        F.when(block, DECISION_BLOCK).when(F.coalesce(otp, F.lit(False)), DECISION_OTP).otherwise(DECISION_CLEAR),
    )
