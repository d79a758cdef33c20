"""Holdout scoring jobs: split, detectors, fused score, decisions and reports.

The shared chain is

    silver -> cutoff -> holdout -> row features -> stored -> per-customer windows
           -> per-key counts -> stored -> global thresholds -> isolation forest
           -> model scores -> composite, reason, decision

Results are stored where several passes read the same intermediate, so the
windows are computed once and a lost executor recomputes only a stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.config import DEFAULTS
from txnrisk.operators import detectors as D
from txnrisk.operators import reports
from txnrisk.operators.features import add_row_features
from txnrisk.operators.iforest import isolation_scores
from txnrisk.operators.quantiles import approx_quantiles, exact_quantiles, quantile_frame
from txnrisk.operators.scoring import attach_model_scores, composite, final_decision, positive_probability, risk_reason
from txnrisk.operators.split import holdout, with_cutoff
from txnrisk.plans.medallion import gold_frame, silver_frame
from txnrisk.session import materialize
from txnrisk.sources import read_input

OUT_KEYS = ["transaction_id", "ingested_at", "customer_key", "transaction_timestamp"]

# What detectors and reports read of a prepared holdout row.
SCORING_COLUMNS = [*OUT_KEYS, "customer_id", "device_id", "ip_address", "merchant_name", "merchant_category_code",
                   "amount_clean", "balance_clean", "account_age_minutes", "attack_type", "is_fraud"]


def gold_checkpointed(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(gold_frame(spark, folder))


def holdout_cutoff(spark: SparkSession, folder: str, holdout_days: int = DEFAULTS.holdout_days):
    """Latest event time minus the holdout span. Gold has one row per silver row with the
    same event time, so the cutoff is read from silver without computing any window."""
    latest = silver_frame(spark, folder).agg(F.max("transaction_timestamp")).first()[0]
    return None if latest is None else latest - dt.timedelta(days=holdout_days)


def holdout_rows(spark: SparkSession, folder: str, gold: bool = False) -> DataFrame:
    """Rows at or after the cutoff, prepared for the detectors.

    Detectors and reports read silver columns and row features, so history and watchlists are computed
    only if all ``gold`` columns are wanted. Nothing is stored: a job that reads few columns scans few.
    """
    cutoff = holdout_cutoff(spark, folder)
    rows = gold_frame(spark, folder) if gold else add_row_features(silver_frame(spark, folder))
    return D.prepare(rows.where(F.col("transaction_timestamp") >= F.lit(cutoff)) if cutoff else rows.where("false"))


def prepared_holdout(spark: SparkSession, folder: str, gold: bool = False) -> DataFrame:
    """``holdout_rows``, stored once for jobs that read them several times."""
    return materialize(holdout_rows(spark, folder, gold))


def detectors_for(prepared: DataFrame, outputs: DataFrame | None = None) -> DataFrame:
    """Prepared holdout rows with every detector column, and with ai_fraud_score if there are model ``outputs``.

    Findings are made on the few columns that each detector reads, and joined to the whole rows once.
    """
    placed = D.in_time_order(prepared)
    shared = ["customer_id", "device_id", "ip_address"]
    windows = D.rare_paths(D.window_findings(placed)).drop("behavior_path", "path_count")
    found = windows.join(D.ring_sizes(placed.select("_row", *shared)).drop(*shared), "_row")
    if outputs is not None:
        found = found.join(attach_model_scores(placed.select("_row", "transaction_id"), outputs).drop("transaction_id"), "_row")
    base = materialize(D.structuring(D.drop_helpers(placed.join(found, "_row"))))
    return isolation_scores(D.high_entropy(D.mahalanobis(base)))


def decide(rows: DataFrame, cfg=DEFAULTS) -> DataFrame:
    """Composite score, band, reason and decision for detector rows carrying ai_fraud_score."""
    rows = materialize(rows)
    q = exact_quantiles(rows, "ai_fraud_score", [cfg.ai_otp_quantile])[cfg.ai_otp_quantile]
    return rows.transform(composite).transform(risk_reason).transform(lambda d: final_decision(d, q, cfg))


def detector_frame(spark: SparkSession, folder: str, gold: bool = False, outputs: DataFrame | None = None) -> DataFrame:
    """Every holdout row with the detector columns; the others are those of gold, or only ``SCORING_COLUMNS``."""
    rows = holdout_rows(spark, folder, gold)
    # the rows are sorted, joined and stored on their way, so columns that nobody reads are left out first
    return detectors_for(rows if gold else rows.select(*SCORING_COLUMNS), outputs)


def holdout_scores(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    """Holdout rows with ai_fraud_score from the scoring run's model outputs."""
    rows = rows if rows is not None else holdout_rows(spark, folder)
    return attach_model_scores(rows, read_input(spark, folder, "model_outputs"))


def scored_frame(spark: SparkSession, folder: str, cfg=DEFAULTS, gold: bool = False) -> DataFrame:
    """Every holdout row with detectors, model score, composite, band, reason and decision."""
    return decide(detector_frame(spark, folder, gold, read_input(spark, folder, "model_outputs")), cfg)


# ---- split and prepared rows ---------------------------------------------------------

def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    return with_cutoff(silver_frame(spark, folder)).select(
        "transaction_id", "ingested_at", "transaction_timestamp", "cutoff", "split")


def low_sample_customers(spark: SparkSession, folder: str) -> DataFrame:
    prep = holdout_rows(spark, folder)
    totals = prep.groupBy("customer_key").agg(F.count(F.lit(1)).alias("rows_in_window"))
    return prep.join(totals, "customer_key").select(
        *OUT_KEYS, "rows_in_window",
        F.when(F.col("rows_in_window") < 3, 1).otherwise(0).cast("long").alias("stat_low_sample_size"))


# ---- per-customer detectors ------------------------------------------------------------

def _compared(spark, folder):
    """Holdout rows, compared with the averages of the customer's earlier ones."""
    return D.running_stats(D.in_time_order(holdout_rows(spark, folder)))


def _ranked(spark, folder):
    """Holdout rows, placed among the customer's earlier amounts."""
    return D.amount_ranks(D.in_time_order(D.with_totals(prepared_holdout(spark, folder))))


def amount_iqr_outliers(spark, folder):
    return _ranked(spark, folder).select(*OUT_KEYS, "amount_clean", "stat_is_iqr_anomaly")


def amount_zscore(spark, folder):
    return _compared(spark, folder).select(*OUT_KEYS, "amount_clean", "stat_zscore", "stat_is_zscore_anomaly")


def amount_mad_score(spark, folder):
    return D.median_deviation(_ranked(spark, folder)).select(*OUT_KEYS, "amount_clean", "stat_modified_zscore", "stat_is_mad_anomaly")


def amount_running_percentile(spark, folder):
    return _ranked(spark, folder).select(*OUT_KEYS, "amount_clean", "stat_amount_percentile", "stat_is_top_percentile")


def burst_velocity_1h(spark, folder):
    return D.hourly_bursts(holdout_rows(spark, folder)).select(*OUT_KEYS, "stat_txns_last_1h", "stat_is_velocity_anomaly")


def poisson_burst(spark, folder):
    placed = D.in_time_order(D.hourly_bursts(holdout_rows(spark, folder)))
    return D.poisson_bursts(D.running_stats(placed)).select(
        *OUT_KEYS, "stat_txns_last_1h", "stat_poisson_pvalue", "stat_is_poisson_anomaly")


def odd_hour_deviation(spark, folder):
    return _compared(spark, folder).select(*OUT_KEYS, "stat_hour_deviation", "stat_is_odd_hour")


def spend_cosine_similarity(spark, folder):
    return _compared(spark, folder).select(*OUT_KEYS, "stat_cosine_similarity")


def benford_high_digits(spark, folder):
    return D.with_totals(prepared_holdout(spark, folder)).select(
        *OUT_KEYS, "amount_clean", "stat_benford_hi_ratio", "stat_is_benford_anomaly")


def structuring_amounts(spark, folder):
    return holdout_rows(spark, folder).transform(D.structuring).select(
        *OUT_KEYS, "amount_clean", "stat_is_round_amount", "stat_is_structuring")


def rare_merchant_paths(spark, folder):
    paths = D.rare_paths(materialize(_compared(spark, folder).select(*OUT_KEYS, "behavior_path")))
    return paths.select(*OUT_KEYS, "behavior_path", "path_count", "stat_is_rare_behavior_path")


def category_entropy(spark, folder):
    rows = D.with_totals(prepared_holdout(spark, folder))
    return D.high_entropy(materialize(rows.select(*OUT_KEYS, "merchant_category_code", "stat_behavior_entropy")))


# ---- global detectors ------------------------------------------------------------------

def mahalanobis_outliers(spark, folder):
    prep = prepared_holdout(spark, folder)
    return D.mahalanobis(prep).select(*OUT_KEYS, "stat_mahalanobis_score", "stat_is_maha_anomaly")


def shared_device_ip_rings(spark, folder):
    return prepared_holdout(spark, folder).transform(D.ring_sizes).select(
        *OUT_KEYS, "device_id", "ip_address", "stat_device_shared_users", "stat_ip_shared_users",
        "stat_is_fraud_ring")


def approx_ring_sizes(spark, folder):
    return prepared_holdout(spark, folder).transform(D.approx_ring_sizes).select(
        *OUT_KEYS, "device_id", "ip_address", "stat_device_shared_users", "stat_ip_shared_users",
        "stat_is_fraud_ring")


def isolation_forest_scores(spark, folder):
    placed = D.in_time_order(D.hourly_bursts(holdout_rows(spark, folder)))
    base = materialize(D.drop_helpers(D.running_stats(placed)))
    base = D.mahalanobis(base)
    return isolation_scores(base).select(*OUT_KEYS, "stat_iso_score", "stat_is_iso_anomaly")


# ---- model scores and thresholds -------------------------------------------------------

def positive_probability_scores(spark, folder):
    mo = read_input(spark, folder, "model_outputs")
    return mo.select("transaction_id", "model_name", F.col("predicted_at").cast("timestamp").alias("predicted_at"),
                     positive_probability("predicted_is_fraud_probs").alias("ai_fraud_score"))


def score_quantile_threshold(spark, folder, levels=DEFAULTS.score_levels):
    scores = materialize(holdout_scores(spark, folder).select("ai_fraud_score"))
    return quantile_frame(spark, exact_quantiles(scores, "ai_fraud_score", levels))


def approx_score_quantiles(spark, folder, levels=DEFAULTS.score_levels):
    scores = materialize(holdout_scores(spark, folder).select("ai_fraud_score"))
    return quantile_frame(spark, approx_quantiles(scores, "ai_fraud_score", levels))


# ---- fusion and decisions --------------------------------------------------------------

_FLAG_COLS = ["stat_is_iso_anomaly", "stat_is_velocity_anomaly", "stat_is_fraud_ring", "stat_is_maha_anomaly",
              "stat_is_zscore_anomaly", "stat_is_mad_anomaly", "stat_is_structuring", "stat_is_odd_hour",
              "stat_is_poisson_anomaly", "stat_is_iqr_anomaly"]


def composite_risk(spark, folder):
    return scored_frame(spark, folder).select(
        "transaction_id", "ingested_at", "ai_fraud_score", *_FLAG_COLS,
        "stat_signal_count", "composite_risk_score", "risk_band")


def risk_reason_text(spark, folder):
    return scored_frame(spark, folder).select(
        "transaction_id", "ingested_at", "ai_fraud_score", *_FLAG_COLS,
        "stat_is_benford_anomaly", "stat_is_high_entropy", "stat_is_rare_behavior_path", "risk_reason")


def final_decision_rows(spark, folder):
    return scored_frame(spark, folder).select(
        "transaction_id", "ingested_at", "ai_fraud_score", "composite_risk_score", "stat_signal_count",
        "stat_is_velocity_anomaly", "stat_is_fraud_ring", "stat_is_iso_anomaly", "stat_is_maha_anomaly",
        "final_ciso_decision")


# ---- reports ---------------------------------------------------------------------------

def score_summary(spark, folder):
    return reports.score_summary(materialize(holdout_scores(spark, folder).select("is_fraud", "ai_fraud_score")))


def threshold_sweep(spark, folder, levels=DEFAULTS.sweep_levels):
    return reports.threshold_sweep(materialize(holdout_scores(spark, folder).select("is_fraud", "ai_fraud_score")), levels)


def approx_threshold_sweep(spark, folder, levels=DEFAULTS.sweep_levels):
    return reports.approx_threshold_sweep(materialize(holdout_scores(spark, folder).select("is_fraud", "ai_fraud_score")), levels)


def decision_by_label(spark, folder):
    return reports.decision_by_label(scored_frame(spark, folder))


def band_distribution(spark, folder):
    return reports.band_distribution(scored_frame(spark, folder))


def signal_distribution(spark, folder):
    return reports.signal_distribution(scored_frame(spark, folder))


def business_summary(spark, folder):
    return reports.business_summary(scored_frame(spark, folder))


def loss_by_decision(spark, folder):
    return reports.loss_by_decision(scored_frame(spark, folder))


def threat_vector_volume(spark, folder):
    return reports.threat_vector_volume(silver_frame(spark, folder))


def geo_category_risk(spark, folder):
    return reports.geo_category_risk(silver_frame(spark, folder))


# ---- publishing ------------------------------------------------------------------------

def scored_publish(spark: SparkSession, folder: str, table: str | None = None, salt: str = "", drop_raw_ip: bool = False) -> DataFrame:
    """Replace the scored table: every holdout row with the 55 gold columns, the model
    score, all detector outputs, composite score, band, reason, decision and a SHA-256
    fingerprint of the IP address; scratch columns are dropped. Returns the table."""
    from txnrisk.schemas import SCORED_SCHEMA
    from txnrisk.session import work_dir
    from txnrisk.sources import replace_table

    scored = scored_frame(spark, folder, gold=True).withColumn(
        "secure_ip_hash", F.sha2(F.concat(F.lit(salt), F.col("ip_address")), 256))
    if drop_raw_ip:
        scored = scored.withColumn("ip_address", F.lit(None).cast("string"))
    return replace_table(scored, table or work_dir(spark, "scored"), SCORED_SCHEMA)


def customer_risk_profile(spark, folder):
    """Case-review queue: per-customer totals of the scored holdout, highest peak risk first."""
    return reports.customer_risk_profile(scored_frame(spark, folder))
