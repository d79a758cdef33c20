"""Monitoring jobs over a folder of input tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import monitoring
from txnrisk.operators.gold import behaviour_features
from txnrisk.plans.medallion import silver_frame
from txnrisk.plans.scoring import holdout_cutoff, holdout_scores, scored_frame
from txnrisk.schemas import MODEL_FEATURES
from txnrisk.session import materialize
from txnrisk.sources import read_raw


def silver_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, rejects and placeholder rates per load, to notice a bad delivery."""
    return monitoring.load_quality(read_raw(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature moved between the training rows and the holdout, to tell when to retrain."""
    split = F.when(F.col("transaction_timestamp") < F.lit(holdout_cutoff(spark, folder)), "train").otherwise("holdout")
    rows = behaviour_features(silver_frame(spark, folder)).select(*MODEL_FEATURES, split.alias("split"))
    return monitoring.feature_drift(materialize(rows))


def model_evaluation(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and ROC area of the model scores over the holdout."""
    scores = materialize(holdout_scores(spark, folder).select("is_fraud", "ai_fraud_score"))
    return monitoring.model_evaluation(scores, threshold)


def detector_catch_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Which detectors catch which attack types, and which catch what no other does, to tune their weights."""
    return monitoring.detector_catch_rates(scored_frame(spark, folder))
