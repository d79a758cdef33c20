"""Reports over scored rows and the multivariate detector, on rows worked out by hand."""

import math

import pytest

from txnrisk.config import DECISION_BLOCK, DECISION_CLEAR, DECISION_OTP
from txnrisk.operators.detectors import mahalanobis


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (DECISION_BLOCK, 1, "HIGH", 3, 100.0), (DECISION_BLOCK, 0, "HIGH", 3, 40.0), (DECISION_OTP, 1, "LOW", 1, 7.0),
        (DECISION_CLEAR, 1, "LOW", 0, 5.0), (DECISION_CLEAR, 0, "LOW", 0, 2.0), (DECISION_CLEAR, None, "LOW", 0, 1.0),
    ]
    return spark.createDataFrame(rows, "final_ciso_decision string, is_fraud long, risk_band string, stat_signal_count long, amount_clean double")


def test_mahalanobis_of_a_cross(spark):
    # six points on three axes: the columns are uncorrelated, so each point lies one axis from the centre
    points = [(a * s, b * s, c * s) for a, b, c in ((1, 0, 0), (0, 10, 0), (0, 0, 100)) for s in (1, -1)]
    rows = spark.createDataFrame([tuple(map(float, p)) for p in points], "amount_clean double, balance_clean double, account_age_minutes double")
    found = mahalanobis(rows).collect()
    # the sample variance of each axis is 2 / 5
    assert [r.stat_mahalanobis_score for r in found] == pytest.approx([math.sqrt(5 / 2)] * 6)


def test_reports_carry_only_what_they_read(spark, sf_small):
    from txnrisk.plans.scoring import detector_frame

    columns = set(detector_frame(spark, sf_small).columns)
    assert {"customer_key", "attack_type", "is_fraud", "stat_is_iso_anomaly"} <= columns
    assert not columns & {"full_name", "email_address", "billing_address", "shipping_address", "user_agent"}


def test_whole_rows_are_stored_only_where_they_must_be(spark, sf_small, monkeypatch):
    from txnrisk.operators import blocks, detectors
    from txnrisk.plans import scoring
    from txnrisk.session import materialize

    stored = []

    def noted(df):
        stored.append(set(df.columns))
        return materialize(df)

    for module in (blocks, detectors, scoring):
        monkeypatch.setattr(module, "materialize", noted)
    scoring.scored_frame(spark, sf_small)
    # before and after they are placed, with all findings, and with the forest's score
    assert sum("attack_type" in columns for columns in stored) == 4
