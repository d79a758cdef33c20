"""Jobs for investigators and the gateway: reference statements over whole tables, and small rows worked by hand."""

import datetime as dt

import pytest
from txnrisk.operators import investigation as V
from txnrisk.operators.gateway import customer_state, device_state
from txnrisk.operators.history import customer_activity, device_history
from txnrisk.plans import medallion


def test_gateway_state_equals_the_features_of_a_further_transaction(spark, sf_small):
    silver = medallion.silver_frame(spark, sf_small)
    as_of = silver.selectExpr("max(transaction_timestamp)").first()[0]
    state = {r.customer_id: r for r in customer_state(silver, as_of).collect()}
    devices = {r.device_id: r.device_risk_score for r in device_state(silver, as_of).collect()}
    chosen = sorted(state)[:20]
    source = silver.where(silver.customer_id.isin(chosen)).dropDuplicates(["customer_id"]).collect()
    further = [r.asDict() | {"transaction_id": "~last", "transaction_timestamp": as_of, "amount_clean": 50.0} for r in source]
    rows = silver.union(spark.createDataFrame([tuple(r[c] for c in silver.columns) for r in further], silver.schema))
    found = customer_activity(rows).where("transaction_id = '~last'").collect()
    assert len(found) == len(chosen)
    for r in found:
        s = state[r.customer_id]
        assert (r.velocity_1h, r.velocity_24h, r.time_since_last_txn) == (s.velocity_1h, s.velocity_24h, s.time_since_last_txn)
        assert r.avg_amount_deviation == pytest.approx(50.0 / s.recent_mean_amount)
    one = spark.createDataFrame([tuple(further[0][c] for c in silver.columns)], silver.schema)
    seen = device_history(silver.union(one)).where("transaction_id = '~last'").first()
    assert seen.device_risk_score == devices[seen.device_id]


def test_rings_reach_through_others(spark):
    rows = [("a", "d1", "i0", 0, 1.0), ("a", "d1", "i0", 0, 1.0), ("b", "d1", "i1", 1, 2.0), ("c", None, "i1", 0, 4.0), ("e", None, None, 1, 8.0), ("f", None, "d1", 0, 16.0)]
    prepared = spark.createDataFrame(rows, "customer_key string, device_id string, ip_address string, is_fraud long, amount_clean double")
    got = sorted(tuple(r) for r in V.ring_members(prepared).collect())
    assert got == [("a", "a", 1, 3, 4, 1, 8.0), ("b", "a", 2, 3, 4, 1, 8.0), ("c", "a", 1, 3, 4, 1, 8.0)]
    assert V.ring_members(prepared.where("false")).count() == 0


def test_merchants_before_the_first_fraud(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [
        ("v", "m", day(1), 0), ("v ", "m", day(2), 0), ("v", "x", day(3), 1), ("v", "late", day(3), 0),
        ("w", None, day(5), 1), ("o", "m", day(9), 0), ("p", "late", day(1), 0), ("q", "never", day(1), None),
    ]
    current = spark.createDataFrame(rows, "customer_id string, merchant_name string, transaction_timestamp timestamp, is_fraud long")
    got = {r.merchant_name: tuple(r)[1:] for r in V.merchant_exposure(current).collect()}
    assert got == {"m": (1, 1, 0.5, 0.5, 1.0), "x": (0, 0, 0.0, 0.0, None), "late": (0, 1, 0.0, 0.5, 0.0)}


def best_steps(labelled):
    """Least squares by the largest mean over starts of the smallest mean over ends."""
    scores = sorted({s for s, _ in labelled})

    def mean(low, high):
        inside = [y for s, y in labelled if low <= s <= high]
        return sum(inside) / len(inside)

    return {s: max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}
