"""Hand-worked cases of single operators, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from txnrisk.functions import canonical_country, full_name, mask_email, mask_phone, parse_event_time, parse_money
from txnrisk.functions.text import clean_email, clean_phone
from txnrisk.operators import detectors as D
from txnrisk.operators.features import add_row_features
from txnrisk.operators.history import customer_activity
from txnrisk.operators.scoring import composite, final_decision, risk_reason

T0 = dt.datetime(2024, 1, 1, 10, 0)


def _one(spark, col_expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col_expr).collect()]


def test_names_contacts(spark):
    df = spark.createDataFrame([(" ANN-MARIE ", None), ("n/a", "null")], "a string, b string")
    assert [r[0] for r in df.select(full_name("a", "b")).collect()] == ["Ann-Marie", "N/A Null"]
    assert _one(spark, clean_email("v"), ["N/A", "", " Sam@X.org ", None]) == [None, "", "sam@x.org", None]
    assert _one(spark, clean_phone("v"), ["null", "N/A", "", " 555 "]) == [None, "N/A", "", "555"]


def test_money_country_time(spark):
    assert _one(spark, parse_money("v"), ["$1,200.50", "USD 1200.50", " 1200.50 ", "-5.00", "12,50", "N/A", "", "1.2.3", None]) == [
        1200.5, 1200.5, 1200.5, 5.0, 1250.0, None, None, None, None]
    assert _one(spark, canonical_country("v"), ["u.s.a", "Switzerland", " fr ", "", "GB"]) == ["USA", "CH", "FR", "", "UK"]
    got = _one(spark, parse_event_time("v"), ["05-Mar-2024 12:07 AM", "2024-02-30 00:00:00", "03/05/2024 14:07",
                                              "2024-03-05T14:07:09.123", "yesterday 9pm"])
    assert got == [dt.datetime(2024, 3, 5, 0, 7), None, dt.datetime(2024, 3, 5, 14, 7),
                   dt.datetime(2024, 3, 5, 14, 7, 9, 123000), None]


def test_masks(spark):
    # made-up contact values
    assert _one(spark, mask_email("v"), ["sam@x.org", "@x.org", "k***@x.test", None]) == ["s***@x.org", "@x.org", "k***@x.test", None]
    assert _one(spark, mask_phone("v"), ["555-0134", "123", "(447) 555-0186", None]) == ["****0134", "123", "****0186", None]


def test_age_and_fresh_account(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 50), dt.datetime(2024, 1, 1, 0, 1, 10)),
            (dt.datetime(2024, 1, 1, 0, 1, 30), dt.datetime(2024, 1, 1, 0, 0, 0)),
            (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=4319)),
            (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=4320))]
    df = spark.createDataFrame(rows, "account_creation_date timestamp, transaction_timestamp timestamp") \
        .withColumns({"amount_clean": F.lit(1.0), "balance_clean": F.lit(0.0), "billing_zip": F.lit("1"),
                      "shipping_zip": F.lit(None).cast("string"), "merchant_country": F.lit("RU")})
    out = df.transform(add_row_features).collect()
    assert [r.account_age_minutes for r in out] == [0, -1, 4319, 4320]
    assert [r.is_fresh_account for r in out] == [1, 1, 1, 0]
    assert out[0].amount_to_balance_ratio is None and out[0].zip_mismatch is None and out[0].is_high_risk_country == 1


def _history(spark):
    times = [T0, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1),
             T0 + dt.timedelta(days=1)]
    amounts = [10.0, 20.0, 30.0, 20.0, 500.0]
    rows = [(f"t{i + 1}", "c1", ts, x, 100.0, "5411", f"m{i}") for i, (ts, x) in enumerate(zip(times, amounts))]
    return spark.createDataFrame(
        rows, "transaction_id string, customer_id string, transaction_timestamp timestamp, amount_clean double, "
              "balance_clean double, merchant_category_code string, merchant_name string"
    ).withColumn("ingested_at", F.lit(dt.datetime(2024, 2, 1))).withColumn("customer_key", F.col("customer_id"))


@pytest.mark.parametrize("limit", [None, 0])
def test_one_customer_history(spark, limit):
    out = customer_activity(_history(spark), max_rows_per_key=limit).orderBy("transaction_id").collect()
    assert [r.velocity_1h for r in out] == [0, 1, 3, 3, 0]
    assert [r.velocity_24h for r in out] == [0, 1, 3, 3, 4]
    assert [r.time_since_last_txn for r in out] == [None, 30, 30, 0, 1380]
    assert [r.avg_amount_deviation for r in out] == [None, 2.0, 2.0, 1.0, 25.0]


def test_one_customer_detectors(spark):
    out = D.customer_window_stats(_history(spark)).orderBy("transaction_id").collect()
    assert [r.stat_is_iqr_anomaly for r in out] == [0, 1, 1, 0, 1]
    assert [round(r.stat_zscore, 6) for r in out] == [0, 0, 2.12132, 0, 58.787754]
    assert [round(r.stat_modified_zscore, 5) for r in out] == [0, 0, 1.01175, 0, 32.376]
    assert [r.stat_amount_percentile for r in out] == [1, 1, 1, 0.75, 1]
    assert [r.stat_txns_last_1h for r in out] == [1, 2, 2, 3, 1]
    assert [round(r.stat_poisson_pvalue, 6) for r in out] == [0.00995, 0.264241, 0.593994, 0.57681, 0.981684]
    assert [r.stat_is_poisson_anomaly for r in out] == [1, 0, 0, 0, 0]


def test_structuring_and_benford(spark):
    rows = [("a", x) for x in (489.5, 499.5, 0.4, 990.2, 1000.0)]
    df = spark.createDataFrame(rows, "customer_key string, amount_clean double")
    out = df.transform(D.structuring).collect()
    assert [(r.stat_is_round_amount, r.stat_is_structuring) for r in out] == [(0, 1), (1, 0), (1, 0), (0, 1), (1, 0)]
    rows = [("a", x, "1", None, "m") for x in (0.07, 80.0, 900.0, 12.0)] + [("b", x, "1", None, "m") for x in (70.0, 10.0)]
    df = spark.createDataFrame(rows, "customer_key string, amount_clean double, merchant_category_code string, "
                                     "x string, merchant_name string")
    tot = {r.customer_key: r.stat_benford_hi_ratio for r in D.customer_totals(df).collect()}
    assert tot == {"a": 0.75, "b": 0.5}


def test_entropy_values(spark):
    rows = [("a", "1"), ("a", "1"), ("b", "1"), ("b", "2"), ("c", None)]
    df = spark.createDataFrame(rows, "customer_key string, merchant_category_code string").withColumn("amount_clean", F.lit(1.0))
    ent = {r.customer_key: r.stat_behavior_entropy for r in D.customer_totals(df).collect()}
    assert abs(ent["a"]) < 1e-8 and abs(ent["b"] - 1.0) < 1e-8 and ent["c"] == 0.0


def test_rare_paths_and_rings(spark):
    rows = [("x -> y",)] * 4 + [("y -> z",)] * 5 + [(None,)]
    df = spark.createDataFrame(rows, "behavior_path string")
    out = df.transform(D.rare_paths).collect()
    flags = {(r.behavior_path, r.stat_is_rare_behavior_path) for r in out}
    assert flags == {("x -> y", 1), ("y -> z", 0), (None, 0)}
    ring = [(f"c{i}", "d1", "ip7") for i in range(7)] + [(f"c{i}", "d2", "ip8") for i in range(8)] \
        + [(f"c{i}", "d3", None) for i in range(8, 16)]
    df = spark.createDataFrame(ring, "customer_id string, device_id string, ip_address string")
    got = {(r.device_id, r.stat_is_fraud_ring) for r in df.transform(D.ring_sizes).collect()}
    assert got == {("d1", 0), ("d2", 1), ("d3", 1)}
    nulls = spark.createDataFrame([(f"c{i}", None, "ipx") for i in range(3)], "customer_id string, device_id string, ip_address string")
    assert all(r.stat_device_shared_users is None for r in nulls.transform(D.ring_sizes).collect())
    approx = {(r.device_id, r.stat_device_shared_users, r.stat_is_fraud_ring) for r in df.transform(D.approx_ring_sizes).collect()}
    assert approx == {("d1", 7, 0), ("d2", 8, 1), ("d3", 8, 1)}


def test_small_rings_on_busy_keys_are_counted_exactly(spark):
    rows = [(f"c{d}_{i}", f"d{d}", None) for d in range(200) for i in range(7 + d % 2)] + [(f"c{i}", "big", None) for i in range(3000)]
    df = spark.createDataFrame(rows, "customer_id string, device_id string, ip_address string")
    # a coarse sketch for every key shows at once what a fine one does rarely
    got = {r.device_id: (r.stat_device_shared_users, r.stat_is_fraud_ring) for r in D.approx_ring_sizes(df, rsd=0.2, sketch_rows=0).collect()}
    assert got.pop("big")[1] == 1
    assert got == {f"d{d}": (7 + d % 2, d % 2) for d in range(200)}


FLAGS = ["stat_is_iso_anomaly", "stat_is_velocity_anomaly", "stat_is_fraud_ring", "stat_is_maha_anomaly",
         "stat_is_zscore_anomaly", "stat_is_mad_anomaly", "stat_is_structuring", "stat_is_odd_hour",
         "stat_is_poisson_anomaly", "stat_is_iqr_anomaly", "stat_is_benford_anomaly", "stat_is_high_entropy",
         "stat_is_rare_behavior_path"]
WEIGHTED = ["stat_is_iso_anomaly", "stat_is_velocity_anomaly", "stat_is_fraud_ring", "stat_is_poisson_anomaly",
            "stat_is_maha_anomaly", "stat_is_zscore_anomaly", "stat_is_structuring", "stat_is_odd_hour"]


def test_decision_table(spark):
    cases = [
        (0.10, ["stat_is_poisson_anomaly"], 1, 10.5, "LOW", "DEFCON 4: CLEAR"),
        (0.10, ["stat_is_poisson_anomaly", "stat_is_iqr_anomaly"], 2, 10.5, "LOW", "DEFCON 2: REQUIRE OTP"),
        (0.10, ["stat_is_fraud_ring"], 1, 12.5, "LOW", "DEFCON 2: REQUIRE OTP"),
        (0.50, [], 0, 27.5, "LOW", "DEFCON 2: REQUIRE OTP"),
        (0.75, [], 0, 41.25, "MEDIUM", "DEFCON 1: CRITICAL BLOCK"),
        (0.70, WEIGHTED, 8, 76.5, "CRITICAL", "DEFCON 1: CRITICAL BLOCK"),
    ]
    rows = [tuple([float(ai)] + [1 if f in flags else 0 for f in FLAGS]) for ai, flags, *_ in cases]
    schema = "ai_fraud_score double, " + ", ".join(f"{f} bigint" for f in FLAGS)
    out = final_decision(composite(spark.createDataFrame(rows, schema)), 0.5).collect()
    for r, (_, _, n, score, band, decision) in zip(out, cases):
        assert (r.stat_signal_count, r.composite_risk_score, r.risk_band, r.final_ciso_decision) == (n, score, band, decision)


def test_bands_and_reason(spark):
    rows = [(s,) for s in (30.0, 55.0, 75.0, 75.01)]
    df = spark.createDataFrame(rows, "s double").select(F.col("s").alias("ai_fraud_score"))
    df = df.select((F.col("ai_fraud_score") / 55).alias("ai_fraud_score"), *[F.lit(0).cast("long").alias(f) for f in FLAGS])
    assert [r.risk_band for r in composite(df).collect()] == ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
    rows = [tuple([0.825] + [1 if f in ("stat_is_iso_anomaly", "stat_is_rare_behavior_path") else 0 for f in FLAGS]),
            tuple([0.1] + [0] * len(FLAGS))]
    schema = "ai_fraud_score double, " + ", ".join(f"{f} bigint" for f in FLAGS)
    got = [r.risk_reason for r in risk_reason(spark.createDataFrame(rows, schema)).collect()]
    assert got == ["AI high score (0.82) | Unsupervised anomaly (Isolation Forest) | Rare merchant transition",
                   "No strong signals"]


def test_scored_publish_schema(spark, sf_small):
    from txnrisk.plans.scoring import scored_publish
    from txnrisk.schemas import SCORED_SCHEMA

    out = scored_publish(spark, sf_small)
    assert len(out.columns) == 91 and out.schema == SCORED_SCHEMA
    rows = out.select("ip_address", "secure_ip_hash").limit(5).collect()
    import hashlib

    assert all(r.secure_ip_hash == hashlib.sha256(r.ip_address.encode()).hexdigest() for r in rows if r.ip_address)


def test_paths_of_another_column_and_least_history(spark):
    hour = lambda h, m: dt.datetime(2024, 1, 1, h, m)
    rows = [("a", f"t{i}", hour(10 + i // 2, 30 * (i % 2)), c, 5.0, 9.0) for i, c in enumerate(["5411", "7995", None])]
    prep = spark.createDataFrame(rows, "customer_key string, transaction_id string, transaction_timestamp timestamp, merchant_category_code string, amount_clean double, balance_clean double")
    prep = prep.withColumn("ingested_at", F.col("transaction_timestamp"))
    placed = D.in_time_order(D.hourly_bursts(prep))
    found = D.running_stats(placed, state="merchant_category_code")
    flagged = {n: [r.stat_is_poisson_anomaly for r in D.poisson_bursts(found, min_history=n).orderBy("transaction_id").collect()] for n in (0, 1)}
    assert [r.behavior_path for r in found.orderBy("transaction_id").collect()] == ["FIRST_TXN -> 5411", "5411 -> 7995", None]
    assert flagged == {0: [1, 0, 0], 1: [0, 0, 0]}
