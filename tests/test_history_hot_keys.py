"""The hot-key (day-bucketed) path of the history windows gives the plain-window results."""

import re

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from txnrisk.operators import history
from txnrisk.plans import reference_sql as R
from txnrisk.plans.medallion import silver_frame


def test_customer_windows_on_hot_path(spark, sf_mid):
    silver = silver_frame(spark, sf_mid)
    normal, hot = history.split_hot_keys(silver, "customer_id", 20)
    assert hot is not None and hot.count() > silver.count() / 2
    out = history.customer_activity(silver, max_rows_per_key=20)
    cols = ["transaction_id", "ingested_at", "customer_id", "transaction_timestamp", "velocity_1h", "velocity_24h"]
    assert_same_rows(out.select(*cols), R.CUSTOMER_VELOCITY, sf_mid)
    cols = ["transaction_id", "ingested_at", "customer_id", "transaction_timestamp", "time_since_last_txn",
            "avg_amount_deviation"]
    assert_same_rows(out.select(*cols), R.CUSTOMER_RECENCY_DEVIATION, sf_mid)


def test_device_count_on_hot_path(spark, sf_mid):
    silver = silver_frame(spark, sf_mid)
    out = history.device_history(silver, max_rows_per_key=3)
    cols = ["transaction_id", "ingested_at", "device_id", "transaction_timestamp", "device_risk_score"]
    assert_same_rows(out.select(*cols), R.DEVICE_HISTORY_COUNT, sf_mid)


def test_every_key_hot(spark, sf_small):
    silver = silver_frame(spark, sf_small)
    out = history.customer_activity(silver, max_rows_per_key=0)
    cols = ["transaction_id", "ingested_at", "customer_id", "transaction_timestamp", "velocity_1h", "velocity_24h"]
    assert_same_rows(out.select(*cols), R.CUSTOMER_VELOCITY, sf_small)


def test_past_amount_stats_on_hot_path(spark, sf_mid):
    silver = silver_frame(spark, sf_mid)
    out = history.past_amount_stats(silver, block_rows=30).select(
        "transaction_id", "ingested_at", "customer_id", "transaction_timestamp",
        "past_count", "past_mean", "past_std", "past_median")
    assert_same_rows(out, R.CUSTOMER_PAST_AMOUNT_STATS, sf_mid)


def test_gold_with_heavy_keys_matches_reference(spark, sf_mid):
    from txnrisk.operators.gold import to_gold
    from txnrisk.sources import read_watchlists

    gold = to_gold(silver_frame(spark, sf_mid), *read_watchlists(spark, sf_mid), max_rows_per_key=25)
    assert_same_rows(gold, R.GOLD_REBUILD, sf_mid)


def test_expanding_order_statistics_on_hot_path(spark, sf_mid):
    from txnrisk.operators import detectors as D
    from txnrisk.plans.scoring import prepared_holdout

    stats = D.customer_window_stats(prepared_holdout(spark, sf_mid), block_rows=500)
    keys = ["transaction_id", "ingested_at", "customer_key", "transaction_timestamp", "amount_clean"]
    assert_same_rows(stats.select(*keys, "stat_is_iqr_anomaly"), R.AMOUNT_IQR_OUTLIERS, sf_mid)
    assert_same_rows(stats.select(*keys, "stat_modified_zscore", "stat_is_mad_anomaly"), R.AMOUNT_MAD_SCORE, sf_mid)
    assert_same_rows(stats.select(*keys, "stat_amount_percentile", "stat_is_top_percentile"),
                     R.AMOUNT_RUNNING_PERCENTILE, sf_mid)
    assert_same_rows(stats.select(*keys, "stat_zscore", "stat_is_zscore_anomaly"), R.AMOUNT_ZSCORE, sf_mid)


def _one_customer(spark, rows: int):
    """One transaction a second of a single customer."""
    return spark.range(rows).selectExpr(
        "cast(id AS string) AS transaction_id", "timestamp_seconds(id) AS transaction_timestamp", "timestamp_seconds(0) AS ingested_at",
        "'c' AS customer_id", "1.0D AS amount_clean")


def test_velocities_count_each_row_once(spark):
    out = history.customer_activity(_one_customer(spark, 5000))
    frames = re.findall(r"RangeFrame, ([^,]+),", out._jdf.queryExecution().optimizedPlan().toString())
    assert frames and all("unbounded" in start for start in frames)
    last = out.where("transaction_id = '4999'").first()
    assert (last["velocity_1h"], last["velocity_24h"]) == (3600, 4999)


def test_windows_hold_one_day_of_a_busy_customer(spark):
    rows = _one_customer(spark, 100_001)
    out = history.customer_activity(rows)
    per_window = out.groupBy(F.to_date("transaction_timestamp")).count().agg(F.max("count")).first()[0]
    assert per_window == history.DAY
    assert re.search(r"hashpartitioning\(customer_id#\d+, _bucket#", out._jdf.queryExecution().executedPlan().toString())
    assert out.agg(F.max("velocity_24h")).first()[0] == 86_400
