"""What a payment gateway looks up to score a transaction when it arrives: each customer's and device's history so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_state(silver: DataFrame, as_of: dt.datetime, recent_rows: int = 10) -> DataFrame:
    """One row per customer with the history features that a further transaction at ``as_of`` would get.

    Rows after ``as_of`` have no effect. An arriving amount divided by ``recent_mean_amount`` is its deviation. Counts
    are summed before the shuffle, and of the latest rows each task sends ``recent_rows`` per customer at most.
    """
    now, time = F.lit(as_of), F.col("transaction_timestamp")
    rows = silver.where(time <= now).select("customer_id", "transaction_timestamp", "transaction_id", "ingested_at", "amount_clean")
    age = F.unix_seconds(now) - F.unix_seconds(time)
    counts = rows.groupBy("customer_id").agg(
        F.count_if(age <= 3600).alias("velocity_1h"), F.count_if(age <= 86400).alias("velocity_24h"),
        F.max(time).alias("last_transaction_timestamp"))
    latest = Window.partitionBy("customer_id").orderBy(time.desc(), F.desc("transaction_id"), F.desc("ingested_at"))
    recent = rows.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") <= recent_rows)
    means = recent.groupBy("customer_id").agg(F.avg("amount_clean").alias("recent_mean_amount"))
    return counts.join(means, "customer_id").select(
        "customer_id", now.alias("as_of"), "velocity_1h", "velocity_24h",
        F.timestamp_diff("MINUTE", F.col("last_transaction_timestamp"), now).alias("time_since_last_txn"),
        "recent_mean_amount", "last_transaction_timestamp")


def device_state(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows of each device up to ``as_of``; rows without a device count as one device."""
    seen = silver.where(F.col("transaction_timestamp") <= F.lit(as_of))
    return seen.groupBy("device_id").agg(F.count("*").alias("device_risk_score"))
