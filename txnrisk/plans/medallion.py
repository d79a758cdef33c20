"""Landing, silver and gold jobs over a folder of input tables.

Each job takes ``(spark, folder)``. Jobs that write tables also take the path of the table to write; without one they
write a new table in the shared checkpoint folder. They return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import cleanse, incremental
from txnrisk.operators.features import add_row_features
from txnrisk.operators.gold import to_gold
from txnrisk.operators.history import customer_activity, device_history
from txnrisk.operators.incremental import merge_current
from txnrisk.operators.rules import add_baseline_decision, add_watchlist_flags
from txnrisk.schemas import GOLD_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA
from txnrisk.session import work_dir
from txnrisk.sources import land_raw, read_raw, read_table, read_watchlists, replace_table
from txnrisk.sources.tables import is_folder


def silver_frame(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.to_silver(read_raw(spark, folder))


def gold_frame(spark: SparkSession, folder: str) -> DataFrame:
    lists = read_watchlists(spark, folder)
    return to_gold(silver_frame(spark, folder), *lists)


def raw_batch_land(spark: SparkSession, folder: str, table: str | None = None, reset: bool = False) -> DataFrame:
    """Land the raw rows as one batch and return the raw table."""
    path = table or work_dir(spark, "raw")
    land_raw(read_raw(spark, folder), path, reset=reset)
    return read_table(spark, path, RAW_SCHEMA)


def silver_rebuild(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the silver table with all cleaned raw rows and return it."""
    return replace_table(silver_frame(spark, folder), table or work_dir(spark, "silver"), SILVER_SCHEMA)


def silver_rejects(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write the raw rows silver drops, with the reason, to a quarantine table and return it."""
    rejects = cleanse.silver_rejects(read_raw(spark, folder))
    return replace_table(rejects, table or work_dir(spark, "rejects"), rejects.schema)


def gold_rebuild(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the gold table with features of all silver rows and return it."""
    return replace_table(gold_frame(spark, folder), table or work_dir(spark, "gold"), GOLD_SCHEMA)


def current_transactions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge all silver rows into a table with one current row per transaction, so that re-deliveries count once."""
    return merge_current(silver_frame(spark, folder), table or work_dir(spark, "current"))


def silver_names_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.silver_names_contacts(read_raw(spark, folder))


def silver_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.silver_amounts(read_raw(spark, folder))


def silver_codes(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.silver_codes(read_raw(spark, folder))


def silver_times(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.silver_times(read_raw(spark, folder))


def gold_row_features(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["account_age_minutes", "hour_of_day", "day_of_week", "amount_to_balance_ratio",
            "log_amount", "zip_mismatch", "is_high_risk_country", "is_fresh_account"]
    return silver_frame(spark, folder).transform(add_row_features).select("transaction_id", "ingested_at", *cols)


def customer_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return silver_frame(spark, folder).transform(customer_activity).select(
        "transaction_id", "ingested_at", "customer_id", "transaction_timestamp", "velocity_1h", "velocity_24h")


def customer_recency_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return silver_frame(spark, folder).transform(customer_activity).select(
        "transaction_id", "ingested_at", "customer_id", "transaction_timestamp",
        "time_since_last_txn", "avg_amount_deviation")


def device_history_count(spark: SparkSession, folder: str) -> DataFrame:
    return silver_frame(spark, folder).transform(device_history).select(
        "transaction_id", "ingested_at", "device_id", "transaction_timestamp", "device_risk_score")


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    lists = read_watchlists(spark, folder)
    return add_watchlist_flags(silver_frame(spark, folder), *lists)


def watchlist_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).select(
        "transaction_id", "ingested_at", "is_bot_agent", "is_bad_ip", "is_drop_house",
        "is_bin_attack", "is_midnight_ghost")


def _decided(spark: SparkSession, folder: str) -> DataFrame:
    return _flagged(spark, folder).transform(add_row_features).transform(add_baseline_decision)


def baseline_decision(spark: SparkSession, folder: str) -> DataFrame:
    return _decided(spark, folder).select("transaction_id", "ingested_at", "amount_clean", "sql_baseline_flag")


def baseline_decision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, money and frauds per baseline rule decision."""
    fraud = F.col("is_fraud") == 1
    return (
        _decided(spark, folder)
        .groupBy("sql_baseline_flag")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount_clean").alias("amount"),
            F.count_if(fraud).alias("frauds"),
            F.coalesce(F.sum(F.when(fraud, F.col("amount_clean"))), F.lit(0.0)).alias("fraud_amount"),
        )
    )


# ---- incremental and streaming refresh ---------------------------------------------------

HIGH_WATER_DEFAULT = "2026-09-15 01:30:00"


def high_water_new_rows(spark: SparkSession, folder: str, mark: str = HIGH_WATER_DEFAULT) -> DataFrame:
    """Raw rows ingested strictly after ``mark`` (a target table's latest ingest stamp)."""
    import datetime as dt

    return incremental.raw_rows_after(read_raw(spark, folder), dt.datetime.fromisoformat(mark))


def silver_increment(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append newly ingested raw rows to the silver table; return the appended rows."""
    return incremental.silver_increment(read_raw(spark, folder), table or work_dir(spark, "silver"))


def gold_increment(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append gold rows for all silver rows newer than the gold table; return them."""
    silver = work_dir(spark, "silver")
    replace_table(silver_frame(spark, folder), silver, SILVER_SCHEMA)
    return incremental.gold_increment(silver, table or work_dir(spark, "gold"), *read_watchlists(spark, folder))


def medallion_refresh(spark: SparkSession, folder: str, tables: str | None = None, reset: bool = False) -> DataFrame:
    """Refresh the tables ``silver`` and then ``gold`` in the folder ``tables``; by increments unless ``reset``."""
    base = tables or work_dir(spark, "medallion")
    return incremental.medallion_refresh(read_raw(spark, folder), f"{base}/silver", f"{base}/gold", *read_watchlists(spark, folder), reset=reset)


def silver_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw table of ``folder``, one file or a folder of files, into silver and return what the stream wrote."""
    from txnrisk.streaming import start_silver_stream

    base = work_dir(spark, "silver-stream")
    table = f"{folder.rstrip('/')}/raw_transactions.parquet"
    # a stream reads folders: the table itself, or the one file of that name
    source = (table, None) if is_folder(spark, table) else (folder, "raw_transactions.parquet")
    query = start_silver_stream(spark, source[0], f"{base}/silver", f"{base}/checkpoint", file_glob=source[1])
    query.awaitTermination()
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{base}/silver")


def gold_stream(spark: SparkSession, folder: str, arrivals: int = 3) -> DataFrame:
    """Stream silver into gold as loads arrive: whole loads, in ingest order, in ``arrivals`` parts.

    The stream stops after each part and resumes from its checkpoint when the next one has been written.
    """
    from txnrisk.streaming import start_gold_stream
    from txnrisk.streaming.jobs import read_stream_gold

    base = work_dir(spark, "gold-stream")
    silver = silver_frame(spark, folder)
    # one stamp for each load run
    stamps = sorted(r[0] for r in silver.select("ingested_at").distinct().collect() if r[0] is not None)
    size = max(1, -(-len(stamps) // arrivals))
    for i in range(0, max(1, len(stamps)), size):
        part = F.coalesce(F.col("ingested_at") < F.lit(stamps[i + size]), F.lit(True)) if i + size < len(stamps) else F.lit(True)
        start = F.coalesce(F.col("ingested_at") >= F.lit(stamps[i]), F.lit(False)) if i else F.lit(True)
        silver.where(part & start).write.mode("append").parquet(f"{base}/silver")
        start_gold_stream(spark, f"{base}/silver", f"{base}/history", f"{base}/gold", f"{base}/checkpoint",
                          *read_watchlists(spark, folder)).awaitTermination()
    return read_stream_gold(spark, f"{base}/gold")


# ---- privacy-safe exports and history statistics ---------------------------------------------

def ip_address_hash(spark: SparkSession, folder: str, salt: str = "") -> DataFrame:
    """SHA-256 (lower-case hex) of salt + IP address per silver row; NULL for a NULL address."""
    ip = F.col("ip_address")
    return silver_frame(spark, folder).select(
        "transaction_id", "ingested_at", "ip_address",
        F.sha2(F.concat(F.lit(salt), ip), 256).alias("secure_ip_hash"))


def contact_pii_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Masked cleaned email and phone per silver row."""
    from txnrisk.functions import mask_email, mask_phone

    return silver_frame(spark, folder).select(
        "transaction_id", "ingested_at",
        mask_email("email_address").alias("email_masked"), mask_phone("phone_number").alias("phone_masked"))


def customer_past_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation and median of each customer's strictly earlier amounts."""
    from txnrisk.operators.history import past_amount_stats

    columns = ["transaction_id", "ingested_at", "customer_id", "transaction_timestamp"]
    rows = past_amount_stats(silver_frame(spark, folder).select(*columns, "amount_clean"))
    return rows.select(*columns, "past_count", "past_mean", "past_std", "past_median")
