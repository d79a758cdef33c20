"""Reads see new files, jobs read only what they need, and training takes long code lists."""

import datetime as dt
import random
import threading

from pyspark.sql import functions as F
from txnrisk.functions import full_name
from txnrisk.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from txnrisk.sources.tables import read_raw


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_file_that_lands_between_two_reads_is_seen(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/raw_transactions.parquet").limit(100)
    path = str(tmp_path / "raw_transactions.parquet")
    raw.coalesce(1).write.parquet(path)
    first = read_raw(spark, str(tmp_path)).count()
    raw.coalesce(1).write.mode("append").parquet(path)
    assert read_raw(spark, str(tmp_path)).count() == 2 * first == 200


def made_up_gold(spark, days, codes, rows=1500):
    """Invented feature rows over a span of days."""
    rng = random.Random(1)
    start = dt.datetime(2026, 1, 1)
    data = [(f"t{i}", start + dt.timedelta(days=days * i / rows), int(i % 7 == 0), f"m{rng.randrange(codes)}", 900.0 * (i % 7 == 0) + rng.random()) for i in range(rows)]
    df = spark.createDataFrame(data, "transaction_id string, transaction_timestamp timestamp, is_fraud long, code string, amount double")
    return df.select(
        "transaction_id", "transaction_timestamp", "is_fraud", F.col("transaction_timestamp").alias("ingested_at"),
        *[(F.col("code") if c == "merchant_category_code" else F.lit("x")).alias(c) for c in CATEGORICAL_FEATURES],
        *[(F.col("amount") if c == "amount_clean" else F.lit(1.0)).alias(c) for c in NUMERIC_FEATURES],
    )


def test_accents_written_apart_do_not_start_words(spark):
    row = spark.range(1).select(full_name(F.lit("RENE\u0301E"), F.lit("d'ARC")).alias("n")).first()
    assert row["n"] == "Rene\u0301e D'Arc"
