"""Fixed schemas of the raw, silver and gold transaction tables.

Tables are matched by column name, never by position, so every writer selects
``schema.names`` before writing.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_COLUMNS = [
    "transaction_id", "transaction_timestamp", "account_creation_date", "ingested_at",
    "amount_raw", "current_balance_raw", "currency_code", "transaction_type",
    "transaction_status", "customer_id", "first_name", "last_name", "email_address",
    "phone_number", "billing_address", "shipping_address", "billing_zip", "shipping_zip",
    "card_bin", "card_last4", "card_network", "card_type", "merchant_id", "merchant_name",
    "merchant_category_code", "merchant_country", "ip_address", "user_agent", "device_id",
    "channel", "entry_mode", "cvv_response_code", "avs_response", "auth_response_code",
    "three_d_secure_status", "is_fraud", "attack_type",
]

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

_SILVER_TYPES = [
    ("transaction_id", StringType()), ("full_name", StringType()),
    ("email_address", StringType()), ("phone_number", StringType()),
    ("amount_clean", DoubleType()), ("balance_clean", DoubleType()),
    ("currency_code", StringType()), ("transaction_type", StringType()),
    ("transaction_status", StringType()), ("merchant_country", StringType()),
    ("billing_zip", StringType()), ("shipping_zip", StringType()),
    ("billing_address", StringType()), ("shipping_address", StringType()),
    ("card_bin", StringType()), ("card_last4", StringType()),
    ("card_network", StringType()), ("card_type", StringType()),
    ("merchant_id", StringType()), ("merchant_name", StringType()),
    ("merchant_category_code", StringType()), ("ip_address", StringType()),
    ("user_agent", StringType()), ("device_id", StringType()),
    ("channel", StringType()), ("entry_mode", StringType()),
    ("cvv_response_code", StringType()), ("avs_response", StringType()),
    ("auth_response_code", StringType()), ("three_d_secure_status", StringType()),
    ("transaction_timestamp", TimestampType()), ("account_creation_date", TimestampType()),
    ("customer_id", StringType()), ("attack_type", StringType()),
    ("is_fraud", LongType()), ("ingested_at", TimestampType()),
]

SILVER_SCHEMA = StructType([StructField(n, t, True) for n, t in _SILVER_TYPES])
SILVER_COLUMNS = SILVER_SCHEMA.names

GOLD_FEATURE_TYPES = [
    ("account_age_minutes", LongType()), ("hour_of_day", LongType()),
    ("day_of_week", LongType()), ("amount_to_balance_ratio", DoubleType()),
    ("log_amount", DoubleType()), ("zip_mismatch", LongType()),
    ("is_high_risk_country", LongType()), ("is_fresh_account", LongType()),
    ("velocity_1h", LongType()), ("velocity_24h", LongType()),
    ("time_since_last_txn", LongType()), ("avg_amount_deviation", DoubleType()),
    ("device_risk_score", LongType()), ("is_bot_agent", LongType()),
    ("is_bad_ip", LongType()), ("is_drop_house", LongType()),
    ("is_bin_attack", LongType()), ("is_midnight_ghost", LongType()),
    ("sql_baseline_flag", StringType()),
]

GOLD_SCHEMA = StructType(
    list(SILVER_SCHEMA.fields) + [StructField(n, t, True) for n, t in GOLD_FEATURE_TYPES]
)
GOLD_COLUMNS = GOLD_SCHEMA.names

# Model input: eight categorical and thirteen numeric features.
CATEGORICAL_FEATURES = [
    "currency_code", "transaction_type", "merchant_category_code", "merchant_country",
    "card_network", "card_type", "channel", "entry_mode",
]
NUMERIC_FEATURES = [
    "amount_clean", "balance_clean", "account_age_minutes", "amount_to_balance_ratio",
    "hour_of_day", "day_of_week", "zip_mismatch", "is_fresh_account", "velocity_1h",
    "velocity_24h", "time_since_last_txn", "avg_amount_deviation", "device_risk_score",
]
MODEL_FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES


def conform(df, schema: StructType):
    """Select and cast ``df`` to ``schema`` by column name."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

# Columns the scoring run adds to gold in the published scored table.
SCORED_EXTRA_TYPES = [
    ("ai_fraud_score", DoubleType()), ("composite_risk_score", DoubleType()),
    ("stat_zscore", DoubleType()), ("stat_modified_zscore", DoubleType()),
    ("stat_amount_percentile", DoubleType()), ("stat_poisson_pvalue", DoubleType()),
    ("stat_hour_deviation", DoubleType()), ("stat_mahalanobis_score", DoubleType()),
    ("stat_cosine_similarity", DoubleType()), ("stat_behavior_entropy", DoubleType()),
    ("stat_benford_hi_ratio", DoubleType()), ("stat_iso_score", DoubleType()),
    ("stat_txns_last_1h", LongType()), ("stat_device_shared_users", LongType()),
    ("stat_ip_shared_users", LongType()), ("stat_signal_count", LongType()),
    ("stat_low_sample_size", LongType()), ("stat_is_iqr_anomaly", LongType()),
    ("stat_is_zscore_anomaly", LongType()), ("stat_is_mad_anomaly", LongType()),
    ("stat_is_top_percentile", LongType()), ("stat_is_velocity_anomaly", LongType()),
    ("stat_is_poisson_anomaly", LongType()), ("stat_is_odd_hour", LongType()),
    ("stat_is_round_amount", LongType()), ("stat_is_structuring", LongType()),
    ("stat_is_maha_anomaly", LongType()), ("stat_is_high_entropy", LongType()),
    ("stat_is_rare_behavior_path", LongType()), ("stat_is_benford_anomaly", LongType()),
    ("stat_is_iso_anomaly", LongType()), ("stat_is_fraud_ring", LongType()),
    ("risk_band", StringType()), ("risk_reason", StringType()),
    ("final_ciso_decision", StringType()), ("secure_ip_hash", StringType()),
]
SCORED_SCHEMA = StructType(list(GOLD_SCHEMA.fields) + [StructField(n, t, True) for n, t in SCORED_EXTRA_TYPES])
