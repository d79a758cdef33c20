"""Row-level gold features: projections of one silver row, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import DEFAULTS, HIGH_RISK_COUNTRIES


def row_feature_columns(fresh_account_minutes: int = DEFAULTS.fresh_account_minutes,
                        high_risk_countries=HIGH_RISK_COUNTRIES) -> dict:
    ts = F.col("transaction_timestamp")
    age = F.timestamp_diff("MINUTE", F.col("account_creation_date"), ts)
    amount, balance = F.col("amount_clean"), F.col("balance_clean")
    country = F.col("merchant_country")
    return {
        # whole minutes, truncated toward zero; negative when the account opened later
        "account_age_minutes": age,
        "hour_of_day": F.hour(ts).cast("long"),
        "day_of_week": F.dayofweek(ts).cast("long"),  # Sunday = 1
        "amount_to_balance_ratio": F.when(balance != 0, amount / balance),
        "log_amount": F.when(amount.isNotNull(), F.log(F.greatest(amount, F.lit(1.0)))),
        "zip_mismatch": (F.col("billing_zip") != F.col("shipping_zip")).cast("long"),
        "is_high_risk_country": F.when(country.isNotNull(), country.isin(*high_risk_countries).cast("long")),
        "is_fresh_account": (age < fresh_account_minutes).cast("long"),
    }


def add_row_features(silver: DataFrame, **kwargs) -> DataFrame:
    return silver.withColumns(row_feature_columns(**kwargs))
