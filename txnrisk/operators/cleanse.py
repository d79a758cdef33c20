"""Raw to silver: typed, cleaned transaction rows.

Everything here is a projection or a filter, so a silver build is a single
scan stage with no shuffle; Catalyst prunes raw columns a caller does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import (
    canonical_country,
    clean_email,
    clean_phone,
    full_name,
    parse_event_time,
    parse_long,
    parse_money,
    parse_stamp,
    trim_ws,
)
from txnrisk.schemas import SILVER_COLUMNS

UPPER_CODES = ("currency_code", "card_network", "cvv_response_code", "avs_response")
LOWER_CODES = ("transaction_type", "transaction_status", "channel", "entry_mode", "three_d_secure_status")
TRIM_CODES = ("auth_response_code",)

PASS_THROUGH = (
    "transaction_id", "customer_id", "billing_zip", "shipping_zip", "billing_address",
    "shipping_address", "card_bin", "card_last4", "card_type", "merchant_id",
    "merchant_name", "merchant_category_code", "ip_address", "user_agent", "device_id",
    "attack_type",
)


def name_contact_columns() -> dict:
    """Title-cased full name and emails and phones with placeholders nulled."""
    return {
        "full_name": full_name("first_name", "last_name"),
        "email_address": clean_email("email_address"),
        "phone_number": clean_phone("phone_number"),
    }


def amount_columns() -> dict:
    """Amount and balance read from messy money text."""
    return {
        "amount_clean": parse_money("amount_raw"),
        "balance_clean": parse_money("current_balance_raw"),
    }


def code_columns() -> dict:
    """Code columns with normalised case and canonical merchant countries."""
    cols = {c: F.upper(trim_ws(c)) for c in UPPER_CODES}
    cols.update({c: F.lower(trim_ws(c)) for c in LOWER_CODES})
    cols.update({c: trim_ws(c) for c in TRIM_CODES})
    cols["merchant_country"] = canonical_country("merchant_country")
    return cols


def time_columns() -> dict:
    """Event time in any of four layouts, the two stamps and the label."""
    return {
        "transaction_timestamp": parse_event_time("transaction_timestamp"),
        "account_creation_date": parse_stamp("account_creation_date"),
        "ingested_at": parse_stamp("ingested_at"),
        "is_fraud": parse_long("is_fraud"),
    }


def clean_columns() -> dict:
    """All derived silver columns keyed by output name."""
    out = {}
    for part in (name_contact_columns(), amount_columns(), code_columns(), time_columns()):
        out.update(part)
    return out


def silver_names_contacts(raw: DataFrame) -> DataFrame:
    cols = name_contact_columns()
    return raw.select("transaction_id", "ingested_at", *[v.alias(k) for k, v in cols.items()])


def silver_amounts(raw: DataFrame) -> DataFrame:
    cols = amount_columns()
    return raw.select("transaction_id", "ingested_at", *[v.alias(k) for k, v in cols.items()])


def silver_codes(raw: DataFrame) -> DataFrame:
    cols = code_columns()
    order = [
        "currency_code", "transaction_type", "transaction_status", "merchant_country",
        "card_network", "channel", "entry_mode", "cvv_response_code", "avs_response",
        "auth_response_code", "three_d_secure_status",
    ]
    return raw.select("transaction_id", "ingested_at", *[cols[k].alias(k) for k in order])


def silver_times(raw: DataFrame) -> DataFrame:
    cols = time_columns()
    return raw.select("transaction_id", *[v.alias(k) for k, v in cols.items()])


def clean_all(raw: DataFrame) -> DataFrame:
    """Every raw row with silver's typed columns, before the parse filter."""
    cols = clean_columns()
    return raw.select(
        *[cols[c].alias(c) if c in cols else F.col(c) for c in SILVER_COLUMNS]
    )


def to_silver(raw: DataFrame) -> DataFrame:
    """Silver rows: every raw row whose amount and event time parse; repeats kept."""
    return clean_all(raw).filter(
        F.col("amount_clean").isNotNull() & F.col("transaction_timestamp").isNotNull()
    )


def silver_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that silver drops, with reason 'amount', 'timestamp' or 'both'."""
    bad_amount = parse_money("amount_raw").isNull()
    bad_time = parse_event_time("transaction_timestamp").isNull()
    reason = (
        F.when(bad_amount & bad_time, "both")
        .when(bad_amount, "amount")
        .when(bad_time, "timestamp")
    )
    return (
        raw.select("transaction_id", "ingested_at", "amount_raw", "transaction_timestamp",
                   reason.alias("reject_reason"))
        .filter(F.col("reject_reason").isNotNull())
    )
