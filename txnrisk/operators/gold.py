"""Silver to gold: row features, history windows, watchlist flags and the rule decision."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.operators.features import add_row_features
from txnrisk.operators.history import HOT_KEY_ROWS, customer_activity, device_history, hot_key_sets
from txnrisk.operators.rules import add_baseline_decision, add_watchlist_flags
from txnrisk.schemas import GOLD_SCHEMA, conform


def behaviour_features(silver: DataFrame, max_rows_per_key: int = HOT_KEY_ROWS) -> DataFrame:
    """Silver rows with row features and customer and device history, which is all that the classifier reads."""
    hot = hot_key_sets(silver, ["customer_id", "device_id"], max_rows_per_key)
    return (
        silver.transform(add_row_features)
        .transform(lambda df: customer_activity(df, hot=hot["customer_id"], known=True))
        .transform(lambda df: device_history(df, hot=hot["device_id"], known=True, counted=silver))
    )


def to_gold(silver: DataFrame, bad_ips: DataFrame, drop_houses: DataFrame, target_bins: DataFrame,
            keep=(), max_rows_per_key: int = HOT_KEY_ROWS) -> DataFrame:
    """Gold rows, one per silver row, with the 19 feature, flag and decision columns.

    Plan: one exchange by customer for the customer windows, one by device
    for the device count, and broadcast joins for the three
    size-checked watchlists; row features are plain projections. Columns
    named in ``keep`` are carried through after the gold columns. Customers and
    devices with more than ``max_rows_per_key`` rows are exchanged by day, too.
    """
    out = (
        behaviour_features(silver, max_rows_per_key)
        .transform(lambda df: add_watchlist_flags(df, bad_ips, drop_houses, target_bins))
        .transform(add_baseline_decision)
    )
    return conform(out, GOLD_SCHEMA) if not keep else out.select(*GOLD_SCHEMA.names, *keep)
