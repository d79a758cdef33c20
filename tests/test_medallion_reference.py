"""Silver and gold jobs against their reference statements."""

import pytest

from tests.helpers import assert_same_rows
from txnrisk.plans import medallion as M
from txnrisk.plans import reference_sql as R

CASES = [
    ("silver_names_contacts", R.SILVER_NAMES_CONTACTS),
    ("silver_amounts", R.SILVER_AMOUNTS),
    ("silver_codes", R.SILVER_CODES),
    ("silver_times", R.SILVER_TIMES),
    ("silver_rebuild", R.SILVER_REBUILD),
    ("silver_rejects", R.SILVER_REJECTS),
    ("gold_row_features", R.GOLD_ROW_FEATURES),
    ("customer_velocity", R.CUSTOMER_VELOCITY),
    ("customer_recency_deviation", R.CUSTOMER_RECENCY_DEVIATION),
    ("device_history_count", R.DEVICE_HISTORY_COUNT),
    ("watchlist_flags", R.WATCHLIST_FLAGS),
    ("baseline_decision", R.BASELINE_DECISION),
    ("baseline_decision_summary", R.BASELINE_DECISION_SUMMARY),
    ("gold_rebuild", R.GOLD_REBUILD),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_mid, name, sql):
    assert_same_rows(getattr(M, name)(spark, sf_mid), sql, sf_mid)
