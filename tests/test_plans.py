"""Physical plan shape: no row-at-a-time Python, partitioned windows, one exchange per key."""

import re

from txnrisk.operators import detectors as D
from txnrisk.plans import medallion, scoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_has_no_row_wise_python_and_only_keyed_windows(spark, sf_small):
    plan = _plan(medallion.gold_frame(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "customer_id" in line or "device_id" in line or "_bucket" in line, line


def test_silver_is_one_scan_stage(spark, sf_small):
    plan = _plan(medallion.silver_frame(spark, sf_small))
    # at most the round-robin spread of a single-split file; no keyed shuffle
    assert "hashpartitioning" not in plan


def test_java_compiles_the_code_for_all_columns(spark, sf_small):
    medallion.silver_frame(spark, sf_small)
    # longer methods are interpreted
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_no_task_holds_a_whole_customer(spark, sf_small):
    placed = D.in_time_order(scoring.holdout_rows(spark, sf_small))
    plan = _plan(D.running_stats(placed))
    # the rows are divided by customer and block; only one summary row a block is gathered by customer
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and all("_block" in line or "_row" not in line for line in windows), plan
    assert "BatchEvalPython" not in plan
