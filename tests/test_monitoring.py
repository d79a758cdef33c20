"""Monitoring reports on small rows built here, and their laws over whole tables."""

import math

import pytest
from txnrisk.plans import medallion, monitoring


def test_load_quality_accounts_for_every_silver_row(spark, sf_small):
    quality = {r.ingested_at: r.raw_rows - r.rejects_amount - r.rejects_timestamp - r.rejects_both for r in monitoring.silver_load_quality(spark, sf_small).collect()}
    silver = {r.ingested_at: r["count"] for r in medallion.silver_frame(spark, sf_small).groupBy("ingested_at").count().collect()}
    assert {k: n for k, n in quality.items() if n} == silver
