"""Laws of the incremental and streaming refresh, on loads derived from the small tables."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from txnrisk.functions import parse_event_time
from txnrisk.operators.cleanse import to_silver
from txnrisk.plans import medallion
from txnrisk.schemas import  SILVER_SCHEMA
from txnrisk.sources import read_raw, read_table


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def _in_order_loads(spark, folder, parts=3):
    """Raw rows re-stamped to arrive the night after their event, split into ``parts`` loads."""
    raw = read_raw(spark, folder)
    ts = parse_event_time("transaction_timestamp")
    stamped = raw.where(ts.isNotNull()).withColumn(
        "ingested_at", F.date_format(F.date_add(F.to_date(ts), 1).cast("timestamp") + F.expr("INTERVAL 90 MINUTES"),
                                     "yyyy-MM-dd HH:mm:ss"))
    days = sorted(r[0] for r in stamped.select("ingested_at").distinct().collect())
    cuts = [days[len(days) * i // parts] for i in range(1, parts)]
    bounds = [None, *cuts, None]
    loads = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("ingested_at") >= lo)
        if hi is not None:
            cond = cond & (F.col("ingested_at") < hi)
        loads.append(stamped.where(cond))
    return stamped, loads


def test_two_runs_keep_one_table(spark, sf_small):
    base = tempfile.mkdtemp(prefix="txnrisk-test-")
    rows = medallion.silver_rebuild(spark, sf_small, f"{base}/rebuilt").count()
    medallion.silver_rebuild(spark, sf_small, f"{base}/rebuilt")
    assert read_table(spark, f"{base}/rebuilt", SILVER_SCHEMA).count() == rows
    first = medallion.medallion_refresh(spark, sf_small, f"{base}/tables").collect()
    again = medallion.medallion_refresh(spark, sf_small, f"{base}/tables").collect()
    assert [r.rows_written for r in first] == [r.rows_total for r in first] == [r.rows_total for r in again]
    assert [r.rows_written for r in again] == [0, 0]


def test_silver_stream_reads_a_file_or_a_folder(spark, sf_small):
    base = tempfile.mkdtemp(prefix="txnrisk-test-")
    raw = read_raw(spark, sf_small)
    raw.repartition(3).write.parquet(f"{base}/raw_transactions.parquet")
    want = _rows(to_silver(raw).select(*SILVER_SCHEMA.names))
    assert _rows(medallion.silver_stream(spark, sf_small)) == want
    assert _rows(medallion.silver_stream(spark, base)) == want
