"""Per-customer and per-device history features, computed without hot-key tasks.

A plain ``Window.partitionBy(customer)`` sends every row of a customer to one
task; a customer holding a third of all rows would then stall the job. Keys
are therefore split first: a map-side combined count per key finds the keys
above a row bound. Windows of all other keys hold a whole key, which has at
most that many rows; those of the keys above it hold one day.

A day of such a key gets the context it needs from earlier days:

* range windows of at most one day (the 1 h and 24 h velocities) get a copy
  of the previous day's rows (a one-day halo);
* row windows (the previous row and the previous ten rows) additionally get
  the last rows before that halo, carried forward through a small per-day
  table of last rows;
* unbounded cumulative counts (device history) get one marker row per day
  holding the count of all earlier days, from a pre-aggregated prefix sum.

Context rows hold few columns, take part in the window frames and are dropped
afterwards, so results equal those of the unsplit window. The largest task
holds two days of one key rather than the key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.blocks import BLOCK_ROWS, earlier_quantiles, in_blocks, with_earlier
from txnrisk.session import materialize

DAY = 86400

# Windows over keys with more rows than this hold one day; all others hold a
# whole key, which then has at most this many rows.
HOT_KEY_ROWS = 100_000


def _key_id(key: str) -> Column:
    """A never-NULL text identity of a key value in which NULL is its own value."""
    return F.when(F.col(key).isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("v"), F.col(key).cast("string")))


def hot_key_sets(rows: DataFrame, keys, max_rows_per_key: int = HOT_KEY_ROWS) -> dict:
    """{key: DataFrame of hot key identities, or None} for several key columns in one aggregate.

    Rows per key come from a partial (map-side combined) grouping-sets
    aggregate; a hot set has at most rows / max_rows_per_key entries.
    """
    keys = list(keys)
    ids = [_key_id(k).alias(f"_hk{i}") for i, k in enumerate(keys)]
    cols = [f"_hk{i}" for i in range(len(keys))]
    counts = (
        rows.select(*ids).groupingSets([[c] for c in cols], *cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > max_rows_per_key)
        .cache()
    )
    present = counts.select(*[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in cols]).first()
    out = {}
    for c, k in zip(cols, keys):
        out[k] = counts.where(F.col(c).isNotNull()).select(F.col(c).alias("_hk")) if present[c] else None
    return out


def split_hot_keys(rows: DataFrame, key: str, max_rows_per_key: int = HOT_KEY_ROWS, hot: DataFrame | None = None,
                   known: bool = False):
    """(rows of ordinary keys, rows of keys holding more than ``max_rows_per_key`` rows or None).

    The hot-key set has at most rows / max_rows_per_key entries, a proven
    bound, so it is broadcast and neither side of the split is shuffled. A set
    found beforehand by ``hot_key_sets`` can be passed with ``known=True``.
    """
    if not known:
        hot = hot_key_sets(rows, [key], max_rows_per_key)[key]
    if hot is None:
        return rows, None
    tagged = rows.withColumn("_hk", _key_id(key))
    hot_b = F.broadcast(hot)
    normal = tagged.join(hot_b, "_hk", "left_anti").drop("_hk")
    heavy = tagged.join(hot_b, "_hk", "left_semi").drop("_hk")
    return normal, heavy


ORDER = ("transaction_timestamp", "transaction_id", "ingested_at")


def _last_n(arr: Column, n: int) -> Column:
    sorted_arr = F.array_sort(arr)
    return F.slice(sorted_arr, F.greatest(F.size(sorted_arr) - F.lit(n - 1), F.lit(1)), n)


def _context(narrow: DataFrame, key: str, bucket_seconds: int, carry_rows: int) -> DataFrame:
    """The context rows of every ``_bucket`` of ``narrow``: see ``with_context``."""
    columns = [c for c in narrow.columns if c not in (key, "_bucket")]
    halo = narrow.withColumn("_bucket", F.col("_bucket") + 1)
    if carry_rows == 0:
        return halo.withColumn("_ctx", F.lit(1))
    by_bucket_desc = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c).desc() for c in ORDER])
    tails = (
        narrow.withColumn("_rn", F.row_number().over(by_bucket_desc))
        .filter(F.col("_rn") <= carry_rows)
        .groupBy(key, "_bucket")
        .agg(F.collect_list(F.struct(*columns)).alias("_tail"))
    )
    by_key = Window.partitionBy(key).orderBy("_bucket")
    running = tails.withColumn(
        "_run",
        _last_n(F.flatten(F.collect_list("_tail").over(by_key.rowsBetween(-(carry_rows - 1), 0))), carry_rows),
    ).withColumn("_prev_run", F.lag("_run").over(by_key))
    before_halo = F.filter(
        "_prev_run",
        lambda r: F.floor(F.unix_seconds(r["transaction_timestamp"]) / F.lit(bucket_seconds)) < F.col("_bucket") - 1,
    )
    carried = running.select(key, "_bucket", F.explode(before_halo).alias("_r")).select(
        key, "_bucket", *[F.col("_r")[c].alias(c) for c in columns])
    return halo.unionByName(carried).withColumn("_ctx", F.lit(1))


def _bucket(bucket_seconds: int) -> Column:
    return F.floor(F.unix_seconds("transaction_timestamp") / F.lit(bucket_seconds))


def with_context(
    rows: DataFrame,
    key: str,
    carry_cols: list[str],
    bucket_seconds: int = DAY,
    carry_rows: int = 10,
) -> DataFrame:
    """Rows plus context rows, with ``_bucket`` and ``_ctx`` (0 own row, 1 context).

    For each row bucket b of a key the context is every row of bucket b - 1 and
    the last ``carry_rows`` rows (in time order) before bucket b - 1.
    """
    base = rows.withColumn("_bucket", _bucket(bucket_seconds)).withColumn("_ctx", F.lit(0))
    narrow = base.select(*dict.fromkeys([key, *ORDER, *carry_cols]), "_bucket")
    return base.unionByName(_context(narrow, key, bucket_seconds, carry_rows), allowMissingColumns=True)


def _in_days(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Adds ``_bucket``: the day of each row whose key is in ``hot``, NULL for all others."""
    found = F.broadcast(hot.select("_hk", F.lit(True).alias("_hot")))
    return rows.withColumn("_hk", _key_id(key)).join(found, "_hk", "left").withColumn(
        "_bucket", F.when(F.col("_hot"), _bucket(DAY))).drop("_hk", "_hot")


def device_history(silver: DataFrame, max_rows_per_key: int | None = None, **hot) -> DataFrame:
    """Adds device_risk_score: earlier and same-second rows on the device (rows, not customers)."""
    return cumulative_count(silver, "device_id", "device_risk_score", max_rows_per_key, **hot)


def past_amount_stats(rows: DataFrame, key: str = "customer_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds past_count, past_mean, past_std (sample) and past_median over strictly earlier rows."""
    placed = in_blocks(rows, key, ORDER, block_rows)
    out = with_earlier(placed, {"x": F.col("amount_clean")}, ["_row"]).join(earlier_quantiles(placed, "amount_clean", (0.5,)), "_row")
    median = F.col("_quantiles")[0]
    return out.select(*rows.columns, F.col("_n_x").alias("past_count"), F.col("_mean_x").alias("past_mean"),
                      F.col("_std_x").alias("past_std"), F.when(~F.isnan(median), median).alias("past_median"))


def customer_activity(
    silver: DataFrame,
    key: str = "customer_id",
    lookback_rows: int = 10,
    max_rows_per_key: int | None = None,
    hot: DataFrame | None = None,
    known: bool = False,
) -> DataFrame:
    """Adds velocity_1h, velocity_24h, time_since_last_txn and avg_amount_deviation.

    * velocity_1h / velocity_24h: other rows of the customer whose whole epoch
      second lies in [s - 3600, s] / [s - 86400, s]; same-second rows and copies
      count each other.
    * time_since_last_txn: whole minutes since the previous row in
      (time, transaction id, ingest stamp) order; NULL on the first row.
    * avg_amount_deviation: amount / mean amount of up to ``lookback_rows``
      preceding rows; NULL without history or for a zero mean.

    Windows hold a whole customer, or one day of a customer above ``max_rows_per_key`` rows.
    """
    limit = HOT_KEY_ROWS if max_rows_per_key is None else max_rows_per_key
    if not known:
        hot = hot_key_sets(silver, [key], limit)[key]
    rows, part = silver, Window.partitionBy(key)
    if hot is not None:
        _, heavy = split_hot_keys(silver, key, limit, hot=hot, known=True)
        narrow = materialize(heavy.select(*dict.fromkeys([key, *ORDER, "amount_clean"]), _bucket(DAY).alias("_bucket")))
        context = _context(narrow, key, DAY, lookback_rows)
        rows = _in_days(silver, key, hot).withColumn("_ctx", F.lit(0)).unionByName(context, allowMissingColumns=True)
        part = Window.partitionBy(key, "_bucket")
    by_order = part.orderBy(*ORDER)
    by_sec = part.orderBy(F.unix_seconds("transaction_timestamp"))

    def up_to(seconds: int) -> Column:
        # frames that start with the key only ever grow, so each row is counted once, however many an hour or a day has
        return F.count(F.lit(1)).over(by_sec.rangeBetween(Window.unboundedPreceding, seconds))

    prev_ts = F.lag("transaction_timestamp").over(by_order)
    prev_avg = F.avg("amount_clean").over(by_order.rowsBetween(-lookback_rows, -1))
    out = rows.withColumns({
        "velocity_1h": up_to(0) - up_to(-3601) - 1,
        "velocity_24h": up_to(0) - up_to(-DAY - 1) - 1,
        "time_since_last_txn": F.timestamp_diff("MINUTE", prev_ts, F.col("transaction_timestamp")),
        "avg_amount_deviation": F.when(prev_avg != 0, F.col("amount_clean") / prev_avg),
    })
    return out if hot is None else out.where("_ctx = 0").drop("_bucket", "_ctx")


def cumulative_count(rows: DataFrame, key: str, out: str, max_rows_per_key: int | None = None,
                     hot: DataFrame | None = None, known: bool = False, counted: DataFrame | None = None) -> DataFrame:
    """Adds ``out`` = rows with the same ``key`` at or before this row's whole second, minus one.

    NULL keys form one group. Keys above ``max_rows_per_key`` rows are counted per day plus a pre-aggregated prefix
    of earlier days. ``counted`` holds the same keys and times as ``rows`` if they are cheaper to read there.
    """
    limit = HOT_KEY_ROWS if max_rows_per_key is None else max_rows_per_key
    if not known:
        hot = hot_key_sets(rows, [key], limit)[key]
    second = F.unix_seconds("transaction_timestamp")
    if hot is None:
        w = Window.partitionBy(key).orderBy(second).rangeBetween(Window.unboundedPreceding, 0)
        return rows.withColumn(out, F.count(F.lit(1)).over(w) - 1)
    _, heavy = split_hot_keys(rows if counted is None else counted, key, limit, hot=hot, known=True)
    per_day = materialize(heavy.groupBy(key, _bucket(DAY).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n")))
    earlier = F.sum("_n").over(Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    markers = per_day.select(key, "_bucket", (F.col("_bucket") * DAY - 1).alias("_sec"), F.coalesce(earlier, F.lit(0)).alias("_w"))
    own = _in_days(rows, key, hot).withColumns({"_sec": second, "_w": F.lit(1).cast("long"), "_own": F.lit(True)})
    w = Window.partitionBy(key, "_bucket").orderBy("_sec").rangeBetween(Window.unboundedPreceding, 0)
    return (
        own.unionByName(markers, allowMissingColumns=True)
        .withColumn(out, F.sum("_w").over(w) - 1)
        .where("_own").drop("_bucket", "_sec", "_w", "_own")
    )
