"""Statistical and behavioural detectors over prepared holdout rows.

Statistics over a customer's strictly earlier rows are taken in blocks of rows, so
that a customer with a large part of all rows is spread over many tasks.
Per-customer totals (row count, Benford ratio, category entropy) and
per-key counts (merchant paths, device and IP rings) are partial aggregates
joined back by key; adaptive execution splits a hot key's side of that join.
Global cut-offs (Mahalanobis and entropy quantiles) are computed as scalars
and applied as literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.config import DEFAULTS
from txnrisk.functions.stats import poisson_upper_tail
from txnrisk.functions.text import trim_ws
from txnrisk.operators.blocks import BLOCK_ROWS, earlier_quantiles, in_blocks, with_earlier
from txnrisk.operators.history import with_context
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.session import materialize

KEY = "customer_key"
ORDER = ("transaction_timestamp", "transaction_id", "ingested_at")


def prepare(holdout: DataFrame) -> DataFrame:
    """Missing amount, balance and account age become 0; ``customer_key`` is the trimmed customer id."""
    return holdout.withColumns({
        "amount_clean": F.coalesce(F.col("amount_clean"), F.lit(0.0)),
        "balance_clean": F.coalesce(F.col("balance_clean"), F.lit(0.0)),
        "account_age_minutes": F.coalesce(F.col("account_age_minutes"), F.lit(0).cast("long")),
        KEY: trim_ws("customer_id"),
    })


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0).cast("long")


def customer_totals(prep: DataFrame) -> DataFrame:
    """Per customer: rows_in_window, stat_benford_hi_ratio and stat_behavior_entropy."""
    x = F.col("amount_clean")
    first_digit = F.when(x > 0, F.regexp_extract(x.cast("string"), "[1-9]", 0).cast("int")).otherwise(0)
    totals = prep.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows_in_window"),
        F.avg(first_digit.isin(7, 8, 9).cast("double")).alias("stat_benford_hi_ratio"),
    )
    per_code = (
        prep.where(F.col("merchant_category_code").isNotNull())
        .groupBy(KEY, "merchant_category_code").agg(F.count(F.lit(1)).alias("_c"))
    )
    share = F.col("_c") / F.sum("_c").over(Window.partitionBy(KEY))
    entropy = (
        per_code.withColumn("_p", share)
        .groupBy(KEY)
        .agg(F.round(-F.sum(F.col("_p") * F.log2(F.col("_p") + F.lit(1e-9))), 9).alias("stat_behavior_entropy"))
    )
    return totals.join(entropy, KEY, "left").withColumn(
        "stat_behavior_entropy", F.coalesce(F.col("stat_behavior_entropy"), F.lit(0.0))
    )


def hourly_bursts(prep: DataFrame, cfg=DEFAULTS) -> DataFrame:
    """Counts the customer's rows in the hour that ends with each row. A task holds two hours of a customer."""
    two_hours = Window.partitionBy(KEY, "_bucket")
    so_far = F.count(F.lit(1)).over(two_hours.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0))
    older = F.count(F.lit(1)).over(
        two_hours.orderBy(F.unix_micros("transaction_timestamp")).rangeBetween(Window.unboundedPreceding, -3_600_000_000))
    out = with_context(prep, KEY, [], bucket_seconds=3600, carry_rows=0).withColumn("stat_txns_last_1h", so_far - older)
    return out.where("_ctx = 0").drop("_bucket", "_ctx").withColumn(
        "stat_is_velocity_anomaly", _flag(F.col("stat_txns_last_1h") >= cfg.burst_count))


def in_time_order(prep: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows in blocks of each customer's time order, as the detectors below take them."""
    return in_blocks(prep, KEY, ORDER, block_rows)


def running_stats(placed: DataFrame, cfg=DEFAULTS, state: str = "merchant_name") -> DataFrame:
    """Compares each row with the averages of the customer's earlier rows: z-score, hour deviation, cosine similarity.

    Adds the path from the previous merchant, or from the previous value of another column ``state``, and
    ``_hourly_rate``, the customer's earlier rows per hour, too.
    """
    x, b = F.col("amount_clean"), F.col("balance_clean")
    hour = F.hour("transaction_timestamp").cast("double")
    out = with_earlier(placed, {"x": x, "hour": hour, "b": b}, ["transaction_timestamp", state])
    since_first = F.unix_micros(F.col("_last")["transaction_timestamp"]) - F.unix_micros(F.col("_first")["transaction_timestamp"])
    span_h = F.when(F.col("_before") > 1, since_first / 3.6e9).otherwise(0.0)
    rate = F.greatest(F.greatest(F.col("_before").cast("double"), F.lit(0.01)) / F.greatest(span_h, F.lit(1.0)), F.lit(0.01))
    ua, ub = F.coalesce(F.col("_mean_x"), x), F.coalesce(F.col("_mean_b"), b)
    denom = F.sqrt(x * x + b * b) * F.sqrt(ua * ua + ub * ub)
    previous = F.coalesce(F.col("_last")[state], F.lit("FIRST_TXN"))
    out = out.withColumns({
        "stat_zscore": F.when(F.col("_std_x") > 0, (x - F.col("_mean_x")) / F.col("_std_x")).otherwise(0.0),
        "stat_hour_deviation": F.when(F.col("_std_hour") > 0, F.abs(hour - F.col("_mean_hour")) / F.col("_std_hour")).otherwise(0.0),
        "stat_cosine_similarity": (x * ua + b * ub) / F.when(denom == 0, 1.0).otherwise(denom),
        "behavior_path": F.when(F.col(state).isNotNull(), F.concat(previous, F.lit(" -> "), F.col(state))),
        "_hourly_rate": rate,
    })
    return out.withColumns({
        "stat_is_zscore_anomaly": _flag(F.abs("stat_zscore") > cfg.zscore_limit),
        "stat_is_odd_hour": _flag((hour <= cfg.odd_hour_max) & (F.col("stat_hour_deviation") > cfg.odd_hour_deviation)),
    })


def poisson_bursts(rows: DataFrame, cfg=DEFAULTS, min_history: int = 0) -> DataFrame:
    """How likely the hour's count is at the customer's rate so far; needs ``hourly_bursts`` and ``running_stats``.

    Rows with fewer than ``min_history`` earlier ones are not flagged. By default all can be, and every first row is.
    """
    p = poisson_upper_tail(F.col("stat_txns_last_1h"), F.col("_hourly_rate"))
    return rows.withColumn("stat_poisson_pvalue", p).withColumn(
        "stat_is_poisson_anomaly", _flag((F.col("stat_poisson_pvalue") < cfg.poisson_alpha) & (F.col("_before") >= min_history)))


def amount_ranks(placed: DataFrame, cfg=DEFAULTS) -> DataFrame:
    """Places each amount among the customer's earlier ones: quartile fence and share of amounts up to it.

    Adds ``_median`` of the earlier amounts, too. Needs ``rows_in_window``.
    """
    x = F.col("amount_clean")
    out = placed.join(earlier_quantiles(placed, "amount_clean", (0.25, 0.5, 0.75), ranks=True), "_row")
    q1, median, q3 = (F.col("_quantiles")[i] for i in range(3))
    first = F.col("_quantiles")[0]
    # the first row of a customer has no quartiles, and no number is above a missing one
    return out.withColumns({
        "stat_is_iqr_anomaly": _flag((F.col("rows_in_window") > 2) & ~F.isnan(first) & (x > q3 + 1.5 * (q3 - q1))),
        "_median": F.when(~F.isnan(median), median),
        "stat_amount_percentile": F.col("_up_to") / F.col("_values"),
    }).drop("_quantiles", "_up_to", "_values").withColumn("stat_is_top_percentile", _flag(F.col("stat_amount_percentile") > cfg.top_percentile))


def median_deviation(ranked: DataFrame, cfg=DEFAULTS) -> DataFrame:
    """Modified z-score after ``amount_ranks``; each earlier deviation is the one from the median of its own time."""
    x = F.col("amount_clean")
    rows = materialize(ranked.withColumn("_deviation", F.abs(x - F.col("_median"))))
    out = rows.join(earlier_quantiles(rows, "_deviation", (0.5,)), "_row")
    mad = F.col("_quantiles")[0]
    score = F.when(F.col("_median").isNotNull() & ~F.isnan(mad) & (mad > 0), 0.6745 * (x - F.col("_median")) / mad).otherwise(0.0)
    return out.withColumn("stat_modified_zscore", score).drop("_quantiles", "_up_to", "_values", "_deviation").withColumn(
        "stat_is_mad_anomaly", _flag(F.abs("stat_modified_zscore") > cfg.mad_limit))


def with_totals(prep: DataFrame, cfg=DEFAULTS) -> DataFrame:
    """Adds each customer's totals and the flags that need nothing else."""
    return prep.join(customer_totals(prep), KEY, "left").withColumns({
        "stat_low_sample_size": _flag(F.col("rows_in_window") < 3),
        "stat_is_benford_anomaly": _flag(F.col("stat_benford_hi_ratio") > cfg.benford_ratio),
    })


# What the statistics over a customer's rows read of the rows that ``in_time_order`` placed.
WINDOW_COLUMNS = ("_key", "_block", "_row", KEY, *ORDER, "merchant_name", "merchant_category_code", "amount_clean", "balance_clean")


def window_findings(placed: DataFrame, cfg=DEFAULTS) -> DataFrame:
    """For each ``_row``: its customer's totals, the hour's count and the comparisons with the customer's earlier rows.

    Rows are moved many times on the way, so only the columns that are read take part.
    """
    counted = with_totals(hourly_bursts(placed.select(*WINDOW_COLUMNS), cfg), cfg)
    rows = materialize(counted.drop(KEY, "transaction_id", "ingested_at", "merchant_category_code"))
    found = poisson_bursts(running_stats(median_deviation(amount_ranks(rows, cfg), cfg), cfg), cfg)
    return found.select("_row", *[c for c in found.columns if c not in WINDOW_COLUMNS and not c.startswith("_")])


def customer_window_stats(prep: DataFrame, cfg=DEFAULTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds every per-customer statistic and its flag: totals, hourly bursts, and comparisons with earlier rows.

    No task holds a whole customer: see ``blocks``.
    """
    placed = in_time_order(prep, block_rows)
    return drop_helpers(placed.join(window_findings(placed, cfg), "_row"))


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def structuring(df: DataFrame) -> DataFrame:
    """Round amounts (multiple of 100) and amounts just below a 500 or 1,000 multiple."""
    a = F.bround(F.col("amount_clean"), 0).cast("long")
    return df.withColumns({
        "stat_is_round_amount": _flag(F.pmod(a, F.lit(100)) == 0),
        "stat_is_structuring": _flag(F.pmod(a, F.lit(1000)).between(990, 999) | F.pmod(a, F.lit(500)).between(490, 499)),
    })


def rare_paths(df: DataFrame, min_count: int = DEFAULTS.rare_path_count) -> DataFrame:
    """Adds path_count and stat_is_rare_behavior_path from ``behavior_path``."""
    counts = df.where(F.col("behavior_path").isNotNull()).groupBy("behavior_path").agg(
        F.count(F.lit(1)).alias("path_count"))
    out = df.join(counts, "behavior_path", "left")
    return out.withColumn("stat_is_rare_behavior_path", _flag(F.col("path_count") < min_count))


def ring_sizes(df: DataFrame, ring_size: int = DEFAULTS.ring_size) -> DataFrame:
    """Distinct customers per device and per IP (NULL keys form no group) and the ring flag."""
    out = df
    for key, name in (("device_id", "stat_device_shared_users"), ("ip_address", "stat_ip_shared_users")):
        counts = (
            df.where(F.col(key).isNotNull()).select(key, "customer_id").distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias(name))
        )
        out = out.join(counts, key, "left")
    return out.withColumn(
        "stat_is_fraud_ring",
        _flag((F.col("stat_device_shared_users") >= ring_size) | (F.col("stat_ip_shared_users") >= ring_size)),
    )


def approx_ring_sizes(df: DataFrame, ring_size: int = DEFAULTS.ring_size, rsd: float = 0.01,
                      sketch_rows: int = 10_000) -> DataFrame:
    """As ``ring_sizes``, but keys with many customers in more than ``sketch_rows`` rows are counted by a HyperLogLog++ sketch.

    Counts up to 16, or up to twice ``ring_size`` if that is more, are exact, so the ring flag is that of ``ring_sizes``.
    """
    out = df
    exact = max(16, 2 * ring_size)
    for key, name in (("device_id", "stat_device_shared_users"), ("ip_address", "stat_ip_shared_users")):
        pairs = df.where(F.col(key).isNotNull()).groupBy(key, "customer_id").agg(F.count(F.lit(1)).alias("_n"))
        keys = pairs.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count("customer_id").alias("_exact"))
        heavy = df.join(keys.where((F.col("_rows") > sketch_rows) & (F.col("_exact") > exact)).select(key), key, "left_semi")
        sketched = heavy.groupBy(key).agg(F.approx_count_distinct("customer_id", rsd).alias("_approx"))
        counts = keys.join(sketched, key, "left").select(key, F.coalesce("_approx", "_exact").cast("long").alias(name))
        out = out.join(counts, key, "left")
    return out.withColumn(
        "stat_is_fraud_ring",
        _flag((F.col("stat_device_shared_users") >= ring_size) | (F.col("stat_ip_shared_users") >= ring_size)),
    )


MAHA_COLUMNS = ("amount_clean", "balance_clean", "account_age_minutes")


def mahalanobis(df: DataFrame, quantile: float = DEFAULTS.maha_quantile, eps: float = 1e-9) -> DataFrame:
    """Distance of (amount, balance, age) from the centre under the pseudo-inverse covariance.

    Columns are standardised by population std + eps; the 3x3 sample covariance
    of the standardised columns comes from one aggregate, its pseudo-inverse is
    taken on the driver, and the quadratic form is a column expression.
    """
    cols = list(MAHA_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("n"),
            F.count_if(F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull() & F.col(cols[2]).isNotNull())
            .alias("n_scored")]
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    for i, a in enumerate(cols):
        for bcol in cols[i:]:
            aggs.append(F.covar_samp(a, bcol).alias(f"c_{a}_{bcol}"))
    mom = df.agg(*aggs).first()
    if mom["n"] is None or mom["n"] < 2:
        scored = df.withColumn("stat_mahalanobis_score", F.lit(0.0))
    else:
        k = len(cols)
        scale = [(mom[f"s_{c}"] or 0.0) + eps for c in cols]
        cov = np.zeros((k, k))
        for i, a in enumerate(cols):
            for j in range(i, k):
                v = (mom[f"c_{a}_{cols[j]}"] or 0.0) / (scale[i] * scale[j])
                cov[i, j] = cov[j, i] = v
        pinv = np.linalg.pinv(cov)
        d = [(F.col(c) - F.lit(mom[f"m_{c}"])) / F.lit(scale[i]) for i, c in enumerate(cols)]
        quad = sum(F.lit(float(pinv[i, j])) * d[i] * d[j] for i in range(k) for j in range(k))
        scored = df.withColumn("stat_mahalanobis_score", F.sqrt(F.greatest(quad, F.lit(0.0))))
    # a row has a score exactly when its three inputs are present (all rows once prepared)
    known = mom["n_scored"] if mom["n"] is not None and mom["n"] >= 2 else None
    thr = exact_quantiles(scored, "stat_mahalanobis_score", [quantile], non_null_rows=known)[quantile]
    return scored.withColumn(
        "stat_is_maha_anomaly",
        _flag(F.col("stat_mahalanobis_score") > F.lit(thr)) if thr is not None else F.lit(0).cast("long"),
    )


def high_entropy(df: DataFrame, quantile: float = DEFAULTS.entropy_quantile) -> DataFrame:
    """Flags rows whose customer entropy is strictly above the entropy quantile over rows."""
    thr = exact_quantiles(df, "stat_behavior_entropy", [quantile])[quantile]
    return df.withColumn(
        "stat_is_high_entropy",
        _flag(F.col("stat_behavior_entropy") > F.lit(thr)) if thr is not None else F.lit(0).cast("long"),
    )
