"""Watchlist flags and the baseline rule decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.config import (
    BOT_USER_AGENTS,
    DECISION_BLOCK,
    DECISION_CLEAR,
    DECISION_OTP,
    DECISION_REVIEW,
    DEFAULTS,
)

# Lists of up to so many bytes are broadcast; longer ones are joined with a shuffle, so executor memory
# never depends on an unchecked list size.
MAX_BROADCAST_BYTES = 64_000_000


def list_bytes(*lists) -> list[int]:
    """Bytes that the distinct non-NULL entries of each (DataFrame, column) list take in memory, in one job."""
    tagged = None
    for i, (df, col) in enumerate(lists):
        part = df.select(F.lit(i).alias("_list"), F.col(col).cast("string").alias("_v")).where(F.col("_v").isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    # a row's other fields and its place in the hash table take about 64 bytes
    sizes = tagged.distinct().groupBy("_list").agg(F.sum(F.octet_length("_v") + 64).alias("n"))
    found = {r["_list"]: r["n"] for r in sizes.collect()}
    return [found.get(i, 0) for i in range(len(lists))]


def flag_listed(
    df: DataFrame,
    column: str,
    listed: DataFrame,
    list_column: str,
    out: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    known_bytes: int | None = None,
) -> DataFrame:
    """Adds ``out`` = 1 when ``column`` equals some non-NULL list entry exactly, else 0.

    The list is de-duplicated first, so a left join never repeats a row. It is
    broadcast only when its size (``known_bytes`` or measured here) is within
    ``max_broadcast_bytes``.
    """
    hit = f"_hit_{out}"
    key = f"_key_{out}"
    values = (
        listed.select(F.col(list_column).alias(key))
        .where(F.col(key).isNotNull())
        .distinct()
        .withColumn(hit, F.lit(1))
    )
    size = known_bytes if known_bytes is not None else list_bytes((listed, list_column))[0]
    if size <= max_broadcast_bytes:
        values = F.broadcast(values)
    joined = df.join(values, df[column] == values[key], "left")
    return joined.withColumn(out, F.coalesce(F.col(hit), F.lit(0)).cast("long")).drop(hit, key)


def add_watchlist_flags(
    df: DataFrame,
    bad_ips: DataFrame,
    drop_houses: DataFrame,
    target_bins: DataFrame,
    bot_agents=BOT_USER_AGENTS,
    bin_attack_max_amount: float = DEFAULTS.bin_attack_max_amount,
    midnight_hours=DEFAULTS.midnight_hours,
) -> DataFrame:
    """Adds is_bot_agent, is_bad_ip, is_drop_house, is_bin_attack and is_midnight_ghost (0/1)."""
    out = df.withColumn(
        "is_bot_agent", F.coalesce(F.col("user_agent").isin(*bot_agents).cast("long"), F.lit(0).cast("long"))
    )
    sizes = list_bytes((bad_ips, "ip_address"), (drop_houses, "address"), (target_bins, "card_bin"))
    out = flag_listed(out, "ip_address", bad_ips, "ip_address", "is_bad_ip", known_bytes=sizes[0])
    out = flag_listed(out, "shipping_address", drop_houses, "address", "is_drop_house", known_bytes=sizes[1])
    out = flag_listed(out, "card_bin", target_bins, "card_bin", "_listed_bin", known_bytes=sizes[2])
    lo, hi = midnight_hours
    hour = F.hour("transaction_timestamp")
    return (
        out.withColumn(
            "is_bin_attack",
            F.when((F.col("_listed_bin") == 1) & (F.col("amount_clean") < bin_attack_max_amount), 1)
            .otherwise(0).cast("long"),
        )
        .withColumn("is_midnight_ghost", F.coalesce(hour.between(lo, hi).cast("long"), F.lit(0).cast("long")))
        .drop("_listed_bin")
    )


def baseline_decision(review_amount: float = DEFAULTS.review_amount):
    """The first rule that holds: watchlist block, ZIP or night challenge, large-amount review, clear."""
    threat = (
        (F.col("is_bot_agent") == 1) | (F.col("is_bad_ip") == 1)
        | (F.col("is_drop_house") == 1) | (F.col("is_bin_attack") == 1)
    )
    challenge = (F.col("zip_mismatch") == 1) | (F.col("is_midnight_ghost") == 1)
    return (
        F.when(threat, DECISION_BLOCK)
        .when(F.coalesce(challenge, F.lit(False)), DECISION_OTP)
        .when(F.col("amount_clean") > review_amount, DECISION_REVIEW)
        .otherwise(DECISION_CLEAR)
    )


def add_baseline_decision(df: DataFrame, **kwargs) -> DataFrame:
    return df.withColumn("sql_baseline_flag", baseline_decision(**kwargs))
