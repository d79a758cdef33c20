"""Statistics over each key's earlier rows, in blocks of rows of about equal size.

The rows are sorted by key and time over the whole cluster and cut into blocks wherever a block is full. Small keys
share a block, a large key spans many, and no task ever holds more than a block and what that block needs from before:

* counts, means and deviations: one row with those of all earlier blocks. Only the first key of a block can have any,
  so there are fewer such rows than blocks, and they are broadcast.
* the quantiles of the earlier rows: while a block of ``m`` rows passes, a quantile moves by at most ``m`` ranks, so
  the block needs only the earlier values within ``m`` ranks of it. Counts by value range and block tell where those are.
* how many earlier rows are at or below a value: those in lower value ranges by the same counts, and those in its own
  range by one look at that range.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.ranks import Ranks
from txnrisk.session import materialize, ship_package

BLOCK_ROWS = 100_000
TOLD = "_key string, _block int, _value double, _n long, _before long, _level int, _below long"
EARLIER = (Window.unboundedPreceding, -1)


def in_blocks(rows: DataFrame, key: str, order, block_rows: int = BLOCK_ROWS, together: int | None = None) -> DataFrame:
    """The rows, stored, with ``_key`` (the key, never NULL), ``_block`` and ``_row``, which ascends in a key's order.

    Rows of a key that are equal in the first ``together`` columns of ``order`` stay in one block.
    """
    rows = materialize(rows)  # counted, sampled for the cuts, and sorted
    blocks = max(1, -(-rows.count() // block_rows))
    named = rows.withColumn("_key", F.when(F.col(key).isNull(), "").otherwise(F.concat(F.lit("="), F.col(key).cast("string"))))
    cut = named.repartitionByRange(blocks, "_key", *order[:together]).sortWithinPartitions("_key", *order)
    return materialize(cut.withColumns({"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))


def with_earlier(placed: DataFrame, values: dict[str, Column], keep: list[str]) -> DataFrame:
    """Adds what is known of each key's rows before this one.

    ``_before`` counts them, ``_first`` and ``_last`` hold the columns ``keep`` of the first row (which may be this
    one) and of the one before; for each of ``values`` ``_n_<name>``, ``_mean_<name>`` and ``_std_<name>`` (sample
    deviation, NULL below two values) leave NULLs out.
    """
    rows = placed.withColumns({f"_v_{name}": value.cast("double") for name, value in values.items()})
    kept = F.struct(*keep)

    def summary(name: str) -> Column:
        v = F.col(f"_v_{name}")
        return F.struct(F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2"),
                        F.min(v).alias("low"), F.max(v).alias("high")).alias(name)

    blocks = rows.groupBy("_key", "_block").agg(
        F.count(F.lit(1)).alias("rows"), F.min_by(kept, "_row").alias("first"), F.max_by(kept, "_row").alias("last"),
        *[summary(name) for name in values])
    whole = Window.partitionBy("_key")
    earlier = whole.orderBy("_block").rowsBetween(*EARLIER)

    def so_far(name: str) -> Column:
        s, centre = F.col(name), F.avg(F.col(name)["mean"]).over(whole)
        n = F.sum(s["n"]).over(earlier)
        shift = F.sum(s["n"] * (s["mean"] - centre)).over(earlier) / F.greatest(n, F.lit(1))
        m2 = F.sum(s["m2"] + s["n"] * (s["mean"] - centre) ** 2).over(earlier) - n * shift * shift
        return F.struct(n.alias("n"), (centre + shift).alias("mean"), F.greatest(m2, F.lit(0.0)).alias("m2"),
                        F.min(s["low"]).over(earlier).alias("low"), F.max(s["high"]).over(earlier).alias("high")).alias(name)

    carried = blocks.select(
        F.col("_key").alias("_k"), F.col("_block").alias("_b"), F.sum("rows").over(earlier).alias("rows"),
        F.first("first").over(earlier).alias("first"), F.last("last").over(earlier).alias("last"),
        *[so_far(name) for name in values]).where("rows > 0")
    out = rows.join(F.broadcast(carried.select("_k", "_b", F.struct("*").alias("_c"))),
                    (F.col("_key") == F.col("_k")) & (F.col("_block") == F.col("_b")), "left").drop("_k", "_b")

    ordered = Window.partitionBy("_key", "_block").orderBy("_row")
    past, c = ordered.rowsBetween(*EARLIER), F.col("_c")
    here = F.row_number().over(ordered) - 1
    new = {
        "_before": here + F.coalesce(c["rows"], F.lit(0)),
        "_first": F.coalesce(c["first"], F.first(kept).over(ordered)),
        "_last": F.when(here > 0, F.lag(kept).over(ordered)).otherwise(c["last"]),
    }
    for name in values:
        v, old = F.col(f"_v_{name}"), c[name]
        n0, n1 = F.coalesce(old["n"], F.lit(0)), F.count(v).over(past)
        n, mean = n0 + n1, F.avg(v).over(past)
        apart = F.coalesce(mean - old["mean"], F.lit(0.0))
        m2 = F.coalesce(old["m2"], F.lit(0.0)) + F.coalesce(F.var_pop(v).over(past) * n1, F.lit(0.0)) \
            + apart * apart * n0 * n1 / F.greatest(n, F.lit(1))
        # equal values have no deviation, whatever the rounding of their mean
        equal = F.least(old["low"], F.min(v).over(past)) == F.greatest(old["high"], F.max(v).over(past))
        new |= {
            f"_n_{name}": n,
            f"_mean_{name}": F.when(n0 == 0, mean).otherwise(old["mean"] + apart * n1 / F.greatest(n, F.lit(1))),
            f"_std_{name}": F.when(n > 1, F.when(equal, 0.0).otherwise(F.sqrt(m2 / F.greatest(n - 1, F.lit(1))))),
        }
    return out.withColumns(new).drop("_c", *[f"_v_{name}" for name in values])


def _range_counts(columns: pd.DataFrame) -> pd.DataFrame:
    """For each value of a range and block: the earlier blocks' rows in this range that are at or below the value."""
    part = columns.sort_values(["_key", "_value", "_block"], ignore_index=True)
    index = Ranks(part["_block"].to_numpy(), part["_n"].to_numpy())
    place = np.arange(len(part))
    start = place - part.groupby("_key").cumcount().to_numpy()
    part["_below"] = index.total_up_to(start, place, part["_block"].to_numpy() - 1)
    return part[["_key", "_block", "_range", "_value", "_below"]]


def _block_quantiles(levels):
    """Quantiles of the earlier values and the rank among them, for the rows of one block in one pass.

    Rows have a ``_row``. The first key's earlier values come with the number of their level, how often they occur,
    and how many values are below the first of them; ranks in other blocks come with level -1.
    """

    def run(block: pd.DataFrame) -> pd.DataFrame:
        rows = block[block["_row"].notna()].sort_values("_row")
        told = block[block["_row"].isna()].sort_values("_value")
        value, key = rows["_value"].to_numpy(dtype=float), rows["_key"].to_numpy()
        known = ~np.isnan(value)
        seen = np.concatenate([[0], np.cumsum(known)])[:-1]  # values in the block before each row
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        start = seen[np.flatnonzero(new_key)][np.cumsum(new_key) - 1]  # ... and before its key
        carries = (key == told["_key"].iloc[0]) if len(told) else np.zeros(len(rows), dtype=bool)
        before = int(told["_before"].iloc[0]) if len(told) else 0
        n = seen - start + np.where(carries, before, 0)
        quantiles = np.full((len(rows), len(levels)), np.nan)
        for i, level in enumerate(levels):
            near = told[told["_level"] == i]
            low = max(0, math.floor(level * (before - 1)) - len(rows) - 1)
            high = min(before, math.ceil(level * (before + len(rows))) + 2)
            ends = np.cumsum(near["_n"].to_numpy(dtype=np.int64)) + (int(near["_below"].min()) if len(near) else 0)
            copies = np.diff(np.clip(np.concatenate([[ends[0] - near["_n"].iloc[0]], ends]), low, high)) if len(near) else []
            early = np.repeat(near["_value"].to_numpy(dtype=float), np.asarray(copies, dtype=np.int64))
            index = Ranks(np.concatenate([early, value[known]]))
            some = n > 0
            left = np.where(carries, 0, len(early) + start)[some]
            right = (len(early) + seen)[some]
            at = level * (n[some] - 1)
            lower, upper = np.floor(at).astype(np.int64), np.ceil(at).astype(np.int64)
            skipped = np.where(carries[some], low, 0)
            a, b = index.nth(left, right, lower - skipped), index.nth(left, right, upper - skipped)
            quantiles[some, i] = np.where(lower == upper, a, (upper - at) * a + (at - lower) * b)
        upto = Ranks(value[known]).total_up_to(start, seen + known, value) if known.any() else np.zeros(len(rows), int)
        ranks = told[told["_level"] == -1]
        if len(ranks):
            place = np.searchsorted(ranks["_value"].to_numpy(), value).clip(0, len(ranks) - 1)
            upto = upto + np.where(carries & known, ranks["_below"].to_numpy(dtype=np.int64)[place], 0)
        return pd.DataFrame({"_row": rows["_row"].astype("int64"), "_quantiles": list(quantiles), "_up_to": upto, "_values": n + known})

    return run


def earlier_quantiles(placed: DataFrame, value: str, levels, ranks: bool = False) -> DataFrame:
    """For each ``_row`` the interpolated ``_quantiles`` of the key's earlier values, NaN if there are none.

    ``_values`` counts the values so far, the row's own included; with ``ranks``, ``_up_to`` those at or below its own.
    """
    ship_package(placed.sparkSession)
    rows = placed.select("_key", "_block", "_row", F.col(value).cast("double").alias("_value"))
    blocks = (rows.agg(F.max("_block")).first()[0] or 0) + 1
    told = _told_to_blocks(rows, blocks, levels, ranks) if blocks > 1 else rows.sparkSession.createDataFrame([], TOLD)
    return rows.unionByName(told, allowMissingColumns=True).groupBy("_block").applyInPandas(
        _block_quantiles(tuple(levels)), "_row long, _quantiles array<double>, _up_to long, _values long")


def held_before(cells: DataFrame, later: DataFrame, by: str) -> DataFrame:
    """For each of the blocks ``later`` and each value of ``by``: ``_held``, the sum of ``_n`` over the key's earlier blocks."""
    asked = cells.select("_key", by).distinct().join(F.broadcast(later), "_key").withColumn("_asked", F.lit(True))
    held = F.sum("_n").over(Window.partitionBy("_key", by).orderBy("_block").rangeBetween(*EARLIER))
    grid = cells.unionByName(asked, allowMissingColumns=True).withColumn("_held", F.coalesce(held, F.lit(0)))
    return grid.where("_asked").drop("_n", "_asked")


def _told_to_blocks(rows: DataFrame, blocks: int, levels, ranks: bool) -> DataFrame:
    """What each block has to know of its first key's earlier values (see ``_block_quantiles``)."""
    whole = Window.partitionBy("_key")
    sizes = rows.groupBy("_key", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.count("_value").alias("_m"))
    sizes = sizes.withColumns({"_before": F.sum("_m").over(whole.orderBy("_block").rowsBetween(*EARLIER)),
                               "_blocks": F.count(F.lit(1)).over(whole)}).where("_blocks > 1")
    # a block's length counts the rows of all its keys, as the tasks do
    lengths = F.broadcast(rows.groupBy("_block").agg(F.count(F.lit(1)).alias("_length")))
    later = materialize(sizes.where("_before > 0").join(lengths, "_block").select("_key", "_block", "_before", "_length"))

    counts = rows.where(F.col("_value").isNotNull()).join(F.broadcast(later.select("_key").distinct()), "_key", "left_semi")
    counts = counts.groupBy("_key", "_value", "_block").agg(F.count(F.lit(1)).alias("_n"))
    ranges = materialize(counts.repartitionByRange(blocks, "_key", "_value", "_block")
                         .withColumn("_range", F.spark_partition_id()))

    # how many earlier values each block has in each range, and in all lower ranges
    cells = ranges.groupBy("_key", "_range", "_block").agg(F.sum("_n").alias("_n"))
    grid = held_before(cells, later, "_range")
    lower = F.sum("_held").over(Window.partitionBy("_key", "_block").orderBy("_range").rowsBetween(*EARLIER))
    grid = materialize(grid.withColumn("_lower", F.coalesce(lower, F.lit(0))))

    near = F.array(*[
        F.when((F.col("_lower") <= F.ceil(level * (F.col("_before") + F.col("_length"))) + 2)
               & (F.col("_lower") + F.col("_held") >= F.floor(level * (F.col("_before") - 1)) - F.col("_length") - 1), i)
        for i, level in enumerate(levels)])
    wanted = grid.where("_held > 0").select(
        "_key", "_range", F.col("_block").alias("_to"), "_before", F.col("_lower").alias("_below"),
        F.explode(F.filter(near, lambda i: i.isNotNull())).alias("_level"))
    told = (
        ranges.repartition("_value", "_block").join(F.broadcast(wanted), ["_key", "_range"]).where("_block < _to")
        .groupBy(F.col("_to").alias("_block"), "_key", "_before", "_level", "_value")
        .agg(F.sum("_n").alias("_n"), F.min("_below").alias("_below"))
    )
    if not ranks:
        return told
    within = ranges.groupBy("_range").applyInPandas(
        _range_counts, "_key string, _block int, _range int, _value double, _below long")
    return told.unionByName(within.join(grid, ["_key", "_block", "_range"]).select(
        "_key", "_block", "_value", "_before", (F.col("_below") + F.col("_lower")).alias("_below"), F.lit(-1).alias("_level")),
        allowMissingColumns=True)
