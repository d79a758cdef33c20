"""Global quantiles of one column: exact with linear interpolation, or approximate.

Exact quantiles count values in equal ranges between the smallest and the largest value, and then only inside
the ranges that hold a wanted rank. Every pass serves all levels, tasks send counts only, and ties cost nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 1_024


def values_at_ranks(values: DataFrame, ranks: set[int]) -> dict[int, float]:
    """{rank: value} for 0-based ranks among the non-NULL numbers ``v`` in sorted order."""
    low, high = values.agg(F.min("v"), F.max("v")).first()
    found: dict[int, float] = {}
    # ranges that still hold a wanted rank: (low, high, values below) -> ranks
    wanted = {(low, high, 0): sorted(ranks)}
    while wanted:
        for (a, b, _), inside in list(wanted.items()):
            if a == b:
                found.update(dict.fromkeys(inside, a))
        wanted = {k: r for k, r in wanted.items() if k[0] < k[1]}
        if not wanted:
            break
        part = F.lit(None)
        for i, (a, b, _) in enumerate(wanted):
            # halves are subtracted because the whole width may be no finite number
            share = (F.col("v") / 2 - a / 2) / (b / 2 - a / 2)
            cell = F.least(F.floor(share * RANGES), F.lit(RANGES - 1))
            part = F.when(F.col("v").between(a, b), cell + i * RANGES).otherwise(part)
        counts = values.select("v", part.alias("part")).where("part is not null").groupBy("part").agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("part").collect()
        narrower = {}
        for i, ((_, _, below), inside) in enumerate(wanted.items()):
            for r in counts:
                if r["part"] // RANGES == i:
                    if here := [x for x in inside if below <= x < below + r["n"]]:
                        narrower[r["low"], r["high"], below] = here
                    below += r["n"]
        wanted = narrower
    return found


def exact_quantiles(df: DataFrame, column: str, levels, non_null_rows: int | None = None) -> dict:
    """{q: value at position q(n-1) of the sorted non-NULL values, interpolated linearly}.

    ``df`` is read several times and should be stored. ``non_null_rows`` may pass an already known count.
    """
    levels = [float(q) for q in levels]
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = values.count() if non_null_rows is None else non_null_rows
    if n == 0:
        return {q: None for q in levels}
    places = {q: (math.floor(q * (n - 1)), math.ceil(q * (n - 1))) for q in levels}
    at = values_at_ranks(values, {r for pair in places.values() for r in pair})
    return {q: at[a] + (at[b] - at[a]) * (q * (n - 1) - a) for q, (a, b) in places.items()}


def approx_quantiles(df: DataFrame, column: str, levels, rank_error: float = 0.001) -> dict:
    """{q: a value whose rank is within rank_error * n of q * n}, from a mergeable sketch."""
    levels = [float(q) for q in levels]
    accuracy = int(math.ceil(10.0 / rank_error))
    row = df.agg(
        F.percentile_approx(F.col(column).cast("double"), F.array(*[F.lit(q) for q in levels]), accuracy).alias("p")
    ).first()
    vals = row["p"] or [None] * len(levels)
    return dict(zip(levels, vals))


def quantile_frame(spark, values: dict):
    """A (q, threshold) DataFrame from a {q: value} dict (a handful of rows)."""
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([StructField("q", DoubleType()), StructField("threshold", DoubleType())])
    return spark.createDataFrame([(float(q), None if v is None else float(v)) for q, v in values.items()], schema)
