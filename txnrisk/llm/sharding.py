"""Shards of equal size in bytes, by a histogram sort over hashed keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from txnrisk.llm.cuts import find_cuts, hash_key
from txnrisk.session import materialize


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text plus one for its end mark; a null text has the mark only."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.001, group_slack: float = 0.02, rows_per_task: int = 20_000) -> DataFrame:
    """Deal all rows into ``shards`` shards of nearly equal bytes; adds ``size``, ``shard`` and ``slot``.

    Rows sort by the hash of their text, then by the hash of the whole row. The splitters between
    shards come from exact byte counts below candidate keys, refined until they are within
    ``tolerance`` of a shard's share; then the rows move once. Equal texts are neighbours and stay
    in one shard, unless a group of them is larger than ``group_slack`` of a shard and lies across a
    splitter. ``slot`` counts from 0 without gaps inside each shard.

    Null and empty texts are rows of size 1. Repeated rows all stay, each with its own slot. With no
    rows the result is empty. Input columns named like an added one are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    keyed = docs.withColumns({"size": text_bytes(), "_key": F.concat(hash_key("text"), hash_key(*docs.columns))})
    slim = materialize(keyed.select(F.lit("").alias("group"), F.col("_key").alias("key"), F.col("size").alias("weight")))
    total, rows = slim.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    share = total / shards
    # the hash of a text has 16 digits, and cells of 15 hardly ever hold two texts: beyond them a group would be cut
    cuts = [cut for cut, _ in find_cuts(slim, {"": [share * i for i in range(1, shards)]}, lambda depth: share * (tolerance if depth < 15 else group_slack))[""]]

    # slots: rows in the cells before, plus the place within a cell; cells with many equal texts divide by the row's hash
    digits = max(2, math.ceil(math.log(max(rows, 1) / rows_per_task, 16)))
    first = F.substring("key", 1, digits)
    crowded = {r["cell"]: r["n"] for r in slim.groupBy(first.alias("cell")).agg(F.count("*").alias("n")).where(F.col("n") > rows_per_task).collect()}
    more = math.ceil(math.log(max(crowded.values(), default=1) / rows_per_task + 1, 16))

    def placed(rows: DataFrame, key: str) -> DataFrame:
        shard = sum(((F.col(key) >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
        cell = F.substring(key, 1, digits)
        within = F.when(cell.isin(list(crowded)), F.substring(key, 17, more)).otherwise("") if crowded else F.lit("")
        return rows.withColumns({"shard": shard, "_cell": F.concat(cell, within)})

    counts = placed(slim, "key").groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key")) - 1
    return (
        placed(keyed, "_key").withColumn("_place", place).join(F.broadcast(starts), ["shard", "_cell"])
        .select(*docs.columns, "size", "shard", (F.col("_start") + F.col("_place")).alias("slot"))
    )
