"""Exact cut points in a key space, found from counts alone.

A *key* is a fixed-length text of upper-case hexadecimal digits, so that keys compare as text
and every prefix stands for one cell of the key space. Cuts are found as a histogram sort finds
its splitters: sum the weights per cell, look only into the cells that hold a wanted cut, and
go on with longer prefixes until each cut is exact enough. Only per-cell sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Sorts after every key: a cut here has all rows below it.
END = "G"


def hash_key(*columns: Column) -> Column:
    """16 hexadecimal digits, spread evenly over the key space."""
    return F.lpad(F.hex(F.xxhash64(*columns)), 16, "0")


def _next(prefix: str) -> str:
    """The first prefix of the same length above ``prefix``."""
    return END if set(prefix) == {"F"} else f"{int(prefix, 16) + 1:0{len(prefix)}X}"


def find_cuts(rows: DataFrame, wanted: dict[str, list[float]], slack=lambda depth: 0.0, nearest: bool = True, step: int = 3) -> dict[str, list[tuple[str, int]]]:
    """Cut keys below which each group's weight is nearest to the wanted weights, or at most these if not ``nearest``.

    ``rows`` has columns ``group`` (text), ``key`` and ``weight`` (not negative). Returns for every
    wanted weight the pair (cut, weight of the group's rows with key < cut). A cell is looked into
    until its weight is at most ``slack(prefix length)`` or it holds one key only, so one
    key is never cut. The sums collected per pass are bounded by groups x 16^step cells.
    """
    found: dict[tuple[str, int], tuple[str, int]] = {}
    # open searches by the cell to look into: (group, prefix) -> weight below it, and which cuts
    cells: dict[tuple[str, str], tuple[int, list[int]]] = {(g, ""): (0, list(range(len(w)))) for g, w in wanted.items() if w}
    depth = 0
    while cells:
        inside = F.concat_ws("/", F.substring("key", 1, depth), "group").isin([f"{prefix}/{g}" for g, prefix in cells])
        sums = (
            rows.where(inside).groupBy("group", F.substring("key", 1, depth + step).alias("cell"))
            .agg(F.sum("weight").alias("weight"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        )
        split: dict[tuple[str, str], list] = {}
        for r in sorted(sums, key=lambda r: r["cell"]):
            split.setdefault((r["group"], r["cell"][:depth]), []).append(r)
        deeper: dict[tuple[str, str], tuple[int, list[int]]] = {}
        for (group, prefix), (start, cuts) in cells.items():
            for i in cuts:
                target, below = wanted[group][i], start
                found[group, i] = (prefix or "0", start)
                for r in split.get((group, prefix), []):
                    if below + r["weight"] <= target:
                        below += r["weight"]
                        found[group, i] = (_next(r["cell"]), below)
                    elif r["low"] == r["high"] or r["weight"] <= slack(len(r["cell"])):
                        up = below + r["weight"]
                        found[group, i] = (r["cell"], below) if not nearest or target - below <= up - target else (_next(r["cell"]), up)
                        break
                    else:
                        deeper.setdefault((group, r["cell"]), (below, []))[1].append(i)
                        break
        cells, depth = deeper, depth + step
    return {g: [found[g, i] for i in range(len(w))] for g, w in wanted.items()}
