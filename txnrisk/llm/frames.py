"""Small helpers for tables of any size and with any columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def first_by_hash(rows: DataFrame, key: str, most_rows: int) -> DataFrame:
    """The ``most_rows`` rows that come first by a hash of ``key``, or all if there are fewer.

    Rows far behind the last wanted hash are left out first, so that the tasks together sort and send little more than
    the wanted rows, however many tasks there are.
    """
    n, place = rows.count(), F.xxhash64(key)
    if n > 2 * most_rows:
        rows = rows.where(place <= int(-(2**63) + 2**64 * (1.2 * most_rows + 100) / n))
    return rows.orderBy(place, key).limit(most_rows)
