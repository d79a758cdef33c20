"""Statistics in blocks equal a plain look at all earlier rows, however small the blocks are."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.ranks import Ranks
from txnrisk.operators.blocks import earlier_quantiles, in_blocks, with_earlier


def test_ranks_of_stretches():
    rng = np.random.default_rng(1)
    values, weights = rng.integers(0, 9, 200), rng.integers(0, 5, 200)
    index = Ranks(values, weights)
    left = rng.integers(0, 199, 300)
    right = np.array([rng.integers(a + 1, 201) for a in left])
    n = np.array([rng.integers(0, b - a) for a, b in zip(left, right)])
    limit = rng.integers(-1, 11, 300)
    assert index.nth(left, right, n).tolist() == [sorted(values[a:b])[k] for a, b, k in zip(left, right, n)]
    assert index.total_up_to(left, right, limit).tolist() == [
        weights[a:b][values[a:b] <= x].sum() for a, b, x in zip(left, right, limit)]


@pytest.mark.parametrize("block_rows", [40, 7, 100_000])
def test_earlier_rows_in_blocks(spark, block_rows):
    rng = np.random.default_rng(block_rows)
    keys = ["busy"] * 300 + ["same"] * 60 + [None] * 50 + list("abcdefghij") * 3
    amounts = [None if u < 0.1 else 0.1 if k == "same" else float(x) for k, u, x in
               zip(keys, rng.random(len(keys)), np.where(rng.random(len(keys)) < 0.4, 5.0, np.round(rng.gamma(2, 50, len(keys)), 2)))]
    rows = [(k, int(t), i, x) for i, (k, t, x) in enumerate(zip(keys, rng.integers(0, 200, len(keys)), amounts))]
    placed = in_blocks(spark.createDataFrame(rows, "k string, t long, i long, x double"), "k", ("t", "i"), block_rows)
    levels = (0.25, 0.5, 0.99)
    stats = with_earlier(placed, {"x": F.col("x")}, ["i"]).join(earlier_quantiles(placed, "x", levels, ranks=True), "_row")
    got = {r["i"]: r for r in stats.collect()}
    assert len(got) == len(rows)
    for key in set(keys):
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: r[1:3])
        for at, (_, _, i, x) in enumerate(ordered):
            r, past = got[i], pd.Series([o[3] for o in ordered[:at]], dtype=float).dropna()
            assert (r["_before"], r["_n_x"]) == (at, len(past))
            assert r["_first"]["i"] == ordered[0][2] and (r["_last"]["i"] if at else r["_last"]) == (ordered[at - 1][2] if at else None)
            want = [past.mean(), past.std() if past.nunique() != 1 or len(past) < 2 else 0.0, *past.quantile(list(levels))]
            for a, b in zip([r["_mean_x"], r["_std_x"], *r["_quantiles"]], want):
                assert (a is None or math.isnan(a)) if math.isnan(b) else math.isclose(a, b, rel_tol=1e-9), (key, at)
            assert x is None or r["_up_to"] == 1 + (past <= x).sum()
