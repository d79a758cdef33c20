"""Isolation forest laws, quantile paths, validation split and model quality."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from txnrisk.operators.quantiles import approx_quantiles, exact_quantiles


@pytest.mark.parametrize("value", ["id % 977 * 1.5", "if(id % 3 = 0, id, 7)", "exp(id / 10)", "-1.0", "if(id = 5, NULL, sqrt(id) - 30)"])
def test_exact_quantiles(spark, value):
    df = spark.range(0, 5001).select(F.expr(value).cast("double").alias("v")).where("v is not null")
    levels = [0.0, 0.25, 0.5, 0.8, 0.99, 1.0]
    exact = exact_quantiles(df, "v", levels)
    vals = sorted(r.v for r in df.collect())
    for q in levels:
        pos = q * (len(vals) - 1)
        lo, hi = int(np.floor(pos)), int(np.ceil(pos))
        want = vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
        assert exact[q] == pytest.approx(want)
    approx = approx_quantiles(df, "v", levels, rank_error=0.001)
    for q in levels:
        rank = sum(1 for v in vals if v <= approx[q])
        assert abs(rank - q * len(vals)) <= 0.001 * len(vals) + 1 + sum(1 for v in vals if v == approx[q])
