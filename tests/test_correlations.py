"""Correlations put together from many tasks against those of a whole table."""

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators.selection import correlation_pairs


def test_pairs_of_incomplete_columns(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=900)
    # made-up columns: related, far from zero, with gaps, constant, constant where another is known, and empty
    data = pd.DataFrame({
        "a": base + 1e6, "b": 3 * base + rng.normal(size=900), "c": np.where(rng.random(900) < 0.6, np.nan, base**2 - 50),
        "same": 0.1, "half": np.where(np.arange(900) < 450, 0.3, rng.normal(size=900)), "late": np.where(np.arange(900) < 450, base, np.nan),
        "none": np.nan,
    })
    found = correlation_pairs(spark.createDataFrame(data).repartition(7), list(data)).collect()
    assert len(found) == 21
    for r in found:
        both = data[[r["feature_1"], r["feature_2"]]].dropna()
        x, y = both.to_numpy().T
        expected = 0.0 if len(both) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]
        assert (r["n"], r["r"]) == (len(both), pytest.approx(expected, abs=1e-9)), r


def test_no_rows_and_no_pairs(spark):
    rows = spark.createDataFrame([], "x double, y double")
    assert [tuple(r) for r in correlation_pairs(rows, ["x", "y"]).collect()] == [("x", "y", 0, 0.0)]
    assert correlation_pairs(rows, ["x"]).count() == 0
