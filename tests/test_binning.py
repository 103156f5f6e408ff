"""Monotone cut search and bin reports against a plain-Python statement of the rules."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import binning as bn
from ledgerlens.plans.common import APPLICATION_FEATURES
from tests import binning_rules as ref


def _long(spark, rows):
    df = spark.createDataFrame(rows, "feature_name string, x double, y int")
    return df


def _spark_fit(spark, long, method):
    pos = bn.value_positions(long)
    cuts = bn.search_quantile_cuts(long, pos, method=method)
    rep = bn.bin_report(pos, bn.missing_counts(long), cuts)
    return {r["feature_name"]: list(r["cuts"]) for r in cuts.collect()}, rep


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _check(spark, rows_by_feature, method):
    rows = [(f, x, y) for f, rs in rows_by_feature.items() for x, y in rs]
    cuts, rep = _spark_fit(spark, _long(spark, rows), method)
    got = {}
    for r in rep.collect():
        got.setdefault(r["feature_name"], []).append(
            (r["bin"], r["freq"], r["miss"], r["bads"], r["rate"], r["woe"], r["iv"], r["ks"])
        )
    for f, rs in rows_by_feature.items():
        want_cuts = ref.search(rs, method)
        assert cuts.get(f, []) == pytest.approx(want_cuts), (f, cuts.get(f), want_cuts)
        want = ref.report(rs, want_cuts)
        have = sorted(got[f])
        assert len(have) == len(want), (f, have, want)
        for h, w in zip(have, want):
            assert h[:4] == w[:4], (f, h, w)
            assert all(_close(a, b) for a, b in zip(h[4:], w[4:])), (f, h, w)


# small invented inputs: ties, a constant feature, missing values of mixed outcome
SMALL = {
    "ties": [(float(v), y) for v, y in [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, 1), (3, 1), (3, 0), (4, 1), (4, 1)]]
    + [(None, 0), (None, 1)],
    "rising": [(float(i), 1 if i % 3 == 0 or i > 20 else 0) for i in range(30)],
    "constant": [(5.0, i % 2) for i in range(12)],
    "missing_good": [(float(i % 7), 1 if i % 7 > 3 else 0) for i in range(40)] + [(None, 0)] * 3,
}


@pytest.mark.parametrize("method", ["quantile", "event", "range"])
def test_search_matches_rules_on_small_inputs(spark, method):
    _check(spark, SMALL, method)


@pytest.mark.parametrize("method", ["quantile", "event", "range"])
def test_search_matches_rules_on_applications(spark, sf001, method):
    apps = pd.read_parquet(os.path.join(sf001, "applications.parquet"))
    by_feature = {}
    for f in APPLICATION_FEATURES:
        vals = apps[f].astype("float64")
        by_feature[f] = [(None if pd.isna(x) else float(x), int(lbl) - 1) for x, lbl in zip(vals, apps["label"])]
    _check(spark, by_feature, method)


def test_quantile_cuts_golden(spark):
    long = _long(spark, [("v", float(i), 0) for i in range(10)])
    pos = bn.value_positions(long)
    rows = bn.quantile_cut_rows(pos, F.array(F.lit(3)))
    assert [r["cuts"] for r in bn.cut_lists(rows).collect()] == [[3.0, 6.0]]
