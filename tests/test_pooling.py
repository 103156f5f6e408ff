"""Pooled blocks, cuts, curves and weights of evidence against plain statements of what they are."""

import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import monotone
from ledgerlens.operators.binning import value_positions
from ledgerlens.operators.segments import METRICS, segment_curves
from ledgerlens.plans import binning
from ledgerlens.plans.common import APPLICATION_FEATURES
from tests import binning_rules as ref


def isotonic_levels(n, s, rising):
    """The isotonic regression at each place: the largest over all starts of the smallest mean from there to any end."""
    n, s = np.cumsum([0, *n]), np.cumsum([0, *s]) * (1 if rising else -1)
    places = range(len(n) - 1)
    mean = lambda a, b: (s[b + 1] - s[a]) / (n[b + 1] - n[a])
    return [max(min(mean(a, b) for b in places[i:]) for a in places[: i + 1]) for i in places]


def expected_blocks(rows, rising):
    """(start, end, count, bads) of the runs of equal level."""
    rows = sorted(rows)
    levels = isotonic_levels([r[1] for r in rows], [r[2] for r in rows], rising)
    blocks = []
    for (x, n, bads), level in zip(rows, levels, strict=True):
        if blocks and math.isclose(blocks[-1][4], level, abs_tol=1e-12):
            blocks[-1] = (blocks[-1][0], x, blocks[-1][2] + n, blocks[-1][3] + bads, level)
        else:
            blocks.append((x, x, n, bads, level))
    return [b[:4] for b in blocks]


def made_up_values(spark):
    """Made-up values of two features, one rising and one falling, in very many small partitions."""
    rng = random.Random(11)
    rows = []
    for name, slope in (("up", 1), ("down", -1)):
        for k in range(90):
            n = rng.randint(1, 9)
            rate = 0.5 + slope * (k - 45) / 120
            rows.append((name, float(k), 0, n, sum(rng.random() < rate for _ in range(n))))
    long = [(f, x, int(j < bads)) for f, x, _, n, bads in rows for j in range(n)]
    return rows, value_positions(spark.createDataFrame(long, "feature_name string, x double, y int"))


def test_ranges_pool_to_the_isotonic_levels(spark):
    rows, values = made_up_values(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = monotone.monotone_blocks(values).orderBy("feature_name", "block_no").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for name, rising in (("up", True), ("down", False)):
        blocks = [tuple(r)[2:6] for r in found if r["feature_name"] == name]
        assert blocks == expected_blocks([(x, n, b) for f, x, _, n, b in rows if f == name], rising)
        assert [r["block_no"] for r in found if r["feature_name"] == name] == list(range(1, len(blocks) + 1))


def applications(sf001):
    apps = pd.read_parquet(f"{sf001}/applications.parquet")
    for name in APPLICATION_FEATURES:
        yield name, [(None if pd.isna(x) else float(x), int(y) - 1) for x, y in zip(apps[name], apps["label"], strict=True)]


def per_value(rows):
    found = {}
    for x, y in rows:
        if x is not None:
            n, bads = found.get(x, (0, 0))
            found[x] = n + 1, bads + y
    return [(x, *counts) for x, counts in found.items()]


def test_blocks_and_their_evidence_on_applications(spark, sf001):
    blocks, woe = binning.monotone_blocks(spark, sf001).collect(), binning.smoothed_woe_table(spark, sf001).collect()
    for name, rows in applications(sf001):
        present = [r for r in rows if r[0] is not None]
        expected = expected_blocks(per_value(rows), statistics.correlation(*map(list, zip(*present, strict=True))) > 0)
        found = sorted((r["block_no"], r["start"], r["end"], r["count"], r["bads"]) for r in blocks if r["feature_name"] == name)
        assert found == [(k, *b) for k, b in enumerate(expected, 1)]
        bads = sum(b[3] for b in expected)
        goods = sum(b[2] for b in expected) - bads
        values = []
        for _, _, n, b in expected:
            half = 0.5 if b in (0, n) else 0
            share_good, share_bad = (n - b + half) / goods, (b + half) / bads
            values.append((math.log(share_good / share_bad), (share_good - share_bad) * math.log(share_good / share_bad)))
        mine = sorted((r["block_no"], r["woe"], r["iv"], r["iv_total"]) for r in woe if r["feature_name"] == name)
        for (_, found_woe, iv, total), (w, i) in zip(mine, values, strict=True):
            assert (found_woe, iv, total) == pytest.approx((w, i, sum(v[1] for v in values)))


def ranks(values):
    ordered = sorted(values)
    return [ordered.index(v) + (ordered.count(v) + 1) / 2 for v in values]


def test_isotonic_cuts_on_applications(spark, sf001):
    found = {}
    for r in binning.isotonic_bins(spark, sf001).collect():
        found.setdefault(r["feature_name"], []).append(tuple(r)[1:9])
    for name, rows in applications(sf001):
        x, y = zip(*[r for r in rows if r[0] is not None], strict=True)
        blocks = expected_blocks(per_value(rows), statistics.correlation(ranks(x), ranks(y)) >= 0)
        ends = [end for _, end, n, bads in blocks if 1 < bads < n]
        cuts = ends[1:-1] if len(ends) > 2 else ends[:-1]
        for mine, theirs in zip(sorted(found[name]), ref.report(rows, cuts), strict=True):
            assert mine == pytest.approx(theirs)


@pytest.mark.parametrize("job", [binning.tree_bins, binning.monotone_kmeans_bins])
def test_tree_and_cluster_bins_are_monotone(spark, sf001, job):
    bins = {}
    for r in job(spark, sf001).where("bin > 0 AND miss = 0").collect():
        bins.setdefault(r["feature_name"], []).append((r["bin"], r["bads"] / r["freq"]))
    assert bins
    for rows in bins.values():
        rates = [rate for _, rate in sorted(rows)]
        assert rates == sorted(set(rates)) or rates == sorted(set(rates), reverse=True)


def test_the_first_split_of_a_tree_is_the_best_one():
    rng = np.random.default_rng(5)
    n = rng.integers(1, 5, 60)
    bads = rng.binomial(n, np.linspace(0.1, 0.9, 60))
    error = lambda a, b: bads[a:b].sum() * (1 - bads[a:b].sum() / n[a:b].sum())
    best = min(range(1, 60), key=lambda k: (error(0, k) + error(k, 60), k) if min(n[:k].sum(), n[k:].sum()) >= 3 else (1e9, k))
    leaves = monotone.tree_leaves(np.arange(60.0), n, bads, max_leaves=2)
    assert leaves == [(0, best - 1), (best, 59)]


def test_ranges_bound_what_one_task_gets(spark):
    _, values = made_up_values(spark)
    whole, ranges = monotone.range_sums(values, 90).collect(), monotone.range_sums(values, 10).collect()
    assert sorted(whole) == sorted(values.select("feature_name", "x", "n", "bads").collect())
    for name in ("up", "down"):
        mine = [r for r in ranges if r["feature_name"] == name]
        assert len(mine) <= 10 and sum(r["n"] for r in mine) == sum(r["n"] for r in whole if r["feature_name"] == name)


def test_summary_and_codes_follow_the_bins(spark, sf001):
    summary = {r["feature_name"]: tuple(r)[1:] for r in binning.bin_summary(spark, sf001).collect()}
    codes = {}
    for r in binning.woe_transform(spark, sf001).collect():
        codes.setdefault(r["feature_name"], []).append((r["bin"], r["woe"]))
    for name, rows in applications(sf001):
        cuts = ref.search(rows)
        report = ref.report(rows, cuts)
        missing = sum(x is None for x, _ in rows) / len(rows)
        rate, iv, ks = sum(y for _, y in rows) / len(rows), sum(r[6] or 0 for r in report), max(r[7] for r in report)
        assert summary[name] == pytest.approx((len(rows), rate, iv, ks, missing))
        home = next((r[0] for r in report if r[2]), None)
        woe = {r[0]: r[5] or 0.0 for r in report}
        expected = [home if x is None else 1 + sum(c < x for c in cuts) for x, _ in rows]
        np.testing.assert_allclose(sorted(codes[name]), sorted((b, woe[b]) for b in expected))


PLAIN = {
    "mean": statistics.fmean, "sum": math.fsum, "min": min, "max": max, "range": lambda v: max(v) - min(v),
    "std": lambda v: statistics.stdev(v) if len(v) > 1 else 0.0, "var": lambda v: statistics.variance(v) if len(v) > 1 else 0.0,
}


@pytest.mark.parametrize("folder", ["sf001", "sf0001"])
def test_curves_of_seven_statistics(spark, request, folder):
    base = request.getfixturevalue(folder)
    apps = pd.read_parquet(f"{base}/applications.parquet")
    curves = {}
    for r in binning.fitted_segment_curve(spark, base).collect():
        curves.setdefault((r["feature_name"], r["metric"]), []).append(tuple(r)[2:])
    assert {metric for _, metric in curves} == set(METRICS) == set(PLAIN)
    for (name, metric), rows in curves.items():
        held = {}
        for x, amount in zip(apps[name], apps["amount"], strict=True):
            if not pd.isna(x):
                held.setdefault(int(x), []).append(float(amount))
        values = sorted(held)
        observed = [PLAIN[metric](held[v]) for v in values]
        spread = len(set(values)) > 1 and max(observed) - min(observed) > 1e-9
        sign = 1 if spread and statistics.correlation(values, observed) > 0 else -1
        segments = []
        for v in values:
            segments.append([v])
            level = lambda segment: sign * PLAIN[metric]([a for x in segment for a in held[x]])
            while len(segments) > 1 and level(segments[-1]) <= level(segments[-2]) + 1e-9:
                last = segments.pop()
                segments[-1] += last
        expected = [(v, len(held[v]), o, s[0], s[-1], sign * level(s)) for s in segments for v in s for o in [observed[values.index(v)]]]
        for mine, theirs in zip(sorted(rows), expected, strict=True):
            assert mine == pytest.approx(theirs, abs=1e-6)


def test_curves_without_rows(spark):
    assert segment_curves(spark.createDataFrame([(None, 1)], "amount decimal(12,2), age int"), ["age"], "amount").count() == 0
