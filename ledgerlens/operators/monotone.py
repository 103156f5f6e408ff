"""Binning passes over sorted values: pooling, isotonic fits, k-means and tree cuts, t-test merging.

Pooling neighbours gives the same blocks whatever is pooled first, so ranges of
a feature's values are pooled side by side, and a last pass joins the few blocks
that each range leaves.  Clusters and trees work on at most ``CELLS`` ranges of
values per feature with their sums.  No task holds all values of a feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges of equal size that a feature with more distinct values is summed up in.
CELLS = 4096


def value_stats(long: DataFrame) -> DataFrame:
    """Per feature and distinct non-missing x: rows and bads (the base table of every pass)."""
    return long.where(F.col("x").isNotNull()).groupBy("feature_name", "x").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").cast("long").alias("bads")
    )


# ---------------------------------------------------------------- pooling


def pool_adjacent(n: np.ndarray, s: np.ndarray, increasing: bool, strict: bool) -> list[tuple[int, int]]:
    """Pool adjacent values (weights ``n``, sums ``s``) until their means are monotone.

    Returns (first index, last index) of each block.  With ``strict`` equal
    neighbouring means are pooled as well, so block means are strictly monotone.
    """
    blocks: list[list[float]] = []  # [start, end, n, s]
    for i in range(len(n)):
        blocks.append([i, i, float(n[i]), float(s[i])])
        while len(blocks) > 1:
            a, b = blocks[-2], blocks[-1]
            left, right = a[3] * b[2], b[3] * a[2]  # compare a.s/a.n with b.s/b.n
            bad = (left > right if increasing else left < right) or (strict and left == right)
            if not bad:
                break
            blocks[-2] = [a[0], b[1], a[2] + b[2], a[3] + b[3]]
            blocks.pop()
    return [(int(b[0]), int(b[1])) for b in blocks]


def pearson_direction() -> Column:
    """Whether value and outcome are positively correlated over all rows: an aggregate over (x, n, bads)."""
    x, n, bads = F.col("x"), F.col("n"), F.col("bads")
    return F.sum(n) * F.sum(x * bads) - F.sum(n * x) * F.sum(bads) > 0


def spearman_direction() -> Column:
    """Whether the rank correlation of value and outcome is not negative: an aggregate over ``value_positions``."""
    n, bads, total = F.col("n").cast("double"), F.col("bads").cast("double"), F.max("n_total")
    rank = F.col("n_before") + (n + 1) / 2
    # the mid-rank of a value's rows against the mean rank of all
    return F.sum(rank * bads) - F.sum(bads) * (total + 1) / 2 >= 0


BLOCKS = "feature_name string, start double, end double, count long, bads long, increasing boolean"
BLOCK_SCHEMA = "feature_name string, block_no int, start double, end double, count long, bads long, rate double"


def _pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """Blocks of one or more features, in order, pooled as far as they can be."""
    parts = []
    for _, group in rows.groupby("feature_name", sort=False):
        n, bads = group["count"].to_numpy(np.int64), group["bads"].to_numpy(np.int64)
        firsts, lasts = np.array(pool_adjacent(n, bads, bool(group["increasing"].iloc[0]), strict=True)).T
        blocks = group.iloc[firsts].copy()
        blocks["end"] = group["end"].to_numpy()[lasts]
        blocks["count"], blocks["bads"] = np.add.reduceat(n, firsts), np.add.reduceat(bads, firsts)
        parts.append(blocks)
    return pd.concat(parts)


def _pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool a sorted range of values; only the blocks of the feature that may go on are held."""
    held = None
    for batch in batches:
        if len(batch):
            blocks = _pooled(pd.concat([held, batch]) if held is not None else batch)
            goes_on = blocks["feature_name"] == blocks["feature_name"].iloc[-1]
            yield blocks[~goes_on]
            held = blocks[goes_on]
    if held is not None:
        yield held


def _last_pooling(rows: pd.DataFrame) -> pd.DataFrame:
    blocks = _pooled(rows.sort_values("start"))
    blocks["block_no"], blocks["rate"] = np.arange(1, len(blocks) + 1), blocks["bads"] / blocks["count"]
    return blocks[[c.split()[0] for c in BLOCK_SCHEMA.split(", ")]]


def pooled_blocks(values: DataFrame, increasing: Column) -> DataFrame:
    """Adjacent distinct values pooled until the bad rate is strictly monotone in the direction that ``increasing`` tells."""
    # a row for each feature
    directions = F.broadcast(values.groupBy("feature_name").agg(increasing.alias("increasing")))
    rows = values.join(directions, "feature_name").select(
        "feature_name", F.col("x").alias("start"), F.col("x").alias("end"), F.col("n").alias("count"), "bads", "increasing"
    )
    ranges = rows.repartitionByRange("feature_name", "start").sortWithinPartitions("feature_name", "start")
    return ranges.mapInPandas(_pool_range, BLOCKS).groupBy("feature_name").applyInPandas(_last_pooling, BLOCK_SCHEMA)


def monotone_blocks(values: DataFrame) -> DataFrame:
    """Adjacent distinct values pooled until the bad rate is strictly monotone.

    Direction: increasing if the row-level Pearson correlation of value and
    outcome is positive, else decreasing.
    """
    return pooled_blocks(values, pearson_direction())


def smoothed_woe(blocks: DataFrame) -> DataFrame:
    """Goods-over-bads WoE and IV of blocks; one-class blocks get 0.5 added to both counts."""
    from pyspark.sql import Window

    goods = (F.col("count") - F.col("bads")).cast("double")
    bads = F.col("bads").cast("double")
    tot = Window.partitionBy("feature_name")
    t = blocks.select(
        "feature_name", "block_no", goods.alias("_g"), bads.alias("_b"),
        F.sum(goods).over(tot).alias("G"), F.sum(bads).over(tot).alias("B"),
    )
    one_class = (F.col("_g") == 0) | (F.col("_b") == 0)
    g = F.when(one_class, F.col("_g") + 0.5).otherwise(F.col("_g"))
    b = F.when(one_class, F.col("_b") + 0.5).otherwise(F.col("_b"))
    t = t.select("feature_name", "block_no", g.alias("goods"), b.alias("bads"), "G", "B")
    gs, bs = F.col("goods") / F.col("G"), F.col("bads") / F.col("B")
    woe = F.log(gs / bs)
    t = t.select("feature_name", "block_no", "goods", "bads", woe.alias("woe"), ((gs - bs) * woe).alias("iv"))
    return t.withColumn("iv_total", F.sum("iv").over(tot))


# ---------------------------------------------------------------- cut rules


def trim_cuts(x, n, bads, blocks) -> list[float]:
    """Largest value of each block with 0 < rate < 1 and more than one bad; drop the first and
    last of these when there are more than two, otherwise only the last."""
    cands = []
    for a, b in blocks:
        c, bd = n[a:b + 1].sum(), bads[a:b + 1].sum()
        if 0 < bd < c and bd > 1:
            cands.append(float(x[b]))
    if len(cands) > 2:
        return cands[1:-1]
    return cands[:-1]


CUT_SCHEMA = "feature_name string, cuts array<double>"


def isotonic_cuts(values: DataFrame) -> DataFrame:
    """Cuts at the level sets of an isotonic fit of the bad flag, direction from Spearman's sign."""
    blocks = pooled_blocks(values, spearman_direction())
    inside = (F.col("bads") > 1) & (F.col("bads") < F.col("count"))
    ends = blocks.groupBy("feature_name").agg(F.array_sort(F.collect_list(F.when(inside, F.col("end")))).alias("ends"))
    n = F.size("ends")
    # the first of more than two, and always the last, are left out
    return ends.select("feature_name", F.when(n > 2, F.slice("ends", 2, n - 2)).otherwise(F.slice("ends", 1, F.greatest(n - 1, F.lit(0)))).alias("cuts"))


def range_sums(values: DataFrame, cells: int = CELLS) -> DataFrame:
    """(feature_name, x, n, bads) of at most about ``cells`` ranges of a feature's values, each named by its largest one.

    A feature with no more distinct values than that keeps them all.
    """
    few = F.col("values_total") <= cells
    cell = F.when(few, F.col("x")).otherwise(F.floor(F.col("n_before") * F.lit(cells) / F.col("n_total")).cast("double"))
    return values.groupBy("feature_name", cell.alias("_cell")).agg(
        F.max("x").alias("x"), F.sum("n").alias("n"), F.sum("bads").alias("bads")
    ).drop("_cell")


def _valid_bins(n, b, cut_idx) -> int:
    """Number of bins if the cut indices give strictly monotone rates in (0, 1), else 0."""
    edges = [-1, *cut_idx, len(n) - 1]
    cn, cb = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(b)])
    cells = [(cn[e + 1] - cn[s + 1], cb[e + 1] - cb[s + 1]) for s, e in zip(edges[:-1], edges[1:]) if e > s]
    if any(not (0 < bd < c) for c, bd in cells):
        return 0
    if len(cells) < 2:
        return len(cells)
    inc = all(cells[i][1] * cells[i + 1][0] < cells[i + 1][1] * cells[i][0] for i in range(len(cells) - 1))
    dec = all(cells[i][1] * cells[i + 1][0] > cells[i + 1][1] * cells[i][0] for i in range(len(cells) - 1))
    return len(cells) if inc or dec else 0


def weighted_kmeans_1d(x: np.ndarray, w: np.ndarray, k: int, iters: int = 50) -> np.ndarray:
    """Cluster label of each sorted value; clusters of sorted 1-D data are contiguous runs."""
    cw = np.cumsum(w) / w.sum()
    centres = np.array([x[min(np.searchsorted(cw, (i + 0.5) / k), len(x) - 1)] for i in range(k)], dtype=float)
    centres = np.unique(centres)
    for _ in range(iters):
        labels = np.abs(x[:, None] - centres[None, :]).argmin(axis=1)
        new = np.array([np.average(x[labels == j], weights=w[labels == j]) for j in np.unique(labels)])
        if len(new) == len(centres) and np.allclose(new, centres):
            break
        centres = new
    return np.abs(x[:, None] - centres[None, :]).argmin(axis=1)


def _weighted_median(x, w) -> float:
    total = w.sum()
    cw = np.cumsum(w)
    lo = x[np.searchsorted(cw, (total + 1) // 2)]
    hi = x[np.searchsorted(cw, total // 2 + 1)]
    return float((lo + hi) / 2.0)


def _kmeans_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("x")
    x, n, b = pdf["x"].to_numpy(float), pdf["n"].to_numpy(np.int64), pdf["bads"].to_numpy(np.int64)
    top = max(3, min(20, len(x) - 1)) - 1
    best, best_key = [], None
    cands = []
    for k in range(2, top + 1):
        labels = weighted_kmeans_1d(x, n.astype(float), k)
        idx = [i for i in range(len(x) - 1) if labels[i] != labels[i + 1]]
        cands.append((k, idx))
    extra = []
    if b.sum() > 0:
        extra.append(_weighted_median(x, b.astype(float)))
    extra.append(_weighted_median(x, n.astype(float)))
    for j, m in enumerate(extra):
        idx = [int(np.searchsorted(x, m, side="right") - 1)]
        if 0 <= idx[0] < len(x) - 1:
            cands.append((1000 + j, idx))
    for k, idx in cands:
        nb = _valid_bins(n, b, idx)
        if nb and (best_key is None or (-nb, k) < best_key):
            best_key, best = (-nb, k), [float(x[i]) for i in idx]
    return pd.DataFrame({"feature_name": [pdf["feature_name"].iloc[0]], "cuts": [best]})


def kmeans_cuts(values: DataFrame) -> DataFrame:
    """Monotone binning with cuts at the maxima of 1-D k-means clusters (k = 2..19) plus two median cuts."""
    return range_sums(values).groupBy("feature_name").applyInPandas(_kmeans_group, CUT_SCHEMA)


def tree_leaves(x, n, b, max_leaves: int = 100, min_rows: int = 3) -> list[tuple[int, int]]:
    """Best-first regression tree on sorted values: leaves as (first, last) index runs."""
    rows, events = np.concatenate([[0], np.cumsum(n)]), np.concatenate([[0], np.cumsum(b)])

    def split(first: int, last: int) -> tuple[float, int, int, int]:
        """Gain and last index of the left part of the leaf's best split; the gain is what the split adds to events squared over rows."""
        left, hits = rows[first + 1 : last + 1] - rows[first], events[first + 1 : last + 1] - events[first]
        total, all_hits = rows[last + 1] - rows[first], events[last + 1] - events[first]
        allowed = (left >= min_rows) & (total - left >= min_rows)
        if not allowed.any():
            return 0.0, first, first, last
        gain = np.where(allowed, hits**2 / left + (all_hits - hits) ** 2 / np.maximum(total - left, 1) - all_hits**2 / total, 0.0)
        at = int(gain.argmax())
        return float(gain[at]), first + at, first, last

    leaves = [split(0, len(x) - 1)]
    while len(leaves) < max_leaves and (best := max(leaves, key=lambda leaf: leaf[0]))[0] > 1e-12:
        _, at, first, last = best
        k = leaves.index(best)
        leaves[k : k + 1] = [split(first, at), split(at + 1, last)]
    return [(first, last) for _, _, first, last in leaves]


def _tree_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("x")
    x, n, b = pdf["x"].to_numpy(float), pdf["n"].to_numpy(np.int64), pdf["bads"].to_numpy(np.int64)
    leaves = tree_leaves(x, n, b)
    ln = np.array([n[a:e + 1].sum() for a, e in leaves])
    lb = np.array([b[a:e + 1].sum() for a, e in leaves])
    inc = n.sum() * (x * b).sum() > (n * x).sum() * b.sum()
    pooled = pool_adjacent(ln, lb, increasing=inc, strict=True)
    blocks = [(leaves[a][0], leaves[e][1]) for a, e in pooled]
    return pd.DataFrame({"feature_name": [pdf["feature_name"].iloc[0]], "cuts": [trim_cuts(x, n, b, blocks)]})


def tree_cuts(values: DataFrame) -> DataFrame:
    """Cuts from one regression tree (at most 100 leaves, 3 rows each), leaves pooled to a monotone rate."""
    return range_sums(values).groupBy("feature_name").applyInPandas(_tree_group, CUT_SCHEMA)


# ---------------------------------------------------------------- t-test merging


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    front = math.exp(lbeta)
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def t_test_p(n1, m1, v1, n2, m2, v2) -> float:
    """Two-sided pooled-variance t-test p-value; 1 when the pooled variance is 0."""
    df = n1 + n2 - 2
    if df <= 0:
        return 1.0
    pooled = ((n1 - 1) * v1 + (n2 - 1) * v2) / df
    if pooled <= 0:
        return 1.0
    t = (m1 - m2) / math.sqrt(pooled * (1.0 / n1 + 1.0 / n2))
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def _as_count(limit: float, total: float) -> float:
    """A limit up to 1 is a share of the total, a larger one a count."""
    return limit * total if 0 < limit <= 1 else limit


def _join_alike(counts: list[int], bads: list[int], alike: float) -> list[int]:
    """First blocks of the runs left after joining neighbours, most alike first, while a t-test cannot tell them apart."""
    runs = [(i, n, b) for i, (n, b) in enumerate(zip(counts, bads, strict=True))]

    def p_value(left: tuple, right: tuple) -> float:
        sides = []
        for _, n, b in (left, right):
            rate = b / n
            sides += [n, rate, rate * (1 - rate) * n / (n - 1) if n > 1 else 0.0]
        return t_test_p(*sides)

    while len(runs) > 1:
        p, at = max((p_value(runs[i], runs[i + 1]), -i) for i in range(len(runs) - 1))
        if p <= alike:
            break
        (first, n, b), (_, more_n, more_b) = runs[-at : 2 - at]
        runs[-at : 2 - at] = [(first, n + more_n, b + more_b)]
    return [first for first, _, _ in runs]


def merge_bins(
    counts: list[int], bads: list[int], mode: str = "Stats", max_bins: int = 6, min_bins: int = 4,
    max_samples: float = 0.4, min_samples: float = 0.05, min_bads: float = 0.05, alike: float = 0.4,
) -> list[tuple[int, int]]:
    """Merge adjacent monotone blocks into the most informative bins that meet the limits.

    Returns (first block, last block) runs.  Of all ways to cut the blocks into
    ``min_bins`` to ``max_bins`` runs, those that break the fewest limits on size
    and bads come first, and of these the one with the highest information value
    wins; dynamic programming finds it.  In mode 'Stats', neighbours that a t-test
    cannot tell apart (p above ``alike``) are joined before, as long as enough
    bins remain; in mode 'Size' the limits alone decide.
    """
    if mode not in ("Stats", "Size"):
        raise ValueError("mode must be 'Stats' or 'Size'")
    firsts = list(range(len(counts)))
    if mode == "Stats":
        joined = _join_alike(counts, bads, alike)
        firsts = joined if len(joined) >= min_bins else firsts
    rows = np.concatenate([[0], np.cumsum(counts)])[[*firsts, len(counts)]].astype(float)
    events = np.concatenate([[0], np.cumsum(bads)])[[*firsts, len(counts)]].astype(float)
    total, total_bads = rows[-1], events[-1]
    least, most, least_bads = _as_count(min_samples, total), _as_count(max_samples, total), _as_count(min_bads, total_bads)

    def worth(end: int) -> tuple[np.ndarray, np.ndarray]:
        """Broken limits and information value of the runs that start at each block before ``end``."""
        n, b = rows[end] - rows[:end], events[end] - events[:end]
        broken = (n < least).astype(int) + (n > most) + (b < least_bads)
        good = np.maximum(n - b, 0.5) / max(total - total_bads, 1)
        bad = np.maximum(b, 0.5) / max(total_bads, 1)
        return broken, (good - bad) * np.log(good / bad)

    size = len(firsts)
    # best[k][end]: broken limits, minus information value, and start of the last of k runs that cover the blocks before end
    best = [{0: (0, 0.0, -1)}]
    runs = [worth(end) for end in range(1, size + 1)]
    for k in range(1, min(max_bins, size) + 1):
        best.append({
            end: min((best[k - 1][s][0] + int(runs[end - 1][0][s]), best[k - 1][s][1] - float(runs[end - 1][1][s]), s)
                     for s in range(k - 1, end) if s in best[k - 1])
            for end in range(k, size + 1)
        })
    k = min(range(min(min_bins, size), len(best)), key=lambda k: best[k][size][:2]) if size else 0
    out, end = [], size
    while k:
        start = best[k][end][2]
        out.append((firsts[start], (firsts[end] if end < size else len(counts)) - 1))
        k, end = k - 1, start
    return out[::-1]


OPTIMAL_SCHEMA = (
    "feature_name string, bin_no int, start double, end double, count long, bads long, rate double, "
    "woe double, iv double"
)


def _optimal_group(mode: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block_no")
        c, b = pdf["count"].tolist(), pdf["bads"].tolist()
        runs = merge_bins(c, b, mode=mode)
        starts, ends = pdf["start"].tolist(), pdf["end"].tolist()
        rows = []
        cells = [(sum(c[a:e + 1]), sum(b[a:e + 1]), starts[a], ends[e]) for a, e in runs]
        G = sum(n - bd for n, bd, _, _ in cells)
        B = sum(bd for _, bd, _, _ in cells)
        for k, (n, bd, s, e) in enumerate(cells, start=1):
            g, bb = float(n - bd), float(bd)
            if g == 0 or bb == 0:
                g, bb = g + 0.5, bb + 0.5
            woe = math.log((g / G) / (bb / B)) if G and B else None
            iv = (g / G - bb / B) * woe if woe is not None else None
            rows.append((pdf["feature_name"].iloc[0], k, s, e, n, bd, bd / n, woe, iv))
        return pd.DataFrame(rows, columns=["feature_name", "bin_no", "start", "end", "count", "bads", "rate", "woe", "iv"])

    return run


def optimal_bins(blocks: DataFrame, mode: str = "Stats") -> DataFrame:
    """Constrained optimal binning of monotone blocks per feature (``mode`` 'Stats' or 'Size')."""
    return blocks.groupBy("feature_name").applyInPandas(_optimal_group(mode), OPTIMAL_SCHEMA)


# ---------------------------------------------------------------- continuous response segments


SEGMENT_SCHEMA = "feature_name string, segment_no int, start double, end double"


def _segments_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("x")
    x, n, s = pdf["x"].to_numpy(float), pdf["n"].to_numpy(float), pdf["s"].to_numpy(float)
    means = s / n
    # direction from the unweighted correlation of distinct values with their means
    inc = True if len(x) < 2 else bool(np.cov(x, means)[0, 1] > 0)
    blocks = pool_adjacent(n, s, increasing=bool(inc), strict=True)
    rows = [(pdf["feature_name"].iloc[0], k, float(x[a]), float(x[e])) for k, (a, e) in enumerate(blocks, start=1)]
    return pd.DataFrame(rows, columns=["feature_name", "segment_no", "start", "end"])


def monotone_segments(values: DataFrame) -> DataFrame:
    """Intervals over which the mean of a continuous response is strictly monotone.

    ``values`` holds (feature_name, x, n, s): rows and response sum per distinct value.
    """
    return values.groupBy("feature_name").applyInPandas(_segments_group, SEGMENT_SCHEMA)
