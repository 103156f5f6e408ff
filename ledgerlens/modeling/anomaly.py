"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Each tree is grown from its own seeded sample of at most ``sample`` rows: the
rows are tagged to trees by a hash of their key, one bounded group per tree
is built with ``applyInPandas``, the small node tables are broadcast, and
every row is scored in Arrow batches with ``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Node list (feature, threshold, left, right, size); leaves have feature -1."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx)])
        if depth >= limit or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < t]
        right = idx[sub[:, f] >= t]
        nodes[me][0], nodes[me][1] = f, t
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def path_lengths(x: np.ndarray, tree: list[tuple]) -> np.ndarray:
    feat = np.array([n[0] for n in tree])
    thr = np.array([n[1] for n in tree])
    left = np.array([n[2] for n in tree])
    right = np.array([n[3] for n in tree])
    size = np.array([n[4] for n in tree], dtype=float)
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        idx = np.nonzero(active)[0]
        nd = node[idx]
        go_left = x[idx, feat[nd]] < thr[nd]
        node[idx] = np.where(go_left, left[nd], right[nd])
        depth[idx] += 1
        active = feat[node] >= 0
    adjust = np.array([average_path(s) for s in size])
    return depth + adjust[node]


def isolation_forest_scores(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], trees: int = 256, sample: int = 256,
    contamination: float = 0.001, seed: int = 42, oversample: float = 4.0,
) -> DataFrame:
    """(keys..., score in [0, 1], is_anomaly): higher scores are more anomalous.

    ``is_anomaly`` marks scores at or above the approximate (1 - contamination)
    quantile, so about that share of rows (and always the top row) is flagged.
    """
    spark = df.sparkSession
    keys, feats = list(keys), list(features)
    n_rows = df.count()
    frac = min(1.0, oversample * sample / max(n_rows, 1))
    rows = df.select(*keys, F.array(*[F.col(f"`{c}`").cast("double") for c in feats]).alias("_x"))

    def unit(t):
        return F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed), t), F.lit(1 << 53)).cast("double") / float(1 << 53)

    tagged = rows.select(
        "*", F.explode(F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: unit(t) < frac)).alias("_tree")
    ).withColumn("_u", unit(F.col("_tree")))
    # at most ~oversample * sample rows per tree: a small window per tree
    w = Window.partitionBy("_tree").orderBy("_u")
    picked = tagged.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample)
    limit = int(math.ceil(math.log2(max(sample, 2))))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["_tree"].iloc[0])
        x = np.vstack(pdf["_x"].to_numpy()) if len(pdf) else np.zeros((0, len(feats)))
        nodes = grow_tree(x, np.random.default_rng(seed * 100_003 + t), limit)
        return pd.DataFrame({
            "tree": [t] * len(nodes), "node": list(range(len(nodes))),
            "feature": [n[0] for n in nodes], "threshold": [n[1] for n in nodes],
            "left": [n[2] for n in nodes], "right": [n[3] for n in nodes], "size": [n[4] for n in nodes],
        })

    node_schema = "tree int, node int, feature int, threshold double, left int, right int, size long"
    nodes = picked.select("_tree", "_x").groupBy("_tree").applyInPandas(build, node_schema).collect()
    forest: dict[int, list] = {}
    for r in sorted(nodes, key=lambda r: (r["tree"], r["node"])):
        forest.setdefault(r["tree"], []).append((r["feature"], r["threshold"], r["left"], r["right"], r["size"]))
    psi = min(sample, n_rows)
    norm = average_path(psi) if psi > 1 else 1.0
    bc = spark.sparkContext.broadcast(list(forest.values()))
    key_schema = rows.select(*keys).schema.simpleString()[len("struct<"):-1].replace(":", " ")

    def score(batches):
        forest_ = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["_x"].to_numpy())
            mean_path = np.mean([path_lengths(x, t) for t in forest_], axis=0)
            out = pdf[keys].copy()
            out["score"] = np.power(2.0, -mean_path / norm)
            yield out

    scored = rows.mapInPandas(score, f"{key_schema}, score double")
    cut = scored.agg(F.percentile_approx("score", 1.0 - contamination, 10_000).alias("_cut"))
    from ledgerlens.operators.scalars import with_scalars

    out = with_scalars(scored, cut)
    return out.select(*keys, "score", (F.col("score") >= F.col("_cut")).alias("is_anomaly"))
