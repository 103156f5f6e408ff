"""Two-level prefix sums equal a plain cumulative sum, also when a hot part is split into buckets."""

import random

import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.operators.prefix import ordered_cumulative


def _brute(rows):
    df = pd.DataFrame(rows, columns=["p", "v", "w"]).dropna(subset=["v"])
    g = df.groupby(["p", "v"], as_index=False).agg(n=("w", "size"), w=("w", "sum")).sort_values(["p", "v"])
    g["n_upto"] = g.groupby("p")["n"].cumsum()
    g["w_upto"] = g.groupby("p")["w"].cumsum()
    g["n_total"] = g.groupby("p")["n"].transform("sum")
    return {(r.p, r.v): (r.n, r.n_upto, r.n_total, r.w_upto) for r in g.itertuples()}


def test_hot_part_split_into_buckets_matches_brute_force(spark):
    rnd = random.Random(3)
    # invented rows: part 'hot' holds most rows and many distinct values, with ties and NULLs
    rows = [("hot", float(rnd.randint(0, 400)), rnd.randint(0, 5)) for _ in range(3000)]
    rows += [("small", float(rnd.randint(0, 9)), 1) for _ in range(40)]
    rows += [("hot", None, 7), ("small", None, 1)]
    df = spark.createDataFrame(rows, "p string, v double, w int")
    cum = ordered_cumulative(df, ["p"], "v", {"n": F.lit(1), "w": F.col("w")}, values_per_bucket=20, grid=8)
    got = {(r["p"], r["v"]): (r["n"], r["n_upto"], r["n_total"], r["w_upto"]) for r in cum.collect()}
    assert got == _brute(rows)


def test_global_order_without_parts(spark):
    rows = [(None, float(v), 1) for v in [5, 1, 1, 3, 9, 3, 3]]
    df = spark.createDataFrame(rows, "p string, v double, w int").drop("p")
    cum = ordered_cumulative(df, [], "v", {"n": F.lit(1)}, values_per_bucket=1, grid=4)
    got = {r["v"]: (r["n_before"], r["n_upto"]) for r in cum.collect()}
    assert got == {1.0: (0, 2), 3.0: (2, 5), 5.0: (5, 6), 9.0: (6, 7)}
