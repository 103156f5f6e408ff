"""Feature profiling and selection: correlations, ANOVA F, mRMR, IV-based pruning.

Statistics come from one wide aggregation (algebraic, merged map-side) or from
the long (feature, value, class) table.  Results are bounded by the number of
features (or feature pairs); only those are ever collected, to drive the
greedy mRMR loop on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def q(name: str) -> Column:
    return F.col(f"`{name}`")


def missing_as_null(c: Column) -> Column:
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def _r(corr: Column, n: Column) -> Column:
    """Pearson r with the undefined cases (n < 2, zero variance) mapped to 0."""
    return F.when(n < 2, F.lit(0.0)).otherwise(F.coalesce(F.nanvl(corr, F.lit(0.0)), F.lit(0.0)))


def pearson(y: Column, x: Column) -> Column:
    """Pairwise-complete Pearson r as an aggregate; NULL (not an error) for zero variance.

    The regression aggregates only see rows where both values are present.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def target_correlation(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Per feature: n = rows with both values present, r = their Pearson correlation (0 if undefined)."""
    cols = {f: missing_as_null(q(f)) for f in features}
    y = missing_as_null(q(target))
    exprs = []
    for i, f in enumerate(features):
        x = cols[f]
        exprs += [F.count_if(x.isNotNull() & y.isNotNull()).alias(f"n{i}"), pearson(y, x).alias(f"r{i}")]
    wide = df.agg(*exprs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature_name"), F.col(f"n{i}").cast("long").alias("n"),
                 _r(F.col(f"r{i}"), F.col(f"n{i}")).alias("r"))
        for i, f in enumerate(features)
    ])
    return wide.select(F.inline(rows))


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, means and centred products of every pair of columns, over the rows of one task that have both.

    Products of whole batches give the sums of all pairs at once.  Columns are
    shifted by their first value, which keeps the sums small.
    """
    shift = total = None
    for batch in batches:
        if not batch.num_rows:
            continue
        x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        known = ~np.isnan(x)
        first = np.where(known.any(axis=0), x[known.argmax(axis=0), np.arange(x.shape[1])], np.nan)
        shift = first if shift is None else np.where(np.isnan(shift), first, shift)
        x, here = np.where(known, x - shift, 0.0), known.astype(float)
        sums = np.stack([here.T @ here, x.T @ here, (x * x).T @ here, x.T @ x])
        total = sums if total is None else total + sums
    if total is None:
        return
    i, j = np.triu_indices(len(shift), 1)
    n, one, other = total[0][i, j], (total[1][i, j], total[2][i, j]), (total[1][j, i], total[2][j, i])
    i, j, n, product, one, other = (v[..., n > 0] for v in (i, j, n, total[3][i, j], np.stack(one), np.stack(other)))
    # what rounding leaves of a constant's spread is none
    spread = lambda s: np.where(s[1] - s[0] ** 2 / n > 1e-13 * s[1], s[1] - s[0] ** 2 / n, 0.0)
    columns = [i, j, n, shift[i] + one[0] / n, shift[j] + other[0] / n, spread(one), spread(other), product - one[0] * other[0] / n]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["i", "j", "n", "mx", "my", "xx", "yy", "xy"])


def correlation_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Upper triangle of the pairwise-complete correlation matrix, one row per pair in column order.

    The table is scanned once for any number of features: each task brings one
    row per pair, and these are put together by their means.
    """
    pairs = [(i, j, features[i], features[j]) for i in range(len(features)) for j in range(i + 1, len(features))]
    names = df.sparkSession.createDataFrame(pairs, "i long, j long, feature_1 string, feature_2 string")
    if not pairs:
        return names.select("feature_1", "feature_2", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("r"))
    values = df.select(*[missing_as_null(q(f)).alias(f"c{k}") for k, f in enumerate(features)])
    parts = values.mapInArrow(_partial_moments, "i long, j long, n double, mx double, my double, xx double, yy double, xy double")
    pair = Window.partitionBy("i", "j")  # a row for each task
    mean = lambda c: F.sum(F.col("n") * F.col(c)).over(pair) / F.sum("n").over(pair)
    parts = parts.withColumns({"dx": F.col("mx") - mean("mx"), "dy": F.col("my") - mean("my")})
    # means of equal values may differ in their last digits
    apart = lambda d, m: F.when(F.abs(d) > 1e-13 * F.abs(m), F.col(d)).otherwise(0.0)
    parts = parts.withColumns({"dx": apart("dx", "mx"), "dy": apart("dy", "my")})
    product = lambda own, a, b: F.sum(F.col(own) + F.col("n") * F.col(a) * F.col(b))
    sums = parts.groupBy("i", "j").agg(
        F.sum("n").cast("long").alias("n"), product("xx", "dx", "dx").alias("xx"), product("yy", "dy", "dy").alias("yy"), product("xy", "dx", "dy").alias("xy")
    )
    r = F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy"))
    out = names.join(sums, ["i", "j"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    return out.select("feature_1", "feature_2", "n", _r(r, F.col("n")).alias("r"))


def f_regression(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Per feature: n, r and F = r^2 / (1 - r^2) * (n - 2); F is 0 when undefined."""
    tc = target_correlation(df, features, target)
    r2 = F.col("r") * F.col("r")
    f = F.when((F.col("n") <= 2) | (r2 == 1.0), F.lit(0.0)).otherwise(r2 / (1.0 - r2) * (F.col("n") - 2))
    return tc.select("feature_name", "n", "r", f.alias("f"))


def f_classif(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """One-way ANOVA F of each feature across target classes (population variances); 0 when undefined."""
    exprs = []
    for i, f in enumerate(features):
        x = missing_as_null(q(f))
        exprs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    by_class = df.groupBy(q(target).alias("_g")).agg(*exprs)
    # at most (classes x features) rows from here on
    long = by_class.select(
        "_g",
        F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature_name"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("m"),
                     F.col(f"v{i}").alias("v"))
            for i, f in enumerate(features)
        ])),
    ).where(F.col("n") > 0)
    stats = long.groupBy("feature_name").agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("G"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
        F.collect_list(F.struct("n", "m", "v")).alias("groups"),
    )
    between = F.aggregate("groups", F.lit(0.0), lambda acc, g: acc + g["n"] * (g["m"] - F.col("grand")) * (g["m"] - F.col("grand")))
    within = F.aggregate("groups", F.lit(0.0), lambda acc, g: acc + g["n"] * g["v"])
    num = between / (F.col("G") - 1)
    den = within / (F.col("N") - F.col("G"))
    f = F.when((F.col("G") < 2) | (F.col("N") <= F.col("G")) | (den == 0), F.lit(0.0)).otherwise(num / den)
    names = df.sparkSession.createDataFrame([(f_,) for f_ in features], "feature_name string")
    out = names.join(stats.select("feature_name", f.alias("f")), "feature_name", "left")
    return out.select("feature_name", F.coalesce("f", F.lit(0.0)).alias("f"))


def mrmr_select(
    relevance: dict[str, float],
    order: Sequence[str],
    corr: dict[tuple[str, str], float],
    k: int,
    denominator: Callable[[list[float]], float] | str = "mean",
    only_same_domain: bool = False,
) -> list[tuple[str, int, float, float]]:
    """Greedy minimum-redundancy maximum-relevance picks on bounded, already computed statistics.

    Candidates are features with relevance > 0 in ``order``; the first pick is
    the most relevant, later picks maximise relevance / denominator of
    ``max(|r|, 0.001)`` over picked features.  A denominator of exactly 1
    gives score 0.  Ties go to the earlier feature.  Returns
    (feature, rank, relevance, score) rows.
    """
    agg = {"mean": lambda v: sum(v) / len(v), "max": max}.get(denominator, denominator) if isinstance(
        denominator, str) else denominator
    cands = [f for f in order if relevance.get(f, 0.0) > 0]
    k = min(k, len(cands))
    picked: list[tuple[str, int, float, float]] = []
    chosen: list[str] = []
    for rank in range(1, k + 1):
        best, best_score = None, None
        for f in cands:
            if f in chosen:
                continue
            if not chosen:
                score = relevance[f]
            else:
                red = []
                for s in chosen:
                    if only_same_domain and f.split("_")[0] != s.split("_")[0]:
                        red.append(0.001)
                    else:
                        r = corr.get((f, s), corr.get((s, f), 0.0))
                        red.append(max(abs(r), 0.001))
                d = agg(red)
                score = 0.0 if d == 1.0 else relevance[f] / d
            if best_score is None or score > best_score:
                best, best_score = f, score
        chosen.append(best)
        picked.append((best, rank, float(relevance[best]), float(best_score)))
    return picked


def mrmr(
    spark: SparkSession, relevance: DataFrame, pairs: DataFrame, order: Sequence[str], k: int, **kw
) -> DataFrame:
    """mRMR ranking as a table (feature_name, rank_no, relevance, score) from relevance and pair tables."""
    rel = {r["feature_name"]: float(r["f"]) for r in relevance.collect()}
    corr = {(r["feature_1"], r["feature_2"]): float(r["r"]) for r in pairs.collect()}
    rows = mrmr_select(rel, order, corr, k, **kw)
    return spark.createDataFrame(rows, "feature_name string, rank_no int, relevance double, score double")


def drop_correlated_by_iv(pairs: DataFrame, iv: DataFrame, order: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """For each pair with |r| >= threshold, drop the lower-IV feature (a tie drops feature_2).

    One row per dropped feature, with the other feature of its first such pair in column order.
    """
    pos = pairs.sparkSession.createDataFrame([(f, i) for i, f in enumerate(order)], "f string, i int")
    iv1 = iv.select(F.col("feature_name").alias("feature_1"), F.col("iv").alias("iv1"))
    iv2 = iv.select(F.col("feature_name").alias("feature_2"), F.col("iv").alias("iv2"))
    strong = pairs.where(F.abs("r") >= threshold).join(iv1, "feature_1", "left").join(iv2, "feature_2", "left")
    a, b = F.coalesce("iv1", F.lit(0.0)), F.coalesce("iv2", F.lit(0.0))
    drop1 = a < b
    d = strong.select(
        F.when(drop1, F.col("feature_1")).otherwise(F.col("feature_2")).alias("feature_name"),
        F.when(drop1, F.col("feature_2")).otherwise(F.col("feature_1")).alias("kept_instead"),
        "feature_1", "feature_2",
    )
    p1 = pos.select(F.col("f").alias("feature_1"), F.col("i").alias("i1"))
    p2 = pos.select(F.col("f").alias("feature_2"), F.col("i").alias("i2"))
    d = d.join(p1, "feature_1").join(p2, "feature_2")
    first = d.groupBy("feature_name").agg(F.min(F.struct("i1", "i2", "kept_instead")).alias("_f"))
    return first.select("feature_name", F.col("_f.kept_instead").alias("kept_instead"))


def feature_profile(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    discrete_thr: float = 0.025,
    null_perc: float = 0.95,
    few_nulls: float = 0.75,
) -> DataFrame:
    """Per feature: distinct values, non-integer count, spread, nulls, kind and whether to keep it.

    A feature is dropped when nearly empty, constant, seen in one class only,
    or holding at most one distinct value within every class.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature_name"), missing_as_null(q(f)).alias("x")) for f in features])
    long = df.select(q(target).alias("y"), F.inline(pairs))
    total = df.agg(F.count(F.lit(1)).alias("N"))
    base = long.groupBy("feature_name").agg(
        F.stddev_samp("x").alias("value_std"), F.count_if(F.col("x").isNull()).cast("long").alias("null_value_count"),
        F.count("x").cast("long").alias("value_count"),
    )
    vxy = long.where(F.col("x").isNotNull()).groupBy("feature_name", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    vx = vxy.groupBy("feature_name", "x").agg(F.sum("n").alias("n")).groupBy("feature_name").agg(
        F.count(F.lit(1)).cast("long").alias("count_distinct"),
        F.coalesce(F.sum(F.when(F.col("x") % 1 != 0, F.col("n"))), F.lit(0)).cast("long").alias("only_integer"),
    )
    vy = vxy.groupBy("feature_name", "y").agg(F.count(F.lit(1)).alias("d")).groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("classes"), F.max("d").alias("max_distinct_in_class")
    )
    out = base.join(vx, "feature_name", "left").join(vy, "feature_name", "left")
    from ledgerlens.operators.scalars import with_scalars

    out = with_scalars(out, total)
    cd = F.coalesce(F.col("count_distinct"), F.lit(0)).cast("long")
    pn = F.col("null_value_count") / F.col("N")
    pd_ = cd / F.col("N")
    only_int = F.coalesce(F.col("only_integer"), F.lit(0)).cast("long")
    distribution = F.when((pd_ < discrete_thr) & (only_int == 0), F.lit("discrete")).otherwise(F.lit("continuous"))
    nulls = F.when(F.col("value_count") / F.col("N") >= few_nulls, F.lit("few")).otherwise(F.lit("many"))
    keep = ~(
        (pn >= null_perc) | (cd <= 1) | (F.coalesce(F.col("classes"), F.lit(0)) <= 1)
        | (F.coalesce(F.col("max_distinct_in_class"), F.lit(0)) <= 1)
    )
    return out.select(
        "feature_name", cd.alias("count_distinct"), only_int.alias("only_integer"), "value_std",
        "null_value_count", "value_count", pn.alias("percentage_null"), pd_.alias("perc_distinct"),
        distribution.alias("distribution"), nulls.alias("null"), keep.alias("keep"),
    )
