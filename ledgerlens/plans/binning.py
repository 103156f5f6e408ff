"""Scorecard binning jobs: quantile and monotone binning, WoE tables and transforms.

Panel jobs bin every numeric panel feature against ``target``; application
jobs bin the numeric credit-application features against the bad flag
(``label`` 2 = bad).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import binning as bn
from ledgerlens.plans.common import APPLICATION_FEATURES, numeric_features, panel, table
from ledgerlens.plans.registry import application_target


def panel_long(spark: SparkSession, base_dir: str) -> DataFrame:
    p = panel(spark, base_dir)
    return bn.feature_values(p, numeric_features(p), "target")


def application_long(spark: SparkSession, base_dir: str, features=APPLICATION_FEATURES) -> DataFrame:
    return bn.feature_values(application_target(spark, base_dir), list(features), "y")


def woe_quantile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five quantile bins per numeric panel feature with counts, rates, shares, WoE and IV."""
    return bn.quantile_woe_table(panel_long(spark, base_dir), n=5)


def iv_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel features whose total information value exceeds 0.01."""
    t = woe_quantile_table(spark, base_dir)
    return t.where(F.col("iv") > 0.01).select(F.col("varname").alias("feature_name"), "iv").distinct()


def approx_quantile_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate decile cut points of every numeric panel feature (mergeable sketches, one pass)."""
    long = panel_long(spark, base_dir).where(F.col("x").isNotNull())
    fracs = [i / 10 for i in range(1, 10)]
    q = long.groupBy("feature_name").agg(F.percentile_approx("x", fracs, 10_000).alias("q"))
    return q.select("feature_name", F.posexplode("q").alias("i", "cut")).select(
        "feature_name", (F.col("i") + 1).cast("int").alias("i"), F.col("cut").cast("double").alias("cut")
    )


def quantile_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lower decile cut points of each numeric application feature."""
    pos = bn.value_positions(application_long(spark, base_dir))
    rows = bn.quantile_cut_rows(pos, F.array(F.lit(10)))
    cuts = bn.cut_lists(rows)
    feats = pos.select("feature_name").distinct()
    return feats.join(cuts, "feature_name", "left").select(
        "feature_name", F.coalesce("cuts", F.array().cast("array<double>")).alias("cuts")
    )


MANUAL_CUTS = [1000.0, 2500.0, 5000.0, 10000.0]  # requested-amount cut points


def manual_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency, bads, minimum and maximum per right-closed bin of the requested amount."""
    apps = application_target(spark, base_dir).select(F.col("amount").cast("double").alias("x"), "y")
    cuts = F.array(*[F.lit(c) for c in MANUAL_CUTS])
    bin_no = F.when(F.col("x").isNull(), F.lit(0)).otherwise(F.size(F.filter(cuts, lambda c: c < F.col("x"))) + 1)
    return apps.groupBy(bin_no.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("freq"), F.sum("y").cast("long").alias("bads"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
    )


def fit_monotone_bins(long: DataFrame, method: str) -> tuple[DataFrame, DataFrame]:
    """(cuts, report) of the monotone cut search over a long (feature_name, x, y) table."""
    pos = bn.value_positions(long)
    cuts = bn.search_quantile_cuts(long, pos, method=method)
    return cuts, bn.bin_report(pos, bn.missing_counts(long), cuts)


def _report(spark: SparkSession, base_dir: str, method: str) -> DataFrame:
    return fit_monotone_bins(application_long(spark, base_dir), method)[1]


def monotone_binning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finest quantile binning with strictly monotone bad rate per application feature, with WoE, IV, KS, rules."""
    return _report(spark, base_dir, "quantile")


def monotone_event_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monotone quantile binning with quantiles over bad rows only."""
    return _report(spark, base_dir, "event")


def monotone_range_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monotone binning with quantiles over distinct values plus two median candidates."""
    return _report(spark, base_dir, "range")


def bin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application feature of the monotone binning: size, bad rate, IV, maximum KS, missing rate."""
    return bn.summarise_bins(monotone_binning_report(spark, base_dir))


def woe_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each application feature value replaced by its monotone bin and weight of evidence."""
    apps = application_target(spark, base_dir)
    long = bn.feature_values(apps, APPLICATION_FEATURES, "y")
    cuts, report = fit_monotone_bins(long, "quantile")
    lookup = bn.woe_lookup(report, cuts)
    keyed = apps.select(
        "application_id",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature_name"), F.col(f).cast("double").alias("x"))
                           for f in APPLICATION_FEATURES])),
    )
    return bn.woe_transform(keyed, lookup, "application_id")


SPECIAL_VALUES = [("loan_exposure", 0.0), ("days_since_last_login", None)]  # feature, excluded value


def special_value_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and excluded special values of panel features set aside, one bin each, before binning."""
    p = panel(spark, base_dir)
    parts = []
    for feat, excluded in SPECIAL_VALUES:
        x = F.col(feat).cast("double")
        kind = F.when(x.isNull() | F.isnan(x), F.lit("missing"))
        if excluded is not None:
            kind = kind.when(x == excluded, F.lit("excluded"))
        kind = kind.otherwise(F.lit("clean"))
        parts.append(F.struct(F.lit(feat).alias("feature_name"), kind.alias("bin_kind")))
    long = p.select("target", F.inline(F.array(*parts)))
    agg = long.groupBy("feature_name", "bin_kind").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.count_if(F.col("target") == 1).cast("long").alias("events")
    )
    return agg.withColumn("rate", F.col("events") / F.col("count"))


def _application_values(spark: SparkSession, base_dir: str) -> DataFrame:
    from ledgerlens.operators.monotone import value_stats

    return value_stats(application_long(spark, base_dir))


def monotone_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent distinct values of each application feature pooled to a strictly monotone bad rate."""
    from ledgerlens.operators.monotone import monotone_blocks as blocks_of

    return blocks_of(_application_values(spark, base_dir))


def smoothed_woe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goods-over-bads WoE and IV of the monotone blocks, one-class blocks smoothed by half a count."""
    from ledgerlens.operators.monotone import smoothed_woe

    return smoothed_woe(monotone_blocks(spark, base_dir))


def _cut_report(spark: SparkSession, base_dir: str, cut_fn) -> DataFrame:
    long = application_long(spark, base_dir)
    pos = bn.value_positions(long)
    return bn.bin_report(pos, bn.missing_counts(long), cut_fn(pos))


def isotonic_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bins cut at the level sets of an isotonic fit of the bad flag (direction from Spearman's sign)."""
    from ledgerlens.operators.monotone import isotonic_cuts

    return _cut_report(spark, base_dir, isotonic_cuts)


def monotone_kmeans_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monotone bins cut at the maxima of 1-D k-means clusters, plus two median cut candidates."""
    from ledgerlens.operators.monotone import kmeans_cuts

    return _cut_report(spark, base_dir, kmeans_cuts)


def tree_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bins cut from one regression tree of the bad flag, pooled to a monotone rate."""
    from ledgerlens.operators.monotone import tree_cuts

    return _cut_report(spark, base_dir, tree_cuts)


def optimal_binning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constrained optimal binning: monotone blocks merged by t-test under count, size and bad limits."""
    from ledgerlens.operators.monotone import optimal_bins

    return optimal_bins(monotone_blocks(spark, base_dir), mode="Stats")


def optimal_bins_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constrained optimal binning with stronger size penalties and absorption of undersized bins."""
    from ledgerlens.operators.monotone import optimal_bins

    return optimal_bins(monotone_blocks(spark, base_dir), mode="Size")


SEGMENT_FEATURE, SEGMENT_RESPONSE = "age", "income_est"


def segment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age intervals over which mean estimated income is monotone, with panel aggregates per interval.

    Rows are assigned to intervals by their start points (outer bounds open to
    -inf / +inf), so rows without income still land in an interval.
    """
    from ledgerlens.operators.monotone import monotone_segments

    p = panel(spark, base_dir)
    x = F.col(SEGMENT_FEATURE).cast("double")
    r = F.col(SEGMENT_RESPONSE).cast("double")
    fit = p.where(x.isNotNull() & r.isNotNull()).groupBy(x.alias("x")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("s")
    ).withColumn("feature_name", F.lit(SEGMENT_FEATURE))
    segs = monotone_segments(fit.select("feature_name", "x", "n", "s"))
    # at most one row per distinct value of one feature: a small bound table
    bounds = segs.groupBy("feature_name").agg(F.array_sort(F.collect_list(F.struct("start", "segment_no"))).alias("b"))
    rows = p.where(x.isNotNull()).select(
        x.alias("x"), r.alias("r"), F.col("target"), F.col("ext_score"), F.lit(SEGMENT_FEATURE).alias("feature_name")
    )
    j = rows.join(F.broadcast(bounds), "feature_name")
    seg_no = F.greatest(F.size(F.filter("b", lambda e: e["start"] <= F.col("x"))), F.lit(1))
    agg = j.groupBy("feature_name", seg_no.alias("segment_no")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg("r").alias("response_mean"),
        F.avg("target").alias("target_rate"), F.avg("ext_score").alias("ext_score_mean"),
    )
    out = agg.join(segs, ["feature_name", "segment_no"])
    from pyspark.sql import Window

    w = Window.partitionBy("feature_name")
    start = F.when(F.col("segment_no") == F.min("segment_no").over(w), F.lit(float("-inf"))).otherwise(F.col("start"))
    end = F.when(F.col("segment_no") == F.max("segment_no").over(w), F.lit(float("inf"))).otherwise(F.col("end"))
    return out.select("feature_name", "segment_no", start.alias("start"), end.alias("end"), "rows",
                      "response_mean", "target_rate", "ext_score_mean")


def fitted_segment_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each whole-number application feature, the monotone curves of seven statistics of the requested amount."""
    from ledgerlens.operators.segments import segment_curves

    features = ["duration_months", "instalment_rate", "age", "existing_credits", "dependents"]
    curves = segment_curves(table(spark, base_dir, "applications").select("amount", *features), features, "amount")
    return curves.withColumns({c: F.col(c).cast("int") for c in ("value", "segment_start", "segment_end")})


def score_drift(spark: SparkSession, base_dir: str, n: int = 10, floor: float = 1e-4) -> DataFrame:
    """Population stability index of every numeric panel feature, per quarter, against the first quarter.

    Bins are the distinct decile cuts of the first quarter (right-closed); a
    bin's share is floored at ``floor`` so empty bins stay finite.
    PSI = sum over bins of (share - base share) * ln(share / base share).
    """
    from pyspark.sql import Window

    from ledgerlens.operators.scalars import with_scalars

    p = panel(spark, base_dir)
    feats = numeric_features(p)
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature_name"),
                 F.when(F.isnan(F.col(f"`{f}`").cast("double")), F.lit(None).cast("double"))
                 .otherwise(F.col(f"`{f}`").cast("double")).alias("x"))
        for f in feats
    ])
    long = p.select("reference_date", F.lit(0).alias("y"), F.inline(pairs)).where(F.col("x").isNotNull())
    first = with_scalars(long, long.agg(F.min("reference_date").alias("_first")))
    base_rows = first.where(F.col("reference_date") == F.col("_first")).select("feature_name", "x", "y")
    pos = bn.value_positions(base_rows)
    cuts = bn.cut_lists(bn.quantile_cut_rows(pos, F.array(F.lit(n))))
    feats_df = long.select("feature_name").distinct()
    cuts = feats_df.join(cuts, "feature_name", "left").select(
        "feature_name", F.coalesce("cuts", F.array().cast("array<double>")).alias("cuts")
    )
    # one cut list per feature: a small broadcast table
    j = first.join(F.broadcast(cuts), "feature_name")
    binned = j.select(
        "feature_name", "reference_date", "_first",
        (F.size(F.filter("cuts", lambda c: c < F.col("x"))) + 1).alias("bin"),
    )
    counts = binned.groupBy("feature_name", "reference_date", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.first("_first").alias("_first")
    )
    tot = Window.partitionBy("feature_name", "reference_date")
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(tot))
    base = shares.where(F.col("reference_date") == F.col("_first")).select(
        "feature_name", "bin", F.col("share").alias("base_share")
    )
    quarters = shares.select("feature_name", "reference_date").distinct()
    grid = quarters.join(base.select("feature_name", "bin"), "feature_name")
    full = grid.join(shares.select("feature_name", "reference_date", "bin", "share"),
                     ["feature_name", "reference_date", "bin"], "full")
    full = full.join(base, ["feature_name", "bin"], "left")
    s = F.greatest(F.coalesce("share", F.lit(0.0)), F.lit(floor))
    s0 = F.greatest(F.coalesce("base_share", F.lit(0.0)), F.lit(floor))
    return full.groupBy("feature_name", "reference_date").agg(
        F.sum((s - s0) * F.log(s / s0)).alias("psi"), F.countDistinct("bin").cast("int").alias("bins")
    )
