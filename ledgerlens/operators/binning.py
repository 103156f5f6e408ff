"""Scorecard binning: quantile cuts, monotone cut search, weight of evidence, IV and KS.

Everything starts from one long table of (feature_name, x, y) and its
per-distinct-value counts with exact cumulative positions
(``ordered_cumulative``).  Quantile cut points are found arithmetically from
those positions, bin counts come from aggregates over the per-value table,
and only bounded results (at most ~1,200 cut candidates per feature) are
grouped per feature.  Raw rows never reach the driver or a single task.

Conventions (set per operator, because scorecard tools disagree):

* cut search and reports use right-closed bins ``(lo, hi]``;
* the quantile WoE table uses left-closed bins ``[lo, hi)``;
* WoE is ``ln(bad share / good share)`` unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.prefix import ordered_cumulative
from ledgerlens.session import materialize


def q(name: str) -> Column:
    return F.col(f"`{name}`")


def feature_values(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Long (feature_name, x, y): every feature as double, NaN turned into NULL."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature_name"),
                F.when(F.isnan(q(f).cast("double")), F.lit(None).cast("double")).otherwise(q(f).cast("double")).alias("x"),
            )
            for f in features
        ]
    )
    return df.select(F.col(target).cast("int").alias("y"), F.inline(pairs)).select("feature_name", "x", "y")


def value_positions(long: DataFrame) -> DataFrame:
    """Per feature and distinct non-missing x: rows, bads and exact cumulative positions.

    Columns: feature_name, x, n, bads, n_before, n_upto, n_total, bads_upto, bads_total, values_total.
    """
    cum = ordered_cumulative(long.where(F.col("x").isNotNull()), ["feature_name"], "x",
                             {"n": F.lit(1), "bads": F.col("y").cast("long")})
    out = cum.select("feature_name", "x", "values_total", "n", "n_before", "n_upto", "n_total",
                     "bads", "bads_upto", "bads_total")
    # read several times by every binning job: compute once, keep as checkpoint files
    return materialize(out)


def missing_counts(long: DataFrame) -> DataFrame:
    """Per feature: rows and bads with a missing value (one small row per feature)."""
    return long.groupBy("feature_name").agg(
        F.count_if(F.col("x").isNull()).alias("m_freq"),
        F.sum(F.when(F.col("x").isNull(), F.col("y"))).cast("long").alias("m_bads"),
    )


def _holds_cut(n_before: Column, n_upto: Column, total: Column, n: Column) -> Column:
    """True if, for candidate ``n``, some i in 1..n-1 has floor(i*(total-1)/n) in [n_before, n_upto-1].

    Integer arithmetic: i >= ceil(n_before*n/M) and i <= floor((n_upto*n - 1)/M), M = total-1.
    """
    m = total - 1
    lo = F.when(m == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(n_before * n / m)))
    hi = F.when(m == 0, F.when(n_before == 0, n - 1).otherwise(F.lit(0))).otherwise(
        F.least(n - 1, F.floor((n_upto * n - 1) / m))
    )
    return lo <= hi


def quantile_cut_rows(
    positions: DataFrame, candidates: Column, n_col: str = "n_total", before: str = "n_before", upto: str = "n_upto"
) -> DataFrame:
    """Rows (feature_name, cand, x) for each candidate size whose cut list contains x.

    Cut i of candidate n is the sorted value at 0-based index floor(i*(N-1)/n),
    i = 1..n-1, duplicates removed.  ``candidates`` is an array<int> column of
    candidate sizes for the row's feature.
    """
    b, u, t = F.col(before), F.col(upto), F.col(n_col)
    hits = F.filter(candidates, lambda n: _holds_cut(b, u, t, n))
    return positions.select("feature_name", "x", F.explode(hits).alias("cand"))


def candidate_sizes(distinct: Column, cap: int = 50) -> Column:
    """Candidate bin counts n = 2 .. max(3, min(cap, distinct - 1)) - 1."""
    top = F.greatest(F.lit(3), F.least(F.lit(cap), distinct - 1)) - 1
    return F.when(top >= 2, F.sequence(F.lit(2), top)).otherwise(F.array().cast("array<int>"))


def bin_counts(values: DataFrame, cuts: DataFrame, right_closed: bool = True) -> DataFrame:
    """Per feature, cut set and bin: rows, bads, min and max of x.

    ``values`` holds (feature_name, x, n, bads) per distinct value; ``cuts`` holds
    (feature_name, cand, cuts array<double>), bounded by features x candidates,
    so it is joined as a small table.
    """
    c = F.col("cuts")
    if right_closed:
        bin_no = F.size(F.filter(c, lambda v: v < F.col("x"))) + 1
    else:
        bin_no = F.size(F.filter(c, lambda v: v <= F.col("x")))
    j = values.join(F.broadcast(cuts), "feature_name")
    return j.groupBy("feature_name", "cand", bin_no.alias("bin")).agg(
        F.sum("n").alias("freq"), F.sum("bads").alias("bads"), F.min("x").alias("min_x"), F.max("x").alias("max_x")
    )


def monotone_winner(bins: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per feature, the candidate with the most cuts whose bins have
    bad rates that are strictly monotone and in (0, 1).

    Rates are compared by integer cross-multiplication, so ties are exact.
    ``cuts`` has a row (feature_name, cand, x) for each cut; ties take the smaller candidate.  Returns (feature_name, cand).
    """
    w = Window.partitionBy("feature_name", "cand").orderBy("bin")
    b = bins.select(
        "*",
        F.lag("freq").over(w).alias("pf"),
        F.lag("bads").over(w).alias("pb"),
    )
    whole = lambda c: F.col(c).cast("decimal(19,0)")  # products of counts exceed a long
    up = whole("pb") * whole("freq") < whole("bads") * whole("pf")
    down = whole("pb") * whole("freq") > whole("bads") * whole("pf")
    stats = b.groupBy("feature_name", "cand").agg(
        F.bool_and((F.col("bads") > 0) & (F.col("bads") < F.col("freq"))).alias("inside"),
        F.bool_and(F.col("pf").isNull() | up).alias("inc"),
        F.bool_and(F.col("pf").isNull() | down).alias("dec"),
    )
    sizes = cuts.groupBy("feature_name", "cand").agg(F.countDistinct("x").alias("n_cuts"))
    ok = stats.where(F.col("inside") & (F.col("inc") | F.col("dec"))).join(F.broadcast(sizes), ["feature_name", "cand"])
    best = Window.partitionBy("feature_name").orderBy(F.desc("n_cuts"), F.asc("cand"))
    return ok.select("feature_name", "cand", F.row_number().over(best).alias("_r")).where("_r = 1").drop("_r")


def cut_lists(cut_rows: DataFrame) -> DataFrame:
    """(feature_name, cand, cuts): sorted distinct cut values per candidate (at most ~50 each)."""
    return cut_rows.groupBy("feature_name", "cand").agg(F.array_sort(F.collect_set("x")).alias("cuts"))


def search_quantile_cuts(long: DataFrame, pos_all: DataFrame, method: str = "quantile", cap: int = 50) -> DataFrame:
    """Finest monotone quantile binning per feature: (feature_name, cuts array<double>).

    ``method``: 'quantile' takes positions over all rows, 'event' over bad rows
    only, 'range' over distinct values (each value once) plus the medians of
    bad rows and of all rows as one-cut candidates.  A feature without a valid
    candidate gets no cuts (one bin).

    Bin counts of every candidate come from the cumulative counts at its cut
    values, so the raw value table is never joined with the candidates.
    """
    if method == "quantile":
        pos = pos_all
    elif method == "event":
        pos = value_positions(long.where(F.col("y") == 1))
    elif method == "range":
        pos = ordered_cumulative(pos_all.select("feature_name", "x"), ["feature_name"], "x", {"n": F.lit(1)})
    else:
        raise ValueError(f"unknown method {method!r}")
    rows = quantile_cut_rows(pos, candidate_sizes(F.col("values_total"), cap))
    at = F.broadcast(rows).join(pos_all, ["feature_name", "x"]).select(
        "feature_name", "cand", "x", "n_upto", "bads_upto", "n_total", "bads_total"
    )
    if method == "range":
        at = at.unionByName(median_cut_counts(long, pos_all))
    at = materialize(at)
    bins = bins_from_cumulative(at)
    win = monotone_winner(bins, at)
    cuts = at.join(win, ["feature_name", "cand"]).groupBy("feature_name").agg(
        F.array_sort(F.collect_list("x")).alias("cuts")
    )
    feats = pos_all.select("feature_name").distinct()
    return feats.join(cuts, "feature_name", "left").select(
        "feature_name", F.coalesce(F.col("cuts"), F.array().cast("array<double>")).alias("cuts")
    )


def bins_from_cumulative(at: DataFrame) -> DataFrame:
    """Right-closed bins of each candidate from cumulative counts at its sorted cut values.

    ``at`` holds (feature_name, cand, x, n_upto, bads_upto, n_total, bads_total)
    with one row per cut; bin k covers (cut_{k-1}, cut_k] and the last bin the
    values above the last cut.  Empty bins are left out.
    """
    w = Window.partitionBy("feature_name", "cand").orderBy("x")
    b = at.select(
        "*",
        F.row_number().over(w).alias("bin"),
        F.coalesce(F.lag("n_upto").over(w), F.lit(0)).alias("_pn"),
        F.coalesce(F.lag("bads_upto").over(w), F.lit(0)).alias("_pb"),
    )
    inner = b.select(
        "feature_name", "cand", "bin", (F.col("n_upto") - F.col("_pn")).alias("freq"),
        (F.col("bads_upto") - F.col("_pb")).alias("bads"),
    )
    last = b.groupBy("feature_name", "cand").agg(
        (F.max("bin") + 1).alias("bin"),
        (F.first("n_total") - F.max("n_upto")).alias("freq"),
        (F.first("bads_total") - F.max("bads_upto")).alias("bads"),
    )
    return inner.unionByName(last).where(F.col("freq") > 0)


def positional_median(pos: DataFrame) -> DataFrame:
    """Exact median per feature from cumulative positions (mean of the middle two for even N)."""
    mids = pos.select(
        "feature_name", "x", "n_before", "n_upto",
        F.floor((F.col("n_total") + 1) / 2).alias("_p1"), (F.floor(F.col("n_total") / 2) + 1).alias("_p2"),
    )
    hit = ((F.col("n_before") < F.col("_p1")) & (F.col("_p1") <= F.col("n_upto"))) | (
        (F.col("n_before") < F.col("_p2")) & (F.col("_p2") <= F.col("n_upto"))
    )
    # the middle positions fall on one or two distinct values
    return mids.where(hit).groupBy("feature_name").agg(
        ((F.min("x") + F.max("x")) / 2.0).alias("m")
    )


def median_cut_counts(long: DataFrame, pos_all: DataFrame) -> DataFrame:
    """Cumulative counts at the two median cuts (bad rows' median = 1000, all rows' = 1001)."""
    med_bad = positional_median(value_positions(long.where(F.col("y") == 1))).withColumn("cand", F.lit(1000))
    med_all = positional_median(pos_all).withColumn("cand", F.lit(1001))
    meds = med_bad.unionByName(med_all)
    # two rows per feature: the broadcast join at most doubles the value table
    j = pos_all.join(F.broadcast(meds), "feature_name").where(F.col("x") <= F.col("m"))
    got = j.groupBy("feature_name", "cand").agg(
        F.first("m").alias("x"),
        F.max_by("n_upto", "x").alias("n_upto"),
        F.max_by("bads_upto", "x").alias("bads_upto"),
        F.first("n_total").alias("n_total"),
        F.first("bads_total").alias("bads_total"),
    )
    return got.select("feature_name", "cand", "x", "n_upto", "bads_upto", "n_total", "bads_total")


def _share(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _fmt(c: Column) -> Column:
    return c.cast("string")


def bin_report(pos_all: DataFrame, miss: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per feature and bin (bin 0 = missing): freq, miss, bads, rate, woe, iv, ks and a readable rule.

    Missing rows join the lowest-rate bin if none is bad, the highest-rate bin
    if all are bad, and otherwise form bin 0.  rate, woe, iv are rounded to 4
    places and ks to 2.
    """
    counts = pos_all.select("feature_name", "x", "n", "bads")
    c = cuts.withColumn("cand", F.lit(0))
    bins = bin_counts(counts, c).drop("cand").join(F.broadcast(cuts), "feature_name")
    return finish_report(bins, miss)


def finish_report(bins: DataFrame, miss: DataFrame) -> DataFrame:
    """WoE, IV, KS and rules for non-missing bins (feature_name, bin, freq, bads, cuts) plus missing counts."""
    # bins of one feature are at most ~50 rows: per-feature windows are small
    by_rate = Window.partitionBy("feature_name").orderBy(
        (F.col("bads") / F.col("freq")).asc(), F.col("bin").asc()
    )
    by_rate_desc = Window.partitionBy("feature_name").orderBy(
        (F.col("bads") / F.col("freq")).desc(), F.col("bin").asc()
    )
    b = bins.join(miss, "feature_name", "left").select(
        "*",
        F.row_number().over(by_rate).alias("_lo_rank"),
        F.row_number().over(by_rate_desc).alias("_hi_rank"),
    )
    has_miss = F.coalesce(F.col("m_freq"), F.lit(0)) > 0
    to_low = has_miss & (F.col("m_bads") == 0)
    to_high = has_miss & (F.col("m_bads") == F.col("m_freq"))
    joins_here = (to_low & (F.col("_lo_rank") == 1)) | (to_high & (F.col("_hi_rank") == 1))
    regular = b.select(
        "feature_name", "bin", "cuts",
        (F.col("freq") + F.when(joins_here, F.col("m_freq")).otherwise(0)).alias("freq"),
        F.when(joins_here, F.col("m_freq")).otherwise(F.lit(0)).cast("long").alias("miss"),
        (F.col("bads") + F.when(joins_here, F.col("m_bads")).otherwise(0)).alias("bads"),
    )
    own = miss.where((F.col("m_freq") > 0) & (F.col("m_bads") > 0) & (F.col("m_bads") < F.col("m_freq")))
    cut_of = bins.select("feature_name", "cuts").distinct()
    zero = own.join(cut_of, "feature_name").select(
        "feature_name", F.lit(0).alias("bin"), "cuts", F.col("m_freq").alias("freq"),
        F.col("m_freq").cast("long").alias("miss"), F.col("m_bads").alias("bads"),
    )
    allb = regular.unionByName(zero)
    tot = Window.partitionBy("feature_name")
    run = Window.partitionBy("feature_name").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    goods = F.col("freq") - F.col("bads")
    t = allb.select(
        "*",
        _share(F.col("bads"), F.sum("bads").over(tot)).alias("_bs"),
        _share(goods, F.sum(goods).over(tot)).alias("_gs"),
        _share(F.sum("bads").over(run), F.sum("bads").over(tot)).alias("_cbs"),
        _share(F.sum(goods).over(run), F.sum(goods).over(tot)).alias("_cgs"),
    )
    woe = F.log(F.try_divide(F.col("_bs"), F.col("_gs")))
    n_cuts = F.size("cuts")
    first = F.element_at("cuts", 1)
    lo = F.element_at("cuts", F.greatest(F.col("bin") - 1, F.lit(1)))
    hi = F.element_at("cuts", F.least(F.col("bin"), F.greatest(n_cuts, F.lit(1))))
    rule = (
        F.when(F.col("bin") == 0, F.lit("missing"))
        .when(n_cuts == 0, F.lit("all"))
        .when(F.col("bin") == 1, F.concat(F.lit("x <= "), _fmt(first)))
        .when(F.col("bin") > n_cuts, F.concat(F.lit("x > "), _fmt(F.element_at("cuts", n_cuts))))
        .otherwise(F.concat(_fmt(lo), F.lit(" < x <= "), _fmt(hi)))
    )
    return t.select(
        "feature_name", F.col("bin").cast("int").alias("bin"), F.col("freq").cast("long").alias("freq"),
        F.col("miss").cast("long").alias("miss"), F.col("bads").cast("long").alias("bads"),
        F.round(_share(F.col("bads"), F.col("freq")), 4).alias("rate"),
        F.round(woe, 4).alias("woe"),
        F.round((F.col("_bs") - F.col("_gs")) * woe, 4).alias("iv"),
        F.round(100.0 * F.abs(F.col("_cbs") - F.col("_cgs")), 2).alias("ks"),
        rule.alias("rule"),
    )


def summarise_bins(report: DataFrame) -> DataFrame:
    """Per feature: sample size, bad rate, total (rounded) IV, maximum KS and missing rate."""
    agg = report.groupBy("feature_name").agg(
        F.sum("freq").cast("long").alias("sample_size"), F.sum("bads").alias("_b"), F.sum("iv").alias("iv"),
        F.max("ks").alias("ks"), F.sum("miss").alias("_m"),
    )
    return agg.select(
        "feature_name", "sample_size", (F.col("_b") / F.col("sample_size")).alias("bad_rate"), "iv", "ks",
        (F.col("_m") / F.col("sample_size")).alias("missing"),
    )


def woe_lookup(report: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per feature: cuts, the bin holding missing values (0 if none at fit) and per-bin WoE arrays."""
    r = report.groupBy("feature_name").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("bin"), F.col("woe")))).alias("woe_by_bin"),
        F.max(F.when(F.col("miss") > 0, F.col("bin"))).alias("missing_bin"),
    )
    return r.join(cuts, "feature_name")


def woe_transform(long_keyed: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Each (key, feature) value replaced by its bin and WoE; missing values unseen at fit get bin 0, WoE 0."""
    j = long_keyed.join(F.broadcast(lookup), "feature_name")
    value_bin = F.size(F.filter("cuts", lambda c: c < F.col("x"))) + 1
    bin_no = F.when(F.col("x").isNull(), F.coalesce(F.col("missing_bin"), F.lit(0))).otherwise(value_bin)
    j = j.withColumn("bin", bin_no.cast("int"))
    woe = F.coalesce(F.element_at("woe_by_bin", F.col("bin")), F.lit(0.0))
    woe = F.when(F.col("x").isNull() & F.col("missing_bin").isNull(), F.lit(0.0)).otherwise(woe)
    return j.select(key, "feature_name", "bin", woe.alias("woe"))


def quantile_woe_table(long: DataFrame, n: int = 5) -> DataFrame:
    """Left-closed quantile bins per feature with counts, rates, shares, WoE and IV.

    Cuts are the values at 0-based index floor(i*(N-1)/n), i = 1..n-1,
    duplicates removed.  Infinite or undefined WoE becomes 0; bin IV is rounded
    to 4 places and ``iv`` is the feature total.
    """
    pos = value_positions(long)
    rows = quantile_cut_rows(pos, F.array(F.lit(n)))
    cuts = cut_lists(rows)
    counts = pos.select("feature_name", "x", "n", "bads")
    feats = long.where(F.col("x").isNotNull()).select("feature_name").distinct()
    cuts = feats.join(cuts, "feature_name", "left").select(
        "feature_name", F.lit(n).alias("cand"), F.coalesce("cuts", F.array().cast("array<double>")).alias("cuts")
    )
    bins = bin_counts(counts, cuts, right_closed=False)
    tot = Window.partitionBy("feature_name")
    nonev = F.col("freq") - F.col("bads")
    t = bins.select(
        "*",
        F.sum("freq").over(tot).alias("_n"),
        F.sum("bads").over(tot).alias("_e"),
        F.sum(nonev).over(tot).alias("_ne"),
    )
    de = F.try_divide(F.col("bads").cast("double"), F.col("_e").cast("double"))
    dn = F.try_divide(nonev.cast("double"), F.col("_ne").cast("double"))
    t = t.select("*", de.alias("dist_event"), dn.alias("dist_nonevent"))
    raw = F.log(F.try_divide(F.col("dist_event"), F.col("dist_nonevent")))
    woe = F.coalesce(F.when(F.isnan(raw) | (F.abs(raw) == float("inf")), F.lit(None)).otherwise(raw), F.lit(0.0))
    t = t.withColumn("woe", woe).withColumn(
        "iv_grp", F.round((F.col("dist_event") - F.col("dist_nonevent")) * F.col("woe"), 4)
    )
    return t.select(
        F.col("feature_name").alias("varname"), F.col("min_x").alias("start"), F.col("max_x").alias("end"),
        F.col("freq").cast("long").alias("count"), F.col("bads").cast("long").alias("event"),
        nonev.cast("long").alias("non_event"),
        (F.col("bads") / F.col("freq")).alias("event_rate"), (nonev / F.col("freq")).alias("nonevent_rate"),
        (F.col("freq") / F.col("_n")).alias("dist_obs"), "dist_event", "dist_nonevent", "woe",
        F.sum("iv_grp").over(tot).alias("iv"), "iv_grp",
    )
