"""Model evaluation: lift tables, ROC / PR curves, confusion metrics, errors.

Every curve is computed from per-distinct-score counts and their exact
cumulative sums (``ordered_cumulative``), never from a single-task window or
from pairs of rows.  Results are bounded by the number of distinct scores,
periods or thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.prefix import ordered_cumulative


def _div(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _div0(num: Column, den: Column) -> Column:
    """num / den as double, 0 when undefined."""
    return F.coalesce(_div(num, den), F.lit(0.0))


def _one_row_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row (a scalar subquery, no join)."""
    from ledgerlens.operators.scalars import with_scalars

    return with_scalars(df, one_row)


def percent_rank_table(df: DataFrame, score: str, part_cols: list[str], measures: dict) -> DataFrame:
    """Per part and distinct score: measures plus ``pr`` = (rank-1)/(rows-1), 0 for one row."""
    cum = ordered_cumulative(df, part_cols, score, {"n": F.lit(1), **measures})
    pr = F.when(F.col("n_total") <= 1, F.lit(0.0)).otherwise(
        F.col("n_before").cast("double") / (F.col("n_total") - 1).cast("double")
    )
    return cum.withColumn("pr", pr)


def percentile_bucket(df: DataFrame, score: str, part_cols: list[str], keys: list[str], q: int = 100) -> DataFrame:
    """Bucket ``min(floor(pr*q), q-1)`` of each row's score within its part."""
    rows = df.where(F.col(score).isNotNull()).select(*keys, *[c for c in part_cols if c not in keys], score)
    ranks = percent_rank_table(rows, score, part_cols, {})
    ranks = ranks.select(
        *part_cols, score, F.least(F.floor(F.col("pr") * q), F.lit(q - 1)).cast("int").alias("bucket")
    )
    return rows.join(ranks, [*part_cols, score]).select(*keys, "bucket")


def score_band(df: DataFrame, score: str, keys: list[str], k: int = 5) -> DataFrame:
    """Table-wide ``ceil(k*pr)``: 0 only for the minimum score, k for the maximum."""
    rows = df.where(F.col(score).isNotNull()).select(*keys, score)
    ranks = percent_rank_table(rows, score, [], {}).select(
        score, F.ceil(F.col("pr") * k).cast("int").alias("band")
    )
    return rows.join(ranks, score).select(*keys, "band")


def lift_table(df: DataFrame, score: str, target: str, period: str, q: int = 100) -> DataFrame:
    """Per period and score percentile bucket: cumulative precision, recall, F1 and lift.

    Buckets accumulate from the top bucket down, so each row answers "what if
    we contact everyone in this bucket or above".
    """
    rows = df.where(F.col(score).isNotNull()).select(period, score, F.col(target).cast("long").alias("_t"))
    ranks = percent_rank_table(rows, score, [period], {"tp": F.col("_t")})
    buckets = (
        ranks.select(
            period,
            F.least(F.floor(F.col("pr") * q), F.lit(q - 1)).cast("int").alias("bucket"),
            "n",
            "tp",
            F.col("n_total").alias("period_rows"),
            F.col("tp_total").alias("period_events"),
        )
        .groupBy(period, "bucket")
        .agg(
            F.sum("n").cast("long").alias("n"),
            F.sum("tp").cast("long").alias("true_positives"),
            F.first("period_rows").cast("long").alias("period_rows"),
            F.first("period_events").cast("long").alias("period_events"),
        )
    )
    # at most q rows per period: a per-period window is small here
    down = Window.partitionBy(period).orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cum = buckets.select(
        "*",
        F.sum("n").over(down).cast("long").alias("n_cut"),
        F.sum("true_positives").over(down).cast("long").alias("cum_true_positives"),
    )
    recall = _div(F.col("cum_true_positives"), F.col("period_events"))
    precision = _div(F.col("cum_true_positives"), F.col("n_cut"))
    incidence = _div(F.col("period_events"), F.col("period_rows"))
    out = cum.select(
        period, "bucket", "n", "true_positives", "n_cut", "cum_true_positives",
        recall.alias("recall"), precision.alias("precision"), incidence.alias("baseline_incidence"),
        "period_rows", "period_events",
    )
    f1 = F.try_divide(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    uplift = F.try_divide(F.col("precision"), F.col("baseline_incidence"))
    return out.select(
        period, "bucket", "n", "true_positives", "n_cut", "cum_true_positives", "recall", "precision",
        f1.alias("f1_score"), "baseline_incidence", uplift.alias("uplift"), "period_rows", "period_events",
    )


def _score_counts(df: DataFrame, score: str, target: str, part_cols: list[str]) -> DataFrame:
    """Per part and distinct score: rows and events at, above-or-equal, and totals."""
    rows = df.where(F.col(score).isNotNull()).select(*part_cols, score, F.col(target).cast("long").alias("_t"))
    cum = ordered_cumulative(rows, part_cols, score, {"n": F.lit(1), "ev": F.col("_t")})
    return cum.select(
        *part_cols,
        score,
        F.col("n"),
        F.col("ev"),
        (F.col("n_total") - F.col("n_before")).alias("n_ge"),
        (F.col("ev_total") - F.col("ev_before")).alias("ev_ge"),
        F.col("n_total").alias("rows"),
        F.col("ev_total").alias("events"),
    )


def roc_curve(df: DataFrame, score: str, target: str) -> DataFrame:
    """One point per distinct score (threshold, tpr, fpr) and the trapezoid area on every row."""
    c = _score_counts(df, score, target, [])
    neg_total = F.col("rows") - F.col("events")
    pts = c.select(
        F.col(score).cast("double").alias("threshold"),
        _div(F.col("ev_ge"), F.col("events")).alias("tpr"),
        _div(F.col("n_ge") - F.col("ev_ge"), neg_total).alias("fpr"),
        # trapezoid from the previous (higher-threshold) point to this one
        _div(
            (F.col("n") - F.col("ev")).cast("double") * (2 * F.col("ev_ge") - F.col("ev")).cast("double") / 2.0,
            F.col("events").cast("double") * neg_total,
        ).alias("_area"),
    )
    area = pts.agg(F.sum("_area").alias("auc"))
    return _one_row_join(pts.drop("_area"), area)


def auc_by_part(df: DataFrame, score: str, target: str, part_cols: list[str]) -> DataFrame:
    """Mann-Whitney ROC area per part (ties count one half); NULL with < 2 events or no non-event."""
    c = _score_counts(df, score, target, part_cols)
    neg = F.col("n") - F.col("ev")
    neg_before = (F.col("rows") - F.col("events")) - ((F.col("n_ge") - F.col("ev_ge")))
    agg = c.groupBy(*part_cols).agg(
        F.sum(F.col("ev").cast("double") * (neg_before.cast("double") + 0.5 * neg.cast("double"))).alias("_u"),
        F.first("rows").alias("_rows"),
        F.first("events").alias("_events"),
    )
    nonev = F.col("_rows") - F.col("_events")
    auc = F.when((F.col("_events") < 2) | (nonev == 0), F.lit(None).cast("double")).otherwise(
        F.col("_u") / (F.col("_events").cast("double") * nonev.cast("double"))
    )
    return agg.select(*part_cols, auc.alias("auc"))


def _pr_points(df: DataFrame, score: str, target: str) -> DataFrame:
    c = _score_counts(df, score, target, [])
    prev_n = F.col("n_ge") - F.col("n")
    prev_tp = F.col("ev_ge") - F.col("ev")
    return c.select(
        "*",
        _div(F.col("ev"), F.col("events")).alias("d_recall"),
        _div(F.col("ev_ge"), F.col("n_ge")).alias("precision"),
        F.when(prev_n == 0, F.lit(1.0)).otherwise(_div(prev_tp, prev_n)).alias("prev_precision"),
    )


def pr_auc(df: DataFrame, score: str, target: str) -> DataFrame:
    """Trapezoid area of the PR curve from (recall 0, precision 1), and the number of points."""
    p = _pr_points(df, score, target)
    return p.agg(
        F.sum(F.col("d_recall") * (F.col("precision") + F.col("prev_precision")) / 2.0).alias("pr_auc"),
        F.count(F.lit(1)).cast("long").alias("points"),
    )


def average_precision(df: DataFrame, score: str, target: str) -> DataFrame:
    """Step-wise PR area: sum of recall steps times precision."""
    p = _pr_points(df, score, target)
    return p.agg(F.sum(F.col("d_recall") * F.col("precision")).alias("average_precision"))


def confusion_counts(df: DataFrame, truth: Column, predicted: Column) -> DataFrame:
    """One row of tp, fp, tn, fn."""
    t, p = truth.cast("int"), predicted.cast("int")
    return df.agg(
        F.count_if((t == 1) & (p == 1)).cast("long").alias("tp"),
        F.count_if((t == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((t == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((t == 1) & (p == 0)).cast("long").alias("fn"),
    )


def confusion_metrics(df: DataFrame, truth: Column, predicted: Column) -> DataFrame:
    """Confusion counts with binary precision, recall and F1 (undefined ratios are 0)."""
    c = confusion_counts(df, truth, predicted)
    p = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    c = c.select("*", p.alias("precision"), r.alias("recall"))
    f1 = _div0(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return c.select("tp", "fp", "tn", "fn", "precision", "recall", f1.alias("f1"))


def class_metrics(df: DataFrame, truth: Column, predicted: Column) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    c = confusion_counts(df, truth, predicted)
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    p1, r1 = _div0(F.col("tp"), F.col("tp") + F.col("fp")), _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = _div0(F.col("tn"), F.col("tn") + F.col("fn")), _div0(F.col("tn"), F.col("tn") + F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    c = c.select("*", p1.alias("p1"), r1.alias("r1"), p0.alias("p0"), r0.alias("r0"),
                 s1.alias("s1"), s0.alias("s0"), n.alias("n"))
    f1_1 = _div0(2.0 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    f1_0 = _div0(2.0 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    c = c.select("*", f1_1.alias("f1_1"), f1_0.alias("f1_0"))
    acc = _div0(F.col("tp") + F.col("tn"), F.col("n"))

    def w(a: str, b: str) -> Column:
        return _div0(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f1_0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1_1"), F.col("s1")),
        row("macro", (F.col("p0") + F.col("p1")) / 2.0, (F.col("r0") + F.col("r1")) / 2.0,
            (F.col("f1_0") + F.col("f1_1")) / 2.0, F.col("n")),
        row("weighted", w("p0", "p1"), w("r0", "r1"), w("f1_0", "f1_1"), F.col("n")),
        row("accuracy", acc, acc, acc, F.col("n")),
    )
    return c.select(F.inline(rows))


def exact_quantile_values(df: DataFrame, value: str, part_cols: list[str], positions: DataFrame) -> DataFrame:
    """Sorted value at 1-based positions ``pos`` per part, exactly and without one-task sorts.

    ``positions`` holds ``part_cols`` (if any), ``pos`` and any tag columns.
    """
    cum = ordered_cumulative(df, part_cols, value, {"n": F.lit(1)})
    if part_cols:
        joined = cum.join(positions, list(part_cols))
    else:
        # a handful of positions: one scalar array, tested on every value row
        wanted = positions.agg(F.collect_list("pos").alias("_p")).select("_p").scalar()
        tagged = cum.withColumn("_p", wanted)
        return tagged.where(F.exists("_p", lambda p: (F.col("n_before") < p) & (p <= F.col("n_upto")))).drop("_p")
    return joined.where((F.col("n_before") < F.col("pos")) & (F.col("pos") <= F.col("n_upto")))


def regression_errors(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Median absolute error (mean of the middle two for even n), MAE, MSE, RMSE and n."""
    e = df.where(F.col(predicted).isNotNull() & F.col(actual).isNotNull()).select(
        (F.col(predicted).cast("double") - F.col(actual).cast("double")).alias("e")
    )
    stats = e.agg(
        F.avg(F.abs("e")).alias("mae"),
        F.avg(F.col("e") * F.col("e")).alias("mse"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )
    ae = e.select(F.abs("e").alias("ae"))
    pos = stats.select(
        F.explode(
            F.array_distinct(
                F.array(F.floor((F.col("n") + 1) / 2).cast("long"), (F.floor(F.col("n") / 2) + 1).cast("long"))
            )
        ).alias("pos"),
        "n",
    ).where(F.col("n") > 0)
    mids = exact_quantile_values(ae, "ae", [], pos.select("pos")).agg(F.avg("ae").alias("medae"))
    return _one_row_join(stats, mids).select(
        "medae", "mae", "mse", F.sqrt("mse").alias("rmse"), "n"
    )


def threshold_sweep(df: DataFrame, score: str, target: str, n: int = 100) -> DataFrame:
    """Errors of ``score >= t_i`` on an n-point grid from min to max; flags the first best."""
    rows = df.where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias("s"), F.col(target).cast("int").alias("y")
    )
    rng = rows.agg(F.min("s").alias("lo"), F.max("s").alias("hi"))

    def t(i: Column) -> Column:
        return F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / float(n - 1)

    step = (F.col("hi") - F.col("lo")) / float(n - 1)
    r = _one_row_join(rows, rng)
    k0 = F.when(step == 0, F.lit(n - 1)).otherwise(
        F.least(F.greatest(F.floor((F.col("s") - F.col("lo")) / step), F.lit(0)), F.lit(n - 1))
    ).cast("int")
    r = r.withColumn("k", k0)
    # correct floating-point edge cases against the exact grid formula, so that
    # k = the largest i with t_i <= s; the row is predicted 1 exactly for i <= k
    r = r.withColumn("k", F.when(t(F.col("k")) > F.col("s"), F.col("k") - 1).otherwise(F.col("k")))
    r = r.withColumn(
        "k", F.when((F.col("k") < n - 1) & (t(F.col("k") + 1) <= F.col("s")), F.col("k") + 1).otherwise(F.col("k"))
    )
    per_k = r.groupBy("k").agg(
        F.count_if(F.col("y") == 0).alias("neg"), F.count_if(F.col("y") == 1).alias("pos")
    )
    # the grid has n points; everything below is at most n + 1 rows
    grid = r.sparkSession.range(-1, n).select(F.col("id").cast("int").alias("k"))
    g = grid.join(per_k, "k", "left").na.fill(0, ["neg", "pos"])
    down = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_before = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    g = g.select(
        "k",
        F.sum("neg").over(down).alias("neg_ge"),
        F.coalesce(F.sum("pos").over(up_before), F.lit(0)).alias("pos_lt"),
        F.sum(F.col("neg") + F.col("pos")).over(Window.partitionBy(F.lit(0))).alias("_rows"),
    ).where(F.col("k") >= 0)
    g = _one_row_join(g, rng)
    out = g.select(
        F.col("k").alias("i"), t(F.col("k")).alias("threshold"),
        (F.col("neg_ge") + F.col("pos_lt")).cast("long").alias("errors"), "_rows",
    )
    best = Window.orderBy("errors", "i")
    return out.select(
        "i", "threshold", "errors", _div(F.col("errors"), F.col("_rows")).alias("error_rate"),
        (F.row_number().over(best) == 1).alias("is_best"),
    )
