"""Evaluation jobs on the modelling panel, using the external score as the model score.

The panel's ``ext_score`` plays the role of a model's predicted probability
and ``target`` the observed outcome, so these jobs are the evaluation layer of
any scored table with the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev
from ledgerlens.plans.common import PANEL_KEYS, PANEL_TEST_DATE, panel

SCORE, TARGET, PERIOD = "ext_score", "target", "reference_date"


def lift_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per quarter and score percentile: cumulative precision, recall, F1 and lift."""
    return ev.lift_table(panel(spark, base_dir), SCORE, TARGET, PERIOD, q=100)


def percentile_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per quarter, the score percentile bucket 0..99 of each holder."""
    return ev.percentile_bucket(panel(spark, base_dir), SCORE, [PERIOD], PANEL_KEYS, q=100)


def score_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-wide score band 0..5 from the percent rank of the score."""
    return ev.score_band(panel(spark, base_dir), SCORE, PANEL_KEYS, k=5)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve of the external score, one point per distinct score, with its area."""
    return ev.roc_curve(panel(spark, base_dir), SCORE, TARGET)


def pr_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trapezoid area under the precision-recall curve of the external score."""
    return ev.pr_auc(panel(spark, base_dir), SCORE, TARGET)


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve of the external score."""
    return ev.average_precision(panel(spark, base_dir), SCORE, TARGET)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    p = panel(spark, base_dir).where(F.col(SCORE).isNotNull())
    return p.select(F.col(TARGET).alias("y"), (F.col(SCORE) >= 0.5).cast("int").alias("yhat"))


def confusion_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and binary metrics of the rule ext_score >= 0.5."""
    return ev.confusion_metrics(_scored(spark, base_dir), F.col("y"), F.col("yhat"))


def class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the rule ext_score >= 0.5."""
    return ev.class_metrics(_scored(spark, base_dir), F.col("y"), F.col("yhat"))


def regression_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and mean absolute error, MSE and RMSE of the score as a predictor of the target."""
    return ev.regression_errors(panel(spark, base_dir), TARGET, SCORE)


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of score >= t on 100 evenly spaced thresholds; the first best is flagged."""
    return ev.threshold_sweep(panel(spark, base_dir), SCORE, TARGET, n=100)


def row_log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per panel row, the clipped log loss of the score against the target."""
    from ledgerlens.functions.mathcols import log_loss

    p = panel(spark, base_dir)
    return p.select(*PANEL_KEYS, log_loss(F.col(TARGET), F.col(SCORE)).alias("log_loss"))


def class_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per target class and equal-width score bucket 1..10."""
    p = panel(spark, base_dir).where(F.col(SCORE).isNotNull())
    bucket = F.least(F.lit(1) + F.floor(F.col(SCORE) * 10), F.lit(10)).cast("int")
    return p.groupBy(TARGET, bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def target_incidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class counts and percentage of events per quarter."""
    p = panel(spark, base_dir)
    agg = p.groupBy(PERIOD).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col(TARGET) == 1).cast("long").alias("events"),
        F.count_if(F.col(TARGET) == 0).cast("long").alias("non_events"),
    )
    return agg.withColumn("pct_events", 100.0 * F.col("events") / F.col("rows"))


def fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per quarter: ROC area, recall and precision in the top 10% by score, counts and means."""
    p = panel(spark, base_dir).where(F.col(SCORE).isNotNull())
    return fold_metrics_of(p, SCORE, TARGET, PERIOD, "holder_id", top_frac=0.1)


def fold_metrics_of(df: DataFrame, score: str, target: str, period: str, key: str, top_frac: float) -> DataFrame:
    """Per period: counts, means, Mann-Whitney AUC and top-fraction recall / precision.

    The top is ``ceil(top_frac*rows)`` rows by score descending, ties broken by
    ``key`` ascending.  Only the tie group that straddles the cut is ordered by
    key; everything else is counts per distinct score.
    """
    rows = df.select(period, key, score, F.col(target).cast("long").alias("_t"))
    base = rows.groupBy(period).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("_t").cast("long").alias("events"),
        F.avg("_t").alias("mean_target"),
        F.avg(score).alias("mean_score"),
    )
    auc = ev.auc_by_part(rows, score, "_t", [period])
    counts = ev._score_counts(rows, score, "_t", [period]).withColumn(
        "k", F.ceil(F.col("rows") * top_frac).cast("long")
    )
    # the distinct score at which the top-k cut falls, per period
    above_n = F.col("n_ge") - F.col("n")
    cut = counts.where((above_n < F.col("k")) & (F.col("k") <= F.col("n_ge"))).select(
        period, F.col(score).alias("_cut"), (F.col("k") - above_n).alias("_take"),
        (F.col("ev_ge") - F.col("ev")).alias("_ev_above"),
    )
    tie_rows = rows.join(cut, period).where(F.col(score) == F.col("_cut"))
    tie_cum = ordered_cumulative_key(tie_rows, period, key)
    tie_ev = tie_cum.join(cut.select(period, "_take"), period).where(F.col("n_upto") <= F.col("_take")).groupBy(
        period
    ).agg(F.sum("ev").alias("_ev_tie"))
    top = cut.join(tie_ev, period, "left").select(
        period, (F.col("_ev_above") + F.coalesce(F.col("_ev_tie"), F.lit(0))).alias("_top_ev"),
    )
    out = base.join(auc, period, "left").join(top, period, "left")
    k = F.ceil(F.col("rows") * top_frac)
    return out.select(
        period, "rows", "events", "mean_target", "mean_score", "auc",
        F.try_divide(F.col("_top_ev").cast("double"), F.col("events").cast("double")).alias("top_recall"),
        F.try_divide(F.col("_top_ev").cast("double"), k.cast("double")).alias("top_precision"),
    )


def ordered_cumulative_key(rows: DataFrame, period: str, key: str) -> DataFrame:
    from ledgerlens.operators.prefix import ordered_cumulative

    return ordered_cumulative(rows, [period], key, {"n": F.lit(1), "ev": F.col("_t")})


def top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest-scored holders of the last quarter (a top-k report)."""
    p = panel(spark, base_dir).where((F.col(PERIOD) == F.lit(PANEL_TEST_DATE).cast("date")) & F.col(SCORE).isNotNull())
    # ORDER BY + LIMIT plans as TakeOrderedAndProject: a bounded heap per task
    top = p.orderBy(F.desc(SCORE), F.asc("holder_id")).limit(20).select("holder_id", SCORE)
    w = Window.orderBy(F.desc(SCORE), F.asc("holder_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "holder_id", SCORE)
