"""Feature screening jobs: correlations, F statistics, mRMR rankings, IV pruning and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import selection as sel
from ledgerlens.plans.binning import woe_quantile_table
from ledgerlens.plans.common import numeric_features, panel, table

REGRESSION_FEATURES = ["duration_months", "instalment_rate", "age", "existing_credits", "dependents"]


def _panel_features(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    p = panel(spark, base_dir)
    return p, numeric_features(p)


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every numeric panel feature with the target."""
    p, feats = _panel_features(spark, base_dir)
    return sel.target_correlation(p, feats, "target")


def correlation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper triangle of the pairwise-complete correlation matrix of numeric panel features."""
    p, feats = _panel_features(spark, base_dir)
    return sel.correlation_pairs(p, feats)


def f_classif(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-way ANOVA F of each numeric panel feature across target classes."""
    p, feats = _panel_features(spark, base_dir)
    return sel.f_classif(p, feats, "target")


def _applications_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "applications").withColumn("_amount", F.col("amount").cast("double"))


def f_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Univariate F statistic of each numeric application feature against the requested amount."""
    return sel.f_regression(_applications_amount(spark, base_dir), REGRESSION_FEATURES, "_amount")


def mrmr_classif(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy mRMR ranking (ANOVA F relevance, correlation redundancy) of panel features, K = 10."""
    p, feats = _panel_features(spark, base_dir)
    return sel.mrmr(spark, sel.f_classif(p, feats, "target"), sel.correlation_pairs(p, feats), feats, 10)


def mrmr_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greedy mRMR ranking of application features for the requested amount, K = 3."""
    apps = _applications_amount(spark, base_dir)
    rel = sel.f_regression(apps, REGRESSION_FEATURES, "_amount")
    pairs = sel.correlation_pairs(apps, REGRESSION_FEATURES)
    return sel.mrmr(spark, rel, pairs, REGRESSION_FEATURES, 3)


def mrmr_woe_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The K = 10 mRMR picks of the panel with their quantile weight-of-evidence tables."""
    picks = mrmr_classif(spark, base_dir).select(
        F.col("feature_name").alias("varname"), F.col("rank_no").alias("mrmr_rank"), "relevance"
    )
    woe = woe_quantile_table(spark, base_dir)
    j = woe.join(F.broadcast(picks), "varname")
    return j.select(
        "varname", "mrmr_rank", "relevance", "start", "end", "count", "event", "non_event", "event_rate",
        "nonevent_rate", "dist_obs", "dist_event", "dist_nonevent", "woe", "iv", "iv_grp",
    )


def drop_correlated_by_iv(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each strongly correlated panel feature pair, the feature with the lower IV is dropped."""
    p, feats = _panel_features(spark, base_dir)
    pairs = sel.correlation_pairs(p, feats)
    from ledgerlens.session import materialize

    # one row per feature, read twice by the pair join: computed once
    iv = materialize(woe_quantile_table(spark, base_dir).select(F.col("varname").alias("feature_name"), "iv").distinct())
    return sel.drop_correlated_by_iv(pairs, iv, feats)


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every numeric panel feature and whether to keep it for modelling."""
    p, feats = _panel_features(spark, base_dir)
    return sel.feature_profile(p, feats, "target")
