"""Sampling jobs on the panel: repeatable splits, folds and minority oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import sampling as smp
from ledgerlens.plans.common import PANEL_KEYS, panel


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded 80/20 train/test split of the panel rows, a function of key and seed only."""
    return smp.random_split(panel(spark, base_dir).select(*PANEL_KEYS), PANEL_KEYS, 0.8, 42)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """80% of each target class as training rows; the rest is the test set."""
    p = panel(spark, base_dir).select(*PANEL_KEYS, "target")
    return smp.stratified_split(p, PANEL_KEYS, "target", 0.8, 42)


def kfold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shuffled assignment of panel rows to five near-equal folds."""
    return smp.kfold_assign(panel(spark, base_dir).select(*PANEL_KEYS), PANEL_KEYS, 5, 42)


def oversample_minority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event rows resampled until they are as many as the non-event rows."""
    p = panel(spark, base_dir).select(*PANEL_KEYS, "target", "ext_score")
    return smp.oversample_minority(p, PANEL_KEYS, "target", 42)
