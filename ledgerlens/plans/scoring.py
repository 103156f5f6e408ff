"""The credit scorecard job: learn it from earlier applications, save it, and score all applications."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.modeling.scorecard import Scorecard, fit_scorecard
from ledgerlens.plans.common import APPLICATION_FEATURES, table
from ledgerlens.session import run_folder

TEXTS = ["checking_status", "credit_history", "purpose", "savings_band", "employment_band"]
TEST_FROM = "2024-07-01"


def labelled_applications(apps: DataFrame) -> DataFrame:
    """Applications with a known outcome: target 1 for bad ones, and whether they train or test the scorecard."""
    split = F.when(F.col("submitted_at") >= F.lit(TEST_FROM).cast("timestamp_ntz"), "test").otherwise("train")
    return apps.where(F.col("label").isin(1, 2)).select(
        "application_id", split.alias("split"), (F.col("label") - 1).cast("int").alias("target"), *APPLICATION_FEATURES, *TEXTS
    )


def scored_applications(spark: SparkSession, apps: DataFrame, folder: str) -> DataFrame:
    """Save a scorecard learned from the training part of ``apps`` in ``folder``, and score all of them with the saved one."""
    rows = labelled_applications(apps)
    fit_scorecard(rows.where(F.col("split") == "train"), APPLICATION_FEATURES, TEXTS).save(spark, folder)
    scored = Scorecard.load(spark, folder).score(rows)
    scored.select("application_id", "split", "target", "pd", "score").write.parquet(os.path.join(folder, "scored"))
    return spark.read.parquet(os.path.join(folder, "scored"))


def credit_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of default and points of every application, with the scorecard and its points table saved beside them."""
    return scored_applications(spark, table(spark, base_dir, "applications"), run_folder(spark, "credit_scorecard"))
