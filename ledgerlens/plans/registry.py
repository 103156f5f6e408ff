"""Jobs over the holder registry and credit applications: cleaning, intake and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerlens.operators.aggregate import value_statistics as value_statistics_of
from ledgerlens.plans.common import persist_table, table

APPLICATION_COLUMNS = [
    "application_id", "holder_id", "submitted_at", "checking_status", "duration_months", "credit_history",
    "purpose", "amount", "savings_band", "employment_band", "instalment_rate", "age", "existing_credits",
    "dependents",
]


def intake_applications(apps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prepared, quarantined): label 1/2 recoded to target 0/1, money as double."""
    ok = F.col("label").isin(1, 2)
    prepared = apps.where(ok).select(
        *[F.col(c).cast("double").alias(c) if c == "amount" else F.col(c) for c in APPLICATION_COLUMNS],
        (F.col("label") - 1).cast("int").alias("target"),
    )
    quarantined = apps.where(~F.coalesce(ok, F.lit(False))).withColumn("reason", F.lit("unknown_label"))
    return prepared, quarantined


def application_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit applications prepared for binning: 0/1 target, money as double; unknown labels quarantined."""
    from ledgerlens.session import run_folder

    prepared, quarantined = intake_applications(table(spark, base_dir, "applications"))
    root = run_folder(spark, "application_intake")
    prepared.write.mode("overwrite").parquet(f"{root}/applications")
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/applications")


def application_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications with y = label - 1 (1 means bad)."""
    apps = table(spark, base_dir, "applications")
    return apps.withColumn("y", (F.col("label") - 1).cast("int"))


def value_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per application feature and distinct value: count, sum, deviation, min and max of the bad flag."""
    apps = application_target(spark, base_dir)
    feats = ["duration_months", "instalment_rate", "existing_credits", "dependents", "age"]
    return value_statistics_of(apps, feats, "y")
