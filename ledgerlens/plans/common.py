"""Shared table access and column choices for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.sources.tables import read_table

PANEL_KEYS = ["holder_id", "reference_date"]
PANEL_TEST_DATE = "2024-12-31"
APPLICATION_FEATURES = ["duration_months", "amount", "instalment_rate", "age", "existing_credits", "dependents"]


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_panel")


def numeric_features(df: DataFrame, exclude: tuple[str, ...] = ("holder_id", "reference_date", "target")) -> list[str]:
    """Numeric columns of ``df`` in column order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def as_double_missing(name: str):
    """Column ``name`` as double with NaN turned into NULL."""
    c = F.col(f"`{name}`").cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def dedupe_movements(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Movements with repeated deliveries (equal movement_id) counted once.

    Repeats are exact copies, so any one row per id is the row; dropDuplicates
    on the id keeps one with a partial aggregate on the map side.
    """
    mv = read_table(spark, base_dir, "movements")
    if columns is not None:
        keep = list(dict.fromkeys(["movement_id", *columns]))
        mv = mv.select(*keep)
    return mv.dropDuplicates(["movement_id"])


def persist_table(
    spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and return the written table.

    Reading the written table back cuts the lineage: a lost executor later
    recomputes from these files, not from the raw inputs.
    """
    from ledgerlens.session import run_folder
    from ledgerlens.sources.tables import write_table

    path = run_folder(spark, job)
    write_table(df, path, mode="overwrite", partition_by=partition_by)
    # with its schema: a partitioned table without rows has no files to take it from
    out = spark.read.schema(df.schema).parquet(path)
    return out.select(*[F.col(f"`{c}`") for c in df.columns])
