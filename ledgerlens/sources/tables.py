"""Table sources and sinks.

Tables are parquet folders or files named ``{base_dir}/{name}.parquet``.  Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir``; optionally project to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*[df[c] for c in columns])
    return df


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as parquet, optionally partitioned (one folder per value)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_scan(
    spark: SparkSession,
    path: str,
    header: bool = True,
    sep: str = ",",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read delimited text.  With an explicit ``schema`` no inference pass runs."""
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def table_from_rows(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """A small typed table (lookup or rule table) from Python rows."""
    return spark.createDataFrame(list(rows), schema)


def empty_typed_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A zero-row table with declared types and nullability."""
    return spark.createDataFrame([], schema)


def newest_version(spark: SparkSession, path: str, schema: StructType | None = None) -> tuple[int, DataFrame] | None:
    """Number and rows of the newest complete version of the table kept at ``path``; None without one.

    A version counts once Spark has left its success file in it, so a write
    that was cut short is never read and never hides an earlier version.  A
    partitioned table that may have no rows needs its ``schema``.
    """
    success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*/_SUCCESS")
    found = success.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(success)
    names = [status.getPath().getParent().getName() for status in found or []]
    if not names:
        return None
    newest = max(names)
    reader = spark.read.schema(schema) if schema else spark.read
    return int(newest.split("-")[1]), reader.parquet(f"{path}/{newest}")


def write_version(df: DataFrame, path: str, number: int, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as version ``number`` of the table at ``path``, in a folder of its own."""
    write_table(df, f"{path}/version-{number:012d}-{uuid.uuid4().hex}", partition_by=partition_by)
