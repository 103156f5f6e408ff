"""Wrangling jobs on the modelling panel: roll-ups, profiles, reshaping and preparation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.functions.strings import safe_name
from ledgerlens.operators import aggregate as agg
from ledgerlens.operators.windows import interval_label
from ledgerlens.plans.common import PANEL_KEYS, PANEL_TEST_DATE, numeric_features, panel, persist_table


def agg_columns_by_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, count, mean, min and max of chosen panel columns per segment."""
    return agg.agg_columns_by_functions(
        panel(spark, base_dir), ["segment"], ["bal_sight_avg_3m", "loan_exposure", "mov_cnt_3m"],
        ["sum", "count", "mean", "min", "max"],
    )


def agg_by_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rolled up per holder: flags take the maximum, balances and movements the sum."""
    rules = [
        (lambda c: c.endswith("_flag"), "max"),
        (lambda c: c.startswith("bal") or c.startswith("mov"), "sum"),
    ]
    return agg.agg_by_prefix(panel(spark, base_dir), ["holder_id"], rules)


def agg_by_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel columns aggregated per quarter and area by a column-to-functions specification."""
    spec = {"age": ["MEAN", "VAR"], "tenure_months": ["MEAN", "MAX"], "salary_flag": ["MEAN"]}
    return agg.agg_by_spec(panel(spark, base_dir), ["reference_date", "branch_area"], spec, "PNL")


def variance_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample variance of every numeric panel column and a zero-variance flag."""
    p = panel(spark, base_dir)
    return agg.variance_profile(p, numeric_features(p, ("holder_id",)))


def single_value_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel columns holding exactly one distinct non-NULL value."""
    return agg.single_value_columns(panel(spark, base_dir))


AGE_BANDS = [  # inclusive age ranges checked in order: (label, low, high)
    ("18-29", 18, 29),
    ("30-44", 30, 44),
    ("45-64", 45, 64),
    ("65+", 65, 200),
]


def range_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel ages labelled with inclusive ranges; missing or unmatched ages get 'unknown'."""
    p = panel(spark, base_dir)
    return p.select(*PANEL_KEYS, "age", interval_label(F.col("age"), AGE_BANDS, "unknown").alias("age_band"))


def select_by_pattern(df: DataFrame, keep: list[str], prefixes=(), contains=(), regex: str | None = None) -> list[str]:
    """Names of ``df`` kept by prefix, substring or regex, in table order, after ``keep``."""
    out = list(keep)
    for c in df.columns:
        if c in keep:
            continue
        if any(c.startswith(p) for p in prefixes) or any(s in c for s in contains) or (
            regex is not None and re.search(regex, c)
        ):
            out.append(c)
    return out


def feature_column_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel columns starting with 'bal' or containing 'cnt', renamed to safe prefixed names."""
    p = panel(spark, base_dir)
    cols = select_by_pattern(p, PANEL_KEYS, prefixes=("bal",), contains=("cnt",))
    return p.select(*PANEL_KEYS, *[F.col(f"`{c}`").alias(safe_name(c)) for c in cols if c not in PANEL_KEYS])


def unpivot_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide panel as long (holder, date, target, feature name, value) rows, missing values kept."""
    p = panel(spark, base_dir)
    return agg.unpivot(p, [*PANEL_KEYS, "target"], numeric_features(p), "feature_name", "feature_value")


def prepare_panel(df: DataFrame, keys=(*PANEL_KEYS, "target"), text_cols=("segment", "branch_area")) -> DataFrame:
    """Numeric features as double with NaN as missing, filled by the name rule; text gaps as 'missing'.

    Names containing 'sum', 'cnt' or 'count' are filled with 0, others with -9999.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in keys:
            cols.append(c)
        elif f.name in text_cols:
            cols.append(F.coalesce(c, F.lit("missing")).alias(f.name))
        elif isinstance(f.dataType, NumericType):
            d = c.cast("double")
            d = F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)
            fill = 0.0 if any(t in f.name for t in ("sum", "cnt", "count")) else -9999.0
            cols.append(F.coalesce(d, F.lit(fill)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def panel_preparation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelling panel made numeric and complete, written as the prepared panel."""
    return persist_table(spark, prepare_panel(panel(spark, base_dir)), "panel_prepared")


def split_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leakage check: training and test row counts and holders present in both."""
    p = panel(spark, base_dir).select("holder_id", "reference_date")
    test = F.col("reference_date") == F.lit(PANEL_TEST_DATE).cast("date")
    train = F.col("reference_date") < F.lit(PANEL_TEST_DATE).cast("date")
    per_holder = p.groupBy("holder_id").agg(
        F.count_if(train).alias("_tr"), F.count_if(test).alias("_te")
    )
    return per_holder.agg(
        F.sum("_tr").cast("long").alias("train_rows"),
        F.sum("_te").cast("long").alias("test_rows"),
        F.count_if((F.col("_tr") > 0) & (F.col("_te") > 0)).cast("long").alias("overlap_holders"),
    )
