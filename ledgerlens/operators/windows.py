"""Ordered and keyed row operators that stay parallel on skewed keys.

Running sums, surrogate keys and shares go through ``ordered_cumulative``:
a hot holder is split into range buckets instead of being sorted in one task.
Per-key counts and "latest row per key" use aggregates (map-side combine)
rather than whole-partition windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.prefix import ordered_cumulative


def running_sum(df: DataFrame, part_cols: Sequence[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Cumulative sum of ``value_col`` over rows of the part with order <= this row's (RANGE frame).

    NULL values add nothing; the result is NULL while only NULLs have been seen.
    """
    cum = ordered_cumulative(
        df, part_cols, order_col,
        {"_v": F.col(value_col), "_nn": F.col(value_col).isNotNull().cast("long")},
    )
    cum = cum.select(
        *part_cols, order_col,
        F.when(F.col("_nn_upto") > 0, F.col("_v_upto")).alias(out_col),
    )
    return df.join(cum, [*part_cols, order_col], "left")


def cumulative_share(
    df: DataFrame, part_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Part total, running total (ties share) and running share of ``value_col`` on every row."""
    cum = ordered_cumulative(df, part_cols, order_col, {"_v": F.col(value_col)}).select(
        *part_cols, order_col,
        F.col("_v_total").alias("total"), F.col("_v_upto").alias("cum"),
    )
    out = df.join(cum, [*part_cols, order_col])
    return out.withColumn("share", F.try_divide(F.col("cum"), F.col("total")))


def duplicate_count(df: DataFrame, key: str, out_col: str = "copies") -> DataFrame:
    """Add the number of rows sharing this row's key; a NULL key gets 0.

    A count per key joined back, not a window: NULL keys never meet in one task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out_col))
    out = df.join(counts, key, "left")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)).cast("long"))


def top_row_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order_cols`` per key (ties: greatest remaining columns).

    A ``max(struct)`` aggregate: partial aggregation handles hot keys.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)], *[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.`{c}`").alias(c) for c in others]).select(*df.columns)


def surrogate_key(df: DataFrame, order_col: str, out_col: str = "sk") -> DataFrame:
    """Consecutive key 1..n in ``order_col`` order, without a single-partition window."""
    cum = ordered_cumulative(df, [], order_col, {"_n": F.lit(1)}).select(
        order_col, (F.col("_n_before") + 1).alias("_first")
    )
    # rows with the same order value are numbered consecutively by a small tie window
    out = df.join(cum, order_col)
    from pyspark.sql import Window

    tie = Window.partitionBy(order_col).orderBy(*[F.col(c) for c in df.columns])
    return out.select(*df.columns, (F.col("_first") + F.row_number().over(tie) - 1).cast("long").alias(out_col))


def interval_label(value: Column, intervals: Sequence[tuple], default=None) -> Column:
    """Label of the first closed interval ``(label, lo, hi)`` holding ``value``; else ``default``.

    For the small band tables that reports use, a CASE chain keeps the lookup
    inside whole-stage codegen; no join is needed.
    """
    expr = None
    for label, lo, hi in intervals:
        cond = value.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def code_category(code: Column, groups: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """Category of the first code list containing ``code``; ``default`` otherwise."""
    expr = None
    for label, codes in groups:
        cond = code.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
