"""Two-level prefix sums: ordered cumulative measures without a one-task window.

A window such as ``sum(x) OVER (PARTITION BY period ORDER BY score)`` sends every
row of a period to a single task.  With a handful of periods, or one holder
that owns a third of all movements, that task does almost all the work.

``ordered_cumulative`` instead

1. collapses ties: one row per (part, order value), via a partial aggregate;
2. for parts with many distinct values only, splits the value range into
   ``grid`` range buckets at approximate quantiles (a mergeable sketch, so a
   hot part is aggregated map-side); a part of V distinct values then sorts
   about V / grid values per task;
3. runs the running sum inside each (part, bucket), many small tasks;
4. adds the bucket's offset, a running sum over the small bucket-total table.

The result is exact: bucket bounds only decide which rows share a task, and
tied values always fall in the same bucket because the bucket is a function
of the value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts with more than this fraction of all distinct values are split.
HEAVY_PARTS = 1000


def bucket_of(value: Column, bounds: Column, n_bounds: int) -> Column:
    """Number of sorted ``bounds`` strictly below ``value``, in about 2*sqrt(n) comparisons.

    A coarse pass over every ``step``-th bound finds the block, and a fine pass
    counts inside it: all bounds before the block are below the value and all
    after it are not.
    """
    step = max(1, int(math.isqrt(n_bounds)))
    coarse = F.filter(
        F.transform(F.sequence(F.lit(1), F.lit(max(n_bounds // step, 1))), lambda j: F.element_at(bounds, j * step)),
        lambda b: b.isNotNull(),
    )
    g = F.size(F.filter(coarse, lambda b: b < value))
    fine = F.slice(bounds, g * step + 1, F.lit(step - 1) if step > 1 else F.lit(1))
    inside = F.size(F.filter(fine, lambda b: b < value)) if step > 1 else F.lit(0)
    return g * step + inside


def ordered_cumulative(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    measures: Mapping[str, Column],
    values_per_bucket: int = 200_000,
    grid: int = 1024,
    accuracy: int = 100_000,
) -> DataFrame:
    """Cumulative sums of ``measures`` along ``order_col`` within each part.

    Returns one row per (part, distinct order value) with, for every measure
    ``m``: ``m`` (its sum at this value), ``m_upto`` (over values <= this one),
    ``m_before`` (over values < this one) and ``m_total`` (over the part),
    plus ``values_total``, the number of distinct order values in the part.
    Rows whose ``order_col`` is NULL are ignored.  Measures are summed, so
    pass counts as ``F.lit(1)`` and flags as 0/1 columns.  ``order_col`` must
    be numeric, a date or a timestamp (the types approximate quantiles take).
    """
    parts = list(part_cols)
    names = list(measures)
    base = df.where(F.col(order_col).isNotNull())
    if not parts:
        return _ordered_cumulative_global(base, order_col, measures, values_per_bucket, grid, accuracy)
    # 1. one row per (part, value): partial aggregation before the shuffle
    agg = base.groupBy(*parts, order_col).agg(*[F.sum(measures[m]).alias(m) for m in names])

    # 2. per part: distinct values and totals; parts with more distinct values
    #    than one task should sort get quantile bounds.  Fewer than HEAVY_PARTS
    #    parts can hold more than that share of all values, so their bounds can be
    #    broadcast, and no join brings a part's rows together in one task
    from ledgerlens.operators.scalars import with_scalars

    sizes = agg.groupBy(*parts).agg(
        F.count(F.lit(1)).alias("_vals"), *[F.sum(m).alias(f"{m}_total") for m in names]
    )
    limit = F.greatest(F.lit(values_per_bucket), F.col("_all") / HEAVY_PARTS)
    heavy = with_scalars(sizes, sizes.agg(F.sum("_vals").alias("_all"))).where(F.col("_vals") > limit).select(*parts)
    fracs = [i / grid for i in range(1, grid)]
    bounds = (
        agg.join(F.broadcast(heavy), parts, "left_semi")
        .groupBy(*parts)
        .agg(F.percentile_approx(F.col(order_col), fracs, accuracy).alias("_bounds"))
    )
    tagged = agg.join(F.broadcast(bounds), parts, "left").withColumn(
        "_bucket",
        F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(
            bucket_of(F.col(order_col), F.col("_bounds"), grid - 1)
        ),
    ).drop("_bounds")

    # 3. bucket offsets from the small bucket-total table
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(*parts, "_bucket")
        .agg(*[F.sum(m).alias(f"_b_{m}") for m in names])
        .select(
            *parts,
            "_bucket",
            *[F.coalesce(F.sum(f"_b_{m}").over(before), F.lit(0)).alias(f"_off_{m}") for m in names],
        )
        .join(sizes, parts)
    )
    # 4. running sums inside each bucket; values are distinct within a part here
    within = Window.partitionBy(*parts, "_bucket").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = tagged.select(
        *parts,
        "_bucket",
        order_col,
        *names,
        *[F.coalesce(F.sum(m).over(within), F.lit(0)).alias(f"_in_{m}") for m in names],
    )
    out = running.join(offsets, [*parts, "_bucket"])
    cols = [*parts, order_col, F.col("_vals").alias("values_total")]
    for m in names:
        upto = (F.col(f"_off_{m}") + F.col(f"_in_{m}"))
        cols += [
            F.col(m),
            upto.alias(f"{m}_upto"),
            (upto - F.coalesce(F.col(m), F.lit(0))).alias(f"{m}_before"),
            F.col(f"{m}_total"),
        ]
    return out.select(*cols)


def _ordered_cumulative_global(base, order_col, measures, values_per_bucket, grid, accuracy):
    """``ordered_cumulative`` over the whole table: totals and bounds come from one-row scalars."""
    from ledgerlens.operators.scalars import with_scalars

    names = list(measures)
    agg = base.groupBy(order_col).agg(*[F.sum(measures[m]).alias(m) for m in names])
    fracs = [i / grid for i in range(1, grid)]
    stats = agg.agg(
        F.count(F.lit(1)).alias("values_total"),
        F.percentile_approx(F.col(order_col), fracs, accuracy).alias("_bounds"),
        *[F.sum(m).alias(f"{m}_total") for m in names],
    )
    tagged = with_scalars(agg, stats)
    tagged = tagged.withColumn(
        "_bucket",
        F.when(F.col("values_total") <= values_per_bucket, F.lit(0)).otherwise(
            bucket_of(F.col(order_col), F.col("_bounds"), grid - 1)
        ),
    ).drop("_bounds")
    # at most ``grid`` buckets: a window over the bucket table is small
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_bucket").agg(*[F.sum(m).alias(f"_b_{m}") for m in names]).select(
        "_bucket", *[F.coalesce(F.sum(f"_b_{m}").over(before), F.lit(0)).alias(f"_off_{m}") for m in names]
    )
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = tagged.select(
        "_bucket", order_col, "values_total", *names, *[F.col(f"{m}_total") for m in names],
        *[F.coalesce(F.sum(m).over(within), F.lit(0)).alias(f"_in_{m}") for m in names],
    )
    out = running.join(F.broadcast(offsets), "_bucket")
    cols = [order_col, "values_total"]
    for m in names:
        upto = F.col(f"_off_{m}") + F.col(f"_in_{m}")
        cols += [F.col(m), upto.alias(f"{m}_upto"), (upto - F.coalesce(F.col(m), F.lit(0))).alias(f"{m}_before"),
                 F.col(f"{m}_total")]
    return out.select(*cols)
