"""Snapshot-panel operators: latest and as-of snapshots, deliveries, backfill, date spines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _max_date(df: DataFrame, date_col: str) -> DataFrame:
    return df.agg(F.max(date_col).alias("_max_date"))


def latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """All rows at the table-wide maximum of ``date_col``.

    A semi join against the one-row maximum keeps the plan lazy; on a table
    partitioned by ``date_col``, dynamic partition pruning reads one folder.
    """
    top = F.broadcast(_max_date(df, date_col))
    return df.join(top, df[date_col] == top["_max_date"], "left_semi")


def snapshot_as_of(df: DataFrame, date_col: str, cutoff: str) -> DataFrame:
    """All rows at the latest ``date_col`` not after ``cutoff``; empty if there is none."""
    bounded = df.where(F.col(date_col) <= F.lit(cutoff).cast("date"))
    return latest_snapshot(bounded, date_col)


def latest_up_to(first: DataFrame, second: DataFrame, date_col: str) -> DataFrame:
    """For every date in either table the latest one up to it in each: ``date_col``, first_used and second_used."""
    marked = first.distinct().withColumn("_first", F.col(date_col)).join(second.distinct().withColumn("_second", F.col(date_col)), date_col, "full")
    upto = Window.orderBy(date_col)  # a row for each date
    return marked.select(date_col, F.max("_first").over(upto).alias("first_used"), F.max("_second").over(upto).alias("second_used"))


def latest_delivery(df: DataFrame, key: Sequence[str], version: str = "loaded_at") -> DataFrame:
    """Per key, the row delivered last (greatest ``version``); exact copies count once.

    ``max(struct(version, ...))`` is a partial aggregate, so a key delivered
    many times is combined map-side.  The result does not depend on delivery
    order, and applying it twice changes nothing.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others])
    agg = df.groupBy(*key).agg(F.max(packed).alias("_r"))
    return agg.select(*key, *[F.col(f"_r.`{c}`").alias(c) for c in others]).select(*df.columns)


def month_ends_between(first: Column, last: Column) -> Column:
    """Array of month-end dates from ``first`` to ``last`` inclusive (both month ends)."""
    n = F.months_between(F.trunc(last, "month"), F.trunc(first, "month")).cast("int")
    return F.transform(F.sequence(F.lit(0), n), lambda i: F.last_day(F.add_months(F.trunc(first, "month"), i)))


def backfill_snapshots(
    history: DataFrame,
    key: str,
    date_col: str,
    status_col: str,
    open_col: str,
    close_col: str,
    keep_status: Sequence[str] = ("1", "2"),
    active: str = "1",
    former: str = "2",
) -> DataFrame:
    """Build each missing month-end snapshot from the next available one and append it.

    Missing dates are the month ends strictly between the first and last
    available dates.  Each maps to the smallest available date after it; the
    rows at that date with a kept status are restamped, entities not yet open
    are dropped, and former entities whose last deal closes after the new date
    become active.  One join of the history against the (small) date mapping
    replaces one union branch per missing date.
    """
    rows = history.dropDuplicates()
    dates = rows.select(date_col).distinct()
    bounds = dates.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    every = bounds.select(F.explode(month_ends_between(F.col("_lo"), F.col("_hi"))).alias("_m"))
    # bounded by the days in the span: a small ordered table, with available dates that are no month ends
    flagged = every.join(dates.select(F.col(date_col).alias("_m"), F.lit(True).alias("_avail")), "_m", "full")
    after = Window.orderBy("_m").rowsBetween(1, Window.unboundedFollowing)
    mapping = flagged.select(
        "_m", "_avail", F.min(F.when(F.col("_avail"), F.col("_m"))).over(after).alias("_next")
    ).where(F.col("_avail").isNull()).select("_m", "_next")
    src = rows.where(F.col(status_col).isin(list(keep_status)))
    built = src.join(F.broadcast(mapping), src[date_col] == mapping["_next"])
    built = built.where(F.col(open_col) <= F.col("_m"))
    status = F.when(
        (F.col(status_col) == former) & (F.col(close_col) > F.col("_m")), F.lit(active)
    ).otherwise(F.col(status_col))
    built = built.select(
        *[
            F.col("_m").alias(c) if c == date_col else status.alias(c) if c == status_col else F.col(c)
            for c in rows.columns
        ]
    )
    return rows.unionByName(built)


def month_spine(df: DataFrame, key: str, start: Column, end: Column, out_col: str = "month_start") -> DataFrame:
    """One row per key and month start from ``start``'s month while before ``end`` (exclusive)."""
    s, e = F.trunc(start, "month"), F.trunc(end, "month")
    n = F.months_between(e, s).cast("int")
    months = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.add_months(s, i))).otherwise(
        F.array().cast("array<date>")
    )
    return df.select(key, F.explode(months).alias(out_col))
