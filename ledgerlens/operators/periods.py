"""Periods and day counts: status validity, balances over calendar months, last use before a month end.

Events are first added up per key and day or month, so a key with very many
events, such as a clearing account, brings no more rows than there are days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.scalars import with_scalars


def status_periods(history: DataFrame, key: str, date_col: str, status_col: str) -> DataFrame:
    """Validity periods of a status: ``key``, valid_from, valid_to and ``status_col``.

    ``history`` has at most one status per key and date.  Consecutive dates with
    the same status form one period, whatever dates are missing between them.
    It ends the day before the next one starts; a key's last period is open
    (valid_to NULL).  Repeated rows count once; a NULL status is a status.
    """
    order = Window.partitionBy(key).orderBy(date_col)  # a key has one row per snapshot date
    rows = history.select(key, date_col, status_col).distinct()
    before = F.lag(F.struct(status_col)).over(order)
    starts = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before")[status_col].eqNullSafe(F.col(status_col)))
    following = F.lead(date_col).over(order)
    return starts.select(key, F.col(date_col).alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), status_col)


def summed_in_periods(periods: DataFrame, daily: DataFrame, key: str, day_col: str, sums: Sequence[str]) -> DataFrame:
    """``periods`` (``key``, valid_from, valid_to, more) with the sums of ``daily`` rows whose day lies in them, 0 without any.

    ``daily`` has one row per key and day: the interval join compares days, not events.
    """
    names = periods.columns
    events = daily.select(F.col(key).alias("_key"), F.col(day_col).alias("_day"), *sums)
    inside = (
        (F.col(key) == F.col("_key")) & (F.col("_day") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("_day") <= F.col("valid_to")))
    )
    return periods.join(events, inside, "left").groupBy(*names).agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sums])


def month_balances(openings: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Average, lowest and last balance and days below zero per key and calendar month.

    ``openings`` has ``key``, month_start and opening; ``changes`` has ``key``,
    day and change, several per day if need be.  A balance holds from the day of
    a change until the day before the next one, so every calendar day counts
    although only days with changes are rows.  Changes in months without an
    opening are left out.
    """
    month = F.trunc("day", "month")
    steps = changes.groupBy(key, "day").agg(F.sum("change").alias("change"))
    steps = steps.select(key, month.alias("month_start"), "day", F.coalesce("change", F.lit(0)).alias("change"), F.lit(None).alias("opening"))
    first = openings.select(key, "month_start", F.col("month_start").alias("day"), F.col("opening").alias("change"), "opening")
    rows = first.unionByName(steps).groupBy(key, "month_start", "day").agg(F.sum("change").alias("change"), F.max("opening").alias("opening"))
    order = Window.partitionBy(key, "month_start").orderBy("day")  # at most 31 rows
    until = F.coalesce(F.lead("day").over(order), F.add_months("month_start", 1))
    rows = rows.select(
        key, "month_start", "opening", "day", F.sum("change").over(order).cast("decimal(26,2)").alias("balance"), F.date_diff(until, "day").alias("days")
    )
    below = F.when(F.col("balance") < 0, F.col("days")).otherwise(0)
    return rows.groupBy(key, "month_start").agg(
        F.max("opening").alias("opening"),
        (F.sum(F.col("balance") * F.col("days")).cast("double") / F.sum("days")).alias("avg_balance"),
        F.min("balance").alias("min_balance"),
        F.sum(below).cast("int").alias("days_overdrawn"),
        F.max_by("balance", "day").alias("closing"),
    ).where(F.col("opening").isNotNull())


def last_use(events: DataFrame, key: str, day_col: str, uses: Mapping[str, Column], months: int) -> DataFrame:
    """For each ``key`` and month end, the last day up to it of every use, looking back ``months`` further months.

    ``uses`` maps names to conditions on ``events``.  A use falls in the last n
    days before a month end exactly if its last day does, so windows of any
    length up to ``months`` full months are answered from one row per key and
    month.  The month ends are those from the first event's month to the last's.
    """
    day = F.col(day_col)
    monthly = events.groupBy(key, F.last_day(day).alias("_month")).agg(*[F.max(F.when(c, day)).alias(u) for u, c in uses.items()])
    newest = events.agg(F.last_day(F.max(day)).alias("_newest"))
    ends = F.transform(F.sequence(F.lit(0), F.lit(months)), lambda k: F.last_day(F.add_months("_month", k)))
    rows = with_scalars(monthly.withColumn("month_end", F.explode(ends)), newest).where(F.col("month_end") <= F.col("_newest"))
    return rows.groupBy(key, "month_end").agg(*[F.max(u).alias(u) for u in uses])
