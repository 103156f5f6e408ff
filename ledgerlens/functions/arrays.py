"""Array and date column builders (higher-order functions, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(values: Column, percent: bool = True) -> Column:
    """Consecutive relative change, length n-1: 0.0 where the base is 0, NULL where a value is NULL."""
    n = F.size(values)
    cur = F.slice(values, 2, F.greatest(n - 1, F.lit(0)))
    prev = F.slice(values, 1, F.greatest(n - 1, F.lit(0)))
    scale = 100.0 if percent else 1.0

    def change(x: Column, y: Column) -> Column:
        return F.when(x.isNull() | y.isNull(), F.lit(None).cast("double")).when(y == 0, F.lit(0.0)).otherwise(
            scale * (x - y) / y
        )

    return F.zip_with(cur, prev, change)


def array_argmax(values: Column) -> Column:
    """0-based index of the first maximum."""
    return F.array_position(values, F.array_max(values)) - 1


def array_to_columns(values: Column, n: int, prefix: str = "element_") -> list[Column]:
    """Spread an array into ``n`` columns; missing positions are NULL."""
    return [F.get(values, i).alias(f"{prefix}{i + 1}") for i in range(n)]


def month_difference(start: Column, end: Column) -> Column:
    """12 * (year difference) + (month difference), ignoring the day of month."""
    return (12 * (F.year(end) - F.year(start)) + (F.month(end) - F.month(start))).cast("int")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A date from parts; an invalid combination gives NULL."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
