"""Attach the values of a one-row table to every row without a join.

The one-row table becomes a scalar subquery: Spark evaluates it once and
substitutes the result, so no cartesian or nested-loop join is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``df`` plus the columns ``cols`` (default all) of the one-row table ``one_row``."""
    names = list(cols) if cols is not None else list(one_row.columns)
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_s")).scalar()
    return df.withColumns({c: packed[c] for c in names})
