"""Row-wise numeric column builders (JVM-side expressions, no Python UDFs)."""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(x: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-x))


def logit(p: Column) -> Column:
    return F.log(p / (1.0 - p))


def clip_probability(p: Column, eps: float = 1e-15) -> Column:
    """``p`` clipped to [eps, 1-eps]; NULL stays NULL (least/greatest alone would skip it)."""
    d = p.cast("double")
    return F.when(d.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(d, F.lit(eps)), F.lit(1.0 - eps)))


def log_loss(y: Column, p: Column, eps: float = 1e-15) -> Column:
    """Per-row binary log loss with ``p`` clipped to [eps, 1-eps]; NULL p gives NULL."""
    pc = clip_probability(p, eps)
    yd = y.cast("double")
    return -(yd * F.log(pc) + (1.0 - yd) * F.log(1.0 - pc))


def row_min(*cols: Column) -> Column:
    """Minimum across columns, skipping NULL."""
    return F.least(*cols)


def row_max(*cols: Column) -> Column:
    """Maximum across columns, skipping NULL."""
    return F.greatest(*cols)


def row_sum(*cols: Column) -> Column:
    """Sum across columns; a missing value propagates."""
    return reduce(add, cols)


def row_product(*cols: Column) -> Column:
    return reduce(mul, cols)


def row_mean(*cols: Column) -> Column:
    return row_sum(*cols) / float(len(cols))
