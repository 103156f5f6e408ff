"""Monotone segments of a feature for any statistic that follows from a mergeable state.

Each distinct value brings number, sum, sum of squares, smallest and largest of
its responses.  Joining segments adds these up, so a segment's statistic is
exact for all its rows although no row is read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class State(NamedTuple):
    """Responses in whole units of the last decimal place."""

    n: int
    total: int
    squares: int
    least: int
    most: int

    def joined(self, other: State) -> State:
        return State(
            self.n + other.n, self.total + other.total, self.squares + other.squares, min(self.least, other.least), max(self.most, other.most)
        )


def _variance(s: State, unit: int) -> float:
    return (s.n * s.squares - s.total**2) / (s.n * (s.n - 1) * unit**2) if s.n > 1 else 0.0


#: Statistic of a state whose responses are counted in parts of ``unit`` to the whole.
METRICS = {
    "mean": lambda s, unit: s.total / (s.n * unit),
    "sum": lambda s, unit: s.total / unit,
    "std": lambda s, unit: math.sqrt(_variance(s, unit)),
    "var": _variance,
    "min": lambda s, unit: s.least / unit,
    "max": lambda s, unit: s.most / unit,
    "range": lambda s, unit: (s.most - s.least) / unit,
}
SCHEMA = (
    "feature_name string, metric string, value long, n long, observed double, segment_start long, segment_end long, fitted double"
)


def rises(values: Sequence[float], observed: Sequence[float]) -> bool:
    """Whether values and observations are positively correlated; exact, so a constant never is."""
    x, y = [Fraction(v) for v in values], [Fraction(v) for v in observed]
    return len(x) * sum(a * b for a, b in zip(x, y, strict=True)) > sum(x) * sum(y)


def monotone_runs(states: Iterable[State], metric: str, unit: int, rising: bool) -> list[tuple[int, int, float]]:
    """First and last state of each segment and its statistic, which strictly rises or falls from segment to segment."""
    runs: list[tuple[int, int, State, float]] = []
    for k, state in enumerate(states):
        first = k
        while True:
            level = METRICS[metric](state, unit)
            if not runs or (level > runs[-1][3] if rising else level < runs[-1][3]):
                break
            first, _, before, _ = runs.pop()
            state = before.joined(state)
        runs.append((first, k, state, level))
    return [(first, last, level) for first, last, _, level in runs]


def _fit(unit: int):
    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("value")
        metric, values = group["metric"].iloc[0], group["value"].tolist()
        states = [State(*map(int, row)) for row in group[list(State._fields)].itertuples(index=False)]
        observed = [METRICS[metric](s, unit) for s in states]
        runs = monotone_runs(states, metric, unit, rises(values, observed))
        fitted = [(values[a], values[b], level) for a, b, level in runs for _ in range(a, b + 1)]
        rows = [
            (group["feature_name"].iloc[0], metric, v, s.n, o, *f) for v, s, o, f in zip(values, states, observed, fitted, strict=True)
        ]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return fit


def segment_curves(rows: DataFrame, features: Sequence[str], response: str, metrics: Sequence[str] = tuple(METRICS), places: int = 2) -> DataFrame:
    """For each whole-number feature, statistic and distinct value: what was observed, and its segment of a monotone curve.

    Segments start as single values; in ascending order, one that does not go on
    in the curve's direction joins the one before it.  Rows without the feature
    or the response are left out.  ``response`` has at most ``places`` decimals.
    One task fits one curve, from one row per distinct value of the feature.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature_name"), F.col(f).cast("long").alias("value")) for f in features])
    unit = 10**places
    units = (F.col(response) * unit).cast("decimal(16,0)")
    long = rows.where(F.col(response).isNotNull()).select(units.alias("_r"), F.inline(pairs)).where(F.col("value").isNotNull())
    states = long.groupBy("feature_name", "value").agg(
        F.count("*").alias("n"), F.sum("_r").alias("total"), F.sum((F.col("_r") * F.col("_r")).cast("decimal(38,0)")).alias("squares"),
        F.min("_r").alias("least"), F.max("_r").alias("most"),
    )
    curves = states.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics])))
    return curves.groupBy("feature_name", "metric").applyInPandas(_fit(unit), SCHEMA)
