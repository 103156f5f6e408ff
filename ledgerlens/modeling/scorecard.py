"""Credit scorecards: binned features coded by weight of evidence, a logistic model on the codes, and points per bin.

A scorecard is a small table of bins.  It is learned from training rows alone
and can be saved, read again and applied to any later rows; every value then has
a bin: missing values and text values that were rare or absent in training have
bins of their own.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import binning as bn

#: Points that halve the odds of default, and the score at even odds.
HALVING, EVEN = 20.0, 500.0
#: Text values with a smaller share of the training rows share one bin.
RARE = 0.01
MISSING, OTHER, CONSTANT = "missing", "other", "(constant)"
SCHEMA = "feature string, kind string, bin string, upper double, n long, bads long, woe double, points double"


@dataclass(frozen=True)
class Bin:
    """``bin`` names a text value, a range, or the missing or other values; a range ends at ``upper``, the last one at none."""

    feature: str
    kind: str
    bin: str
    upper: float | None
    n: int
    bads: int
    woe: float
    points: float = 0.0


def _number(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def _by_bin(bins: Sequence[Bin], worth) -> Column:
    """``worth`` of the bin that a row's value of the feature falls in."""
    of = {b.bin: F.lit(float(worth(b))) for b in bins}
    if bins[0].kind == "text":
        value, known = F.col(bins[0].feature), [b for b in bins if b.bin not in (MISSING, OTHER)]
        found = F.when(value.isNull(), of[MISSING])
        for b in known:
            found = found.when(value == b.bin.removeprefix("="), of[b.bin])
        return found.otherwise(of[OTHER])
    value, ranges = _number(bins[0].feature), sorted((b for b in bins if b.bin != MISSING), key=lambda b: (b.upper is None, b.upper))
    found = F.when(value.isNull(), of[MISSING])
    for b in ranges[:-1]:
        found = found.when(value <= b.upper, of[b.bin])
    return found.otherwise(of[ranges[-1].bin])


@dataclass(frozen=True)
class Scorecard:
    """Bins with their points, and the constant that is added to them."""

    bins: tuple[Bin, ...]
    constant: float

    def features(self) -> dict[str, list[Bin]]:
        found: dict[str, list[Bin]] = {}
        for b in self.bins:
            found.setdefault(b.feature, []).append(b)
        return found

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``score``, the constant plus the points of every feature's bin, and ``pd``, the probability of default that it stands for."""
        total = F.lit(self.constant)
        for bins in self.features().values():
            total = total + _by_bin(bins, lambda b: b.points)
        odds = F.exp((F.col("score") - EVEN) * (math.log(2) / HALVING))
        return rows.withColumn("score", total).withColumn("pd", 1 / (1 + odds))

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per bin, and one for the constant."""
        rows = [(b.feature, b.kind, b.bin, b.upper, b.n, b.bads, b.woe, b.points) for b in self.bins]
        return spark.createDataFrame([*rows, (CONSTANT, CONSTANT, CONSTANT, None, None, None, None, self.constant)], SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).coalesce(1).write.parquet(os.path.join(path, "points"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorecard:
        rows = spark.read.schema(SCHEMA).parquet(os.path.join(path, "points")).collect()  # a row for each bin
        bins = sorted((Bin(**r.asDict()) for r in rows if r["feature"] != CONSTANT), key=lambda b: (b.feature, b.bin))
        return cls(tuple(bins), next(r["points"] for r in rows if r["feature"] == CONSTANT))


def _text_bins(train: DataFrame, features: Sequence[str], n: int) -> list[tuple]:
    """Rows and bads of each text value that is frequent enough; there are at most 1 / ``RARE`` per feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    counts = train.select("target", F.inline(pairs)).groupBy("feature", "value").agg(F.count("*").alias("n"), F.sum("target").alias("bads"))
    name = F.when(F.col("value").isNull(), MISSING).when(F.col("n") >= RARE * n, F.concat(F.lit("="), F.col("value"))).otherwise(OTHER)
    found = counts.groupBy("feature", name.alias("bin")).agg(F.sum("n").alias("n"), F.sum("bads").alias("bads")).collect()
    have = {(r["feature"], r["bin"]) for r in found}
    empty = [(f, "text", b, None, 0, 0) for f in features for b in (MISSING, OTHER) if (f, b) not in have]
    return [(r["feature"], "text", r["bin"], None, r["n"], r["bads"]) for r in found] + empty


def _number_bins(train: DataFrame, features: Sequence[str]) -> list[tuple]:
    """Rows and bads of the finest ranges over which the bad rate is monotone."""
    long = bn.feature_values(train, features, "target")
    positions = bn.value_positions(long)
    cuts = bn.search_quantile_cuts(long, positions)
    counts = bn.bin_counts(positions.select("feature_name", "x", "n", "bads"), cuts.withColumn("cand", F.lit(0))).collect()
    held = {(r["feature_name"], r["bin"]): (r["freq"], r["bads"]) for r in counts}
    missing = {r["feature_name"]: (r["m_freq"], r["m_bads"] or 0) for r in bn.missing_counts(long).collect()}
    ends = {r["feature_name"]: [*r["cuts"], None] for r in cuts.collect()}
    rows = [(f, "number", MISSING, None, *missing.get(f, (0, 0))) for f in features]
    return rows + [(f, "number", f"{k:02}", end, *held.get((f, k), (0, 0))) for f in features for k, end in enumerate(ends.get(f, [None]), 1)]


def fit_scorecard(train: DataFrame, numbers: Sequence[str], texts: Sequence[str]) -> Scorecard:
    """Learn a scorecard from ``train``, whose ``target`` is 1 for a default and 0 otherwise.

    A bin's weight of evidence is the logarithm of its share of defaults over
    its share of the rest, with half a row added to both; a bin without training
    rows weighs nothing.  Training rows of one kind only give every row the same
    probability.
    """
    n, bads = train.agg(F.count("*"), F.coalesce(F.sum("target"), F.lit(0))).first()
    goods = n - bads
    counted = _number_bins(train, numbers) + _text_bins(train, texts, n)
    evidence = lambda held, bad: math.log((bad + 0.5) / (bads + 0.5)) - math.log((held - bad + 0.5) / (goods + 0.5)) if held else 0.0
    bins = [Bin(*row, evidence(row[4], row[5])) for row in sorted(counted, key=lambda row: (row[0], row[2]))]
    card = Scorecard(tuple(bins), 0.0)
    per_odds = HALVING / math.log(2)
    if not bads or not goods:
        return Scorecard(card.bins, EVEN - per_odds * math.log((bads + 0.5) / (goods + 0.5)))
    coded = train.select("target", *[_by_bin(b, lambda x: x.woe).alias(f"woe_{k}") for k, b in enumerate(card.features().values())])
    rows = VectorAssembler(inputCols=coded.columns[1:], outputCol="features").transform(coded)
    model = LogisticRegression(labelCol="target", regParam=0.01).fit(rows)
    weight = dict(zip(card.features(), model.coefficients.toArray().tolist(), strict=True))
    pointed = [Bin(b.feature, b.kind, b.bin, b.upper, b.n, b.bads, b.woe, -per_odds * weight[b.feature] * b.woe) for b in bins]
    return Scorecard(tuple(pointed), EVEN - per_odds * model.intercept)
