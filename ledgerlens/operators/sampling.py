"""Repeatable splits, folds and resampling from seeded hashes of the row key.

A row's assignment depends only on its key and the seed, never on
partitioning or row order, so reruns on any cluster agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.prefix import ordered_cumulative

SCALE = float(1 << 53)


def hash_unit(keys: Sequence[str], seed: int, salt: str = "") -> Column:
    """A uniform number in [0, 1) computed from the key columns, the seed and a salt."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed), F.lit(salt))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / SCALE


def random_split(df: DataFrame, keys: Sequence[str], train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """``split`` = 'train' for a seeded share of rows, 'test' for the rest."""
    return df.withColumn("split", F.when(hash_unit(keys, seed, "split") < train_share, "train").otherwise("test"))


def stratified_split(df: DataFrame, keys: Sequence[str], label: str, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """The same train fraction within every class (independent seeded draw per class)."""
    u = hash_unit([*keys, label], seed, "strata")
    return df.withColumn("split", F.when(u < fraction, "train").otherwise("test"))


def kfold_assign(df: DataFrame, keys: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Folds 0..k-1 of near-equal size (differing by at most one row) in shuffled order.

    Rows are ranked by a seeded hash with exact distributed prefix sums, and
    the fold is the rank modulo k.
    """
    tagged = df.withColumn("_u", hash_unit(keys, seed, "fold"))
    ranks = ordered_cumulative(tagged, [], "_u", {"n": F.lit(1)}).select("_u", "n_before")
    return tagged.join(ranks, "_u").withColumn("fold", (F.col("n_before") % k).cast("int")).drop("_u", "n_before")


def oversample_minority(df: DataFrame, keys: Sequence[str], label: str, seed: int = 42) -> DataFrame:
    """Event rows repeated until they are as many as the non-event rows; non-events kept once.

    Every event row gets floor(ratio) copies and the remainder goes, one extra
    copy each, to the event rows first in seeded hash order, so the total is
    exact and no row is far from the expected count.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    totals = counts.agg(
        F.sum(F.when(F.col(label) == 0, F.col("_c"))).alias("_n0"), F.sum(F.when(F.col(label) == 1, F.col("_c"))).alias("_n1")
    )
    events = df.where(F.col(label) == 1).withColumn("_u", hash_unit(keys, seed, "oversample"))
    ranks = ordered_cumulative(events, [], "_u", {"n": F.lit(1)}).select("_u", "n_before")
    from ledgerlens.operators.scalars import with_scalars

    ev = with_scalars(events.join(ranks, "_u"), totals)
    base = F.floor(F.col("_n0") / F.col("_n1"))
    extra = F.col("_n0") - base * F.col("_n1")
    copies = (base + F.when(F.col("n_before") < extra, 1).otherwise(0)).cast("int")
    ev = ev.withColumn("_copies", copies)
    repeated = ev.select(*df.columns, F.explode(F.sequence(F.lit(1), F.greatest(F.col("_copies"), F.lit(1)))).alias("_k"),
                         "_copies").where(F.col("_copies") >= 1).drop("_k", "_copies")
    return df.where(F.col(label) == 0).unionByName(repeated)
