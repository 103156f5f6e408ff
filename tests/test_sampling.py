"""Seeded splits, folds and oversampling: invariants on invented keys."""

from pyspark.sql import functions as F

from ledgerlens.operators import sampling as smp


def _rows(spark, n=5000):
    return spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 9 == 0).cast("int").alias("y"))


def test_random_split_is_repeatable_and_near_share(spark):
    df = _rows(spark)
    a = smp.random_split(df, ["k"]).collect()
    b = smp.random_split(df.repartition(7), ["k"]).collect()
    assert sorted(a) == sorted(b)
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert abs(share - 0.8) < 0.02


def test_kfold_sizes_differ_by_at_most_one(spark):
    folds = smp.kfold_assign(_rows(spark, 1003), ["k"], k=5).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert len(sizes) == 5 and sizes[-1] - sizes[0] <= 1 and sum(sizes) == 1003


def test_oversample_balances_exactly(spark):
    df = _rows(spark, 2000)
    out = smp.oversample_minority(df, ["k"], "y")
    n0 = df.where("y = 0").count()
    assert out.where("y = 0").count() == n0
    assert out.where("y = 1").count() == n0
    copies = out.where("y = 1").groupBy("k").count().agg(F.min("count"), F.max("count")).first()
    assert copies[1] - copies[0] <= 1
