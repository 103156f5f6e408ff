"""Monthly movement features equal the holder features computed month by month."""

from pyspark.sql import functions as F

from ledgerlens.plans import movements
from ledgerlens.plans.common import dedupe_movements


def test_one_month_equals_batch_features(spark, sf001):
    monthly = movements.movement_monthly_features(spark, sf001)
    month = monthly.agg(F.min("booking_month")).first()[0]
    mv = dedupe_movements(spark, sf001, ["holder_id", "booking_ts", "category", "amount"])
    cats = movements.movement_categories(mv)
    one = mv.where(F.trunc(F.col("booking_ts").cast("date"), "month") == F.lit(month))
    want = movements.movement_feature_table(one, cats)
    got = monthly.where(F.col("booking_month") == F.lit(month)).drop("booking_month")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_empty_cells_are_added_without_a_join(spark):
    from ledgerlens.operators.aggregate import signed_category_stats

    rows = spark.createDataFrame([(1, "A", 2.0), (1, "A", -1.0), (2, "B", 0.0)], "k long, c string, v double")
    stats = signed_category_stats(rows.withColumn("v", F.col("v").cast("decimal(9,2)")), "k", "c", "v", ["A", "B"])
    assert "Join" not in stats._jdf.queryExecution().executedPlan().toString()
    counts = {(r["k"], r["category"], r["sign"]): r["count"] for r in stats.collect()}
    assert len(counts) == stats.count() == 2 * 3 * 3
    assert {cell: n for cell, n in counts.items() if n} == {(1, c, s): n for c in ("A", "all") for s, n in (("in", 1), ("out", 1), ("tot", 2))}
