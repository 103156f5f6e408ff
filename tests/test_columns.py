"""Schema-driven column operators on small invented tables, with awkward column names."""


import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import columns as col


@pytest.fixture()
def wide(spark):
    rows = [(1, "a", 2.5, 10, None), (2, "B", float("nan"), 20, 3.0), (3, None, 1.0, None, 4.0)]
    return spark.createDataFrame(rows, "`id` long, `seg.name` string, `bal amt` double, `cnt#1` int, `x<y` double")


def test_selection_and_renaming(wide):
    assert col.select_by_pattern(wide, ["id"], prefixes=["bal"], contains=["#"]).columns == ["id", "bal amt", "cnt#1"]
    assert col.drop_columns(wide, names=["id"], contains=["<"]).columns == ["seg.name", "bal amt", "cnt#1"]
    assert col.split_by_type(wide, ["id"]) == (["seg.name"], ["bal amt", "cnt#1", "x<y"])
    assert col.rename_case(wide, "upper").columns[1] == "SEG.NAME"
    assert col.rename_ordinal(wide, ["id"]).columns == ["id", "2_seg.name", "3_bal amt", "4_cnt#1", "5_x<y"]
    assert col.rename_affix(wide, prefix="f_", exclude=["id"]).columns[1] == "f_seg.name"
    with pytest.raises(ValueError):
        col.rename_affix(wide.withColumn("cnt", F.lit(1)), remove="#1")


def test_missing_values_and_recoding(spark, wide):
    norm = col.normalize_missing(wide, ["bal amt"]).collect()
    assert norm[1]["bal amt"] is None
    assert col.normalize_missing(wide, ["bal amt", "cnt#1"], drop=True).count() == 1
    filled = col.fill_missing(wide, rule=lambda c: 0.0 if "cnt" in c else -9999.0).collect()
    assert filled[2]["cnt#1"] == 0 and filled[0]["x<y"] == -9999.0
    df = spark.createDataFrame([(10, 50.0), (20, float("nan")), (30, 10.0), (40, None)], "k int, v double")
    keys = [r["k"] for r in df.where(col.in_or_missing(F.col("v"), [10.0])).collect()]
    assert keys == [20, 30, 40]
    lk = df.select(col.map_lookup(F.col("k"), {10: "ten", 30: "thirty"}).alias("m")).collect()
    assert [r["m"] for r in lk] == ["ten", None, "thirty", None]
    assert [r["k"] for r in col.replace_values(df, {10: 11}, ["k"]).collect()] == [11, 20, 30, 40]
