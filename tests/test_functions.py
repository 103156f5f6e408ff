"""Column builders on small invented rows, with the documented golden values."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import arrays, mathcols


def test_pct_change_golden(spark):
    df = spark.createDataFrame([([0.0, 0.0, 35.0, 48.0],), ([5.0, 15.0, 25.3, 35.9],), ([1.0],), ([2.0, None, 4.0],)],
                               "v array<double>")
    got = [r[0] for r in df.select(arrays.pct_change(F.col("v"))).collect()]
    assert got[0][:2] == [0.0, 0.0] and got[0][2] == pytest.approx(100 * 13 / 35)
    assert got[1] == pytest.approx([200.0, 68.6666666, 41.897233], rel=1e-6)
    assert got[2] == []
    assert got[3] == [None, None]


def test_month_difference_and_log_loss(spark):
    df = spark.createDataFrame([("2021-01-31", "2021-02-01", 1, 0.9), ("2020-05-15", "2023-02-01", 0, None)],
                               "s string, e string, y int, p double")
    r = df.select(
        arrays.month_difference(F.to_date("s"), F.to_date("e")).alias("m"),
        mathcols.log_loss(F.col("y"), F.col("p")).alias("ll"),
    ).collect()
    assert [x["m"] for x in r] == [1, 33]
    assert r[0]["ll"] == pytest.approx(-math.log(0.9)) and r[1]["ll"] is None
