"""Model helpers on small invented data: additive attributions, outlier scores, projections."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerlens.modeling import explain
from ledgerlens.modeling import models as m
from ledgerlens.modeling.anomaly import isolation_forest_scores
from ledgerlens.plans import models


def _frame(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x1, x2, x3 = rng.normal(size=n), rng.normal(size=n), rng.integers(0, 5, size=n)
    y = (x1 + 0.5 * x3 + rng.normal(scale=0.8, size=n) > 1.0).astype(int)
    rows = [(int(i), float(a), float(b), float(c), int(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, x3, y))]
    return spark.createDataFrame(rows, "k long, x1 double, x2 double, x3 double, target int")


def test_attributions_add_up_to_log_odds(spark):
    df = _frame(spark)
    model = m.fit_pipeline(df, ["x1", "x2", "x3"], [], m.gbt_classifier(max_iter=8, depth=3, validation=None))
    prepared = model.transform(df)
    phi = explain.row_attributions(prepared, model.stages[-1], ["x1", "x2", "x3"], ["k"])
    tot = phi.groupBy("k").agg((F.first("base") + F.sum("contribution")).alias("lo"))
    p = prepared.select("k", vector_to_array("probability")[1].alias("p"))
    worst = tot.join(p, "k").select(F.max(F.abs(F.col("lo") - F.log(F.col("p") / (1 - F.col("p")))))).first()[0]
    assert worst < 1e-6
    # x2 carries no signal, and with depth-limited trees it is rarely used; unused features get 0
    used = set(i for t in explain.tree_tables(model.stages[-1], str(spark.conf.get("spark.checkpoint.dir")) + "/t")[0]
               for i in t["feat"] if i >= 0)
    for j, name in enumerate(["x1", "x2", "x3"]):
        if j not in used:
            assert phi.where(F.col("feature_name") == name).agg(F.max(F.abs("contribution"))).first()[0] == 0.0


def test_planted_outlier_scores_highest(spark):
    df = _frame(spark, n=600)
    mx = df.agg(*[F.max(c).alias(c) for c in ["x1", "x2", "x3"]]).first()
    # made-up extreme row: every feature 1000 times the table maximum
    odd = spark.createDataFrame([(10_000, mx["x1"] * 1000, abs(mx["x2"]) * 1000, mx["x3"] * 1000, 0)], df.schema)
    scored = isolation_forest_scores(df.unionByName(odd), ["k"], ["x1", "x2", "x3"], trees=64, sample=128)
    top = scored.orderBy(F.desc("score")).first()
    assert top["k"] == 10_000 and top["is_anomaly"]
    assert scored.where("is_anomaly").count() >= 1


def test_balanced_weights(spark):
    df = _frame(spark)
    w = {r["target"]: r["weight"] for r in m.class_weights(df).select("target", "weight").distinct().collect()}
    n = df.count()
    n1 = df.where("target = 1").count()
    assert w[1] == pytest.approx(n / (2 * n1)) and w[0] == pytest.approx(n / (2 * (n - n1)))


def test_merge_bins_respects_bin_limit():
    from ledgerlens.operators.monotone import betainc, merge_bins

    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)
    counts = [50, 40, 60, 55, 45, 70, 65, 80, 30]
    bads = [2, 4, 7, 9, 10, 18, 20, 30, 14]
    runs = merge_bins(counts, bads, max_bins=6)
    assert len(runs) <= 6 and runs[0][0] == 0 and runs[-1][1] == len(counts) - 1
    assert all(b[0] == a[1] + 1 for a, b in zip(runs, runs[1:]))
    assert math.isfinite(sum(counts))


@pytest.mark.parametrize("mode", ["Stats", "Size"])
def test_merge_bins_meets_all_limits_where_it_can(mode):
    from itertools import combinations

    from ledgerlens.operators.monotone import merge_bins

    rng = random.Random(4)
    for _ in range(30):
        counts = [rng.randint(5, 80) for _ in range(9)]
        bads = [round(n * (k + 1) / 12) for k, n in enumerate(counts)]
        inside = lambda runs: all(
            0.05 * sum(counts) <= sum(counts[a : b + 1]) <= 0.4 * sum(counts) and sum(bads[a : b + 1]) >= 0.05 * sum(bads) for a, b in runs
        )
        ways = [[*zip((0, *c), (*(x - 1 for x in c), 8), strict=True)] for k in (3, 4, 5) for c in combinations(range(1, 9), k)]
        runs = merge_bins(counts, bads, mode=mode, alike=1.0)
        assert 4 <= len(runs) <= 6
        assert inside(runs) or not any(map(inside, ways))


def test_learning_curve_is_the_mean_log_loss(spark, sf0001):
    first = models.learning_curve(spark, sf0001).where("iteration = 1").first()
    # one shallow tree is a little better than the share of events alone
    assert 0.2 < first["train_loss"] < 0.45


def test_regressor_keeps_the_trees_with_the_least_absolute_error(spark):
    import itertools

    from ledgerlens.plans.models import fit_stopped_regressor

    # made up: more trees bring the prediction nearer to the validation mean, but further from its median
    names = [f"x{k}" for k in range(8)]
    fitted = [(*map(float, bits), 10.0 * sum(bits), False) for bits in itertools.product((0, 1), repeat=8)] * 4
    held = [(*[1.0] * 8, 405.0 if k % 10 == 0 else 55.0, True) for k in range(100)]
    rows = spark.createDataFrame(fitted + held, ", ".join(f"{n} double" for n in names) + ", label double, is_validation boolean")
    model = fit_stopped_regressor(rows, names)
    assert model.stages[-1].getNumTrees == 1


def test_kernel_svm_learns_from_text_features(spark):
    import random

    from ledgerlens.modeling.models import fit_kernel_svm

    rng = random.Random(2)
    # made up: only the text tells the classes apart
    rows = [(rng.random(), name, int((name in ("a", "c")) == (rng.random() < 0.95))) for name in rng.choices("abcd", k=600)]
    train = spark.createDataFrame(rows, "x double, name string, target int")
    predict = fit_kernel_svm(train, ["x"], ["name"])
    scored = predict(train, ["name", "target"]).collect()
    mean = lambda names: sum(r["pred"] for r in scored if r["name"] in names) / sum(r["name"] in names for r in scored)
    assert mean("ac") > 0.8 and mean("bd") < 0.2
    assert predict(spark.createDataFrame([(0.5, "new", 0)], train.schema), ["target"]).count() == 1


def test_large_panels_are_dealt_into_even_parts(spark):
    p = spark.range(1000).selectExpr("id as holder_id", "date'2024-12-31' as reference_date", "id % 7 as x").coalesce(1)
    dealt = models.dealt_rows(p, rows_per_task=250)
    assert len(dealt.inputFiles()) == 4
    assert sorted(dealt.collect()) == sorted(p.collect())


def test_inputs_assembled_once_give_the_same_model(spark):
    df = _frame(spark)
    est, names = m.gbt_classifier(max_iter=2, depth=2, validation=None), ["x1", "x2", "x3"]
    inputs = m.fit_inputs(df, names, []).transform(df)
    assert m.score(est.fit(inputs), inputs, ["k"]).collect() == m.score(m.fit_pipeline(df, names, [], est), df, ["k"]).collect()
