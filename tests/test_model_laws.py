"""Quality laws of the modelling jobs on the sf0.01 tables (planted signal in the panel)."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as ev
from ledgerlens.plans import models


def _auc(df):
    return ev.auc_by_part(df.withColumn("_p", F.lit(0)), "pred", "target", ["_p"]).first()["auc"]


@pytest.mark.parametrize("job,floor", [("boosted_classifier", 0.65), ("random_forest", 0.6), ("kernel_svm", 0.6),
                                       ("batch_score", 0.65)])
def test_test_quarter_auc(spark, sf001, job, floor):
    scored = getattr(models, job)(spark, sf001)
    assert scored.where(F.col("pred").isNull() | (F.col("pred") < 0) | (F.col("pred") > 1)).count() == 0
    assert _auc(scored) >= floor


def test_balanced_classifier_centres_predictions(spark, sf001):
    scored = models.balanced_classifier(spark, sf001)
    assert 0.3 <= scored.agg(F.avg("pred")).first()[0] <= 0.7
    assert _auc(scored) >= 0.6


def test_regressor_beats_median(spark, sf001):
    out = models.boosted_regressor(spark, sf001)
    p = models.panel(spark, sf001).where(F.col("reference_date") < F.lit("2024-12-31").cast("date"))
    med = p.where(F.col("income_est").isNotNull()).agg(F.median(F.col("income_est").cast("double"))).first()[0]
    mae = out.agg(F.avg(F.abs(F.col("actual") - F.col("pred")))).first()[0]
    base = out.agg(F.avg(F.abs(F.col("actual") - F.lit(med)))).first()[0]
    assert mae < 0.8 * base


def test_roundtrip_scores_identically(spark, sf001):
    out = models.model_roundtrip(spark, sf001)
    assert out.count() > 0 and out.where(F.col("pred_before") != F.col("pred_after")).count() == 0


def test_importance_and_learning_curve(spark, sf001):
    imp = {r["feature_name"]: (r["importance"], r["rank_no"]) for r in models.feature_importance(spark, sf001).collect()}
    assert sum(v[0] for v in imp.values()) == pytest.approx(1.0)
    assert imp["ext_score"][1] <= 5
    curve = models.learning_curve(spark, sf001).orderBy("iteration").collect()
    assert curve[-1]["train_loss"] < curve[0]["train_loss"]
    assert sum(r["is_best"] for r in curve) == 1
