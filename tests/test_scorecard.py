"""The scorecard's laws: order, equal treatment, no use of test labels, values that training has not seen."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.modeling.scorecard import Scorecard, fit_scorecard
from ledgerlens.plans.common import APPLICATION_FEATURES
from ledgerlens.plans.scoring import TEXTS, credit_scorecard, labelled_applications, scored_applications
from ledgerlens.session import run_folder
from tests.conftest import data_root


@pytest.fixture(scope="module")
def apps(spark):
    return spark.read.parquet(f"{data_root()}/sf0.1/applications.parquet")


@pytest.fixture(scope="module")
def card(apps):
    return fit_scorecard(labelled_applications(apps).where("split = 'train'"), APPLICATION_FEATURES, TEXTS)


def roc_area(rows):
    good, bad = (np.array([r["pd"] for r in rows if r["target"] == t]) for t in (0, 1))
    return ((bad[:, None] > good) + 0.5 * (bad[:, None] == good)).mean()


def test_scores_order_the_later_applications(spark):
    rows = credit_scorecard(spark, f"{data_root()}/sf0.1")
    assert rows.columns == ["application_id", "split", "target", "pd", "score"]
    rows = rows.collect()
    test = [r for r in rows if r["split"] == "test"]
    assert len(test) >= 300 and roc_area(test) >= 0.65
    assert all(0 < r["pd"] < 1 for r in rows)
    ranked = [r["pd"] for r in sorted(rows, key=lambda r: (r["score"], -r["pd"]))]
    assert ranked == sorted(ranked, reverse=True)


def test_labels_of_later_applications_change_nothing(spark, apps):
    turned = apps.withColumn("label", F.when(F.col("submitted_at") >= "2024-07-01", 3 - F.col("label")).otherwise(F.col("label")))
    first, second = (
        {r["application_id"]: (r["pd"], r["score"]) for r in scored_applications(spark, a, run_folder(spark, "test_scorecard")).collect()}
        for a in (apps, turned)
    )
    assert first == second


def test_score_is_the_constant_plus_a_bins_points(spark, apps, card):
    table = card.table(spark).collect()
    points = {(r["feature"], r["bin"]): r["points"] for r in table}
    row = card.score(labelled_applications(apps)).first()
    total = card.constant
    for feature, bins in card.features().items():
        value = row[feature]
        if bins[0].kind == "text":
            name = "missing" if value is None else f"={value}" if (feature, f"={value}") in points else "other"
        else:
            ranges = sorted((b for b in bins if b.bin != "missing"), key=lambda b: b.bin)
            name = "missing" if value is None else next(b.bin for b in ranges if b.upper is None or float(value) <= b.upper)
        total += points[feature, name]
    assert row["score"] == pytest.approx(total)


def test_missing_and_unseen_values_have_a_score(spark, apps, card):
    rows = labelled_applications(apps).limit(1)
    odd = rows.withColumns({c: F.lit(None).cast(t) for c, t in rows.dtypes if c in APPLICATION_FEATURES + TEXTS})
    unseen = rows.withColumns({**{c: F.lit("never seen") for c in TEXTS}, "amount": F.lit(1e9), "age": F.lit(-5)})
    for r in card.score(odd).collect() + card.score(unseen).collect():
        assert 0 < r["pd"] < 1


def test_a_saved_scorecard_scores_alike(spark, apps, card):
    path = run_folder(spark, "test_scorecard")
    card.save(spark, path)
    rows = labelled_applications(apps)
    assert Scorecard.load(spark, path).score(rows).select("score").collect() == card.score(rows).select("score").collect()


def test_one_outcome_only_or_no_rows(spark, apps):
    train = labelled_applications(apps).where("target = 0")
    for rows in (train, train.limit(0)):
        card = fit_scorecard(rows, APPLICATION_FEATURES, TEXTS)
        assert len({r["pd"] for r in card.score(train.limit(50)).collect()}) == 1
