"""Propensity modelling jobs on the panel: training, scoring, tuning, explanation, comparison."""

from __future__ import annotations

import math
import os
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.modeling import explain
from ledgerlens.modeling import models as m
from ledgerlens.operators import evaluation as ev
from ledgerlens.plans.common import PANEL_KEYS, panel
from ledgerlens.session import materialize, run_folder

TEST_DATE = "2024-12-31"
KEEP = [*PANEL_KEYS, "target"]


def _date(d: str):
    return F.lit(d).cast("date")


def prepared_panel(spark: SparkSession, base_dir: str, fill: str = "name") -> tuple[DataFrame, list[str], list[str]]:
    """The panel with numeric features filled (NaN as missing) and string gaps as 'missing'."""
    p = panel(spark, base_dir)
    num, txt = m.feature_columns(p)
    p = m.with_text_defaults(m.numeric_inputs(p, num, fill=fill), txt)
    return dealt_rows(p), num, txt


def dealt_rows(p: DataFrame, rows_per_task: int = 50_000) -> DataFrame:
    """The panel written once in even parts, where it is too large for one task.

    Fitting passes over the rows hundreds of times with one task per part, and a
    panel of a few large files would leave most cores idle.
    """
    parts = math.ceil(p.count() / rows_per_task)
    if parts <= 1:
        return p
    return materialize(p.repartition(parts, *PANEL_KEYS).sortWithinPartitions(*PANEL_KEYS))


def _quarter_split(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    rd = F.col("reference_date")
    train = p.where(rd.isin(_date("2024-03-31"), _date("2024-06-30"), _date("2024-09-30")))
    train = train.withColumn("is_validation", rd == _date("2024-09-30"))
    return train, p.where(rd == _date(TEST_DATE))


def fit_early_stopped(train: DataFrame, num, txt, weight: str | None = None, max_iter: int = 40, depth: int = 4):
    """Boosted trees on the non-validation rows, with the number of trees chosen on the validation rows.

    The first fit grows ``max_iter`` trees; the validation log loss after each
    tree picks the best count (the first minimum), and the model is refitted
    with that many trees, which with the same seed reproduces those trees.
    """
    fit_rows = train.where(~F.col("is_validation"))
    valid_rows = train.where(F.col("is_validation"))
    est = m.gbt_classifier(max_iter=max_iter, depth=depth, weight=weight, validation=None)
    model = m.fit_pipeline(fit_rows, num, txt, est)
    losses = model.stages[-1].evaluateEachIteration(model.transform(valid_rows))
    best = min(range(len(losses)), key=lambda i: (losses[i], i)) + 1
    if best < max_iter:
        est = m.gbt_classifier(max_iter=best, depth=depth, weight=weight, validation=None)
        model = m.fit_pipeline(fit_rows, num, txt, est)
    return model


def _fit_boosted(spark, base_dir, balanced: bool = False):
    p, num, txt = prepared_panel(spark, base_dir)
    train, test = _quarter_split(p)
    weight = None
    if balanced:
        train, weight = m.class_weights(train), "weight"
    model = fit_early_stopped(train, num, txt, weight=weight)
    return model, train, test, [*num, *txt]


def boosted_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees trained on two quarters, early-stopped on the third, scoring the test quarter."""
    model, _, test, _ = _fit_boosted(spark, base_dir)
    return m.score(model, test, KEEP)


def balanced_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The boosted classifier with balanced class weights N / (2 N_class), scoring the test quarter."""
    model, _, test, _ = _fit_boosted(spark, base_dir, balanced=True)
    return m.score(model, test, KEEP)


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on earlier quarters, save the model with its feature list, score the last quarter and write it."""
    p, num, txt = prepared_panel(spark, base_dir)
    train = p.where(F.col("reference_date") < _date(TEST_DATE))
    score_rows = p.where(F.col("reference_date") == _date(TEST_DATE))
    model = m.fit_pipeline(train, num, txt, m.gbt_classifier(max_iter=30, depth=4, validation=None))
    root = run_folder(spark, "batch_score")
    m.save_model(model, [*num, *txt], {"max_iter": 30, "depth": 4, "step": 0.1}, root)
    scored = m.score(m.load_model(root), score_rows, KEEP)
    scored.write.mode("overwrite").parquet(os.path.join(root, "scored"))
    return spark.read.parquet(os.path.join(root, "scored"))


def random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest of 256 Gini trees of depth 5, missing values set to 0, scoring the test quarter."""
    p, num, txt = prepared_panel(spark, base_dir, fill="zero")
    train = p.where(F.col("reference_date") < _date(TEST_DATE))
    test = p.where(F.col("reference_date") == _date(TEST_DATE))
    model = m.fit_pipeline(train, num, txt, m.random_forest())
    return m.score(model, test, KEEP)


def kernel_svm(spark: SparkSession, base_dir: str) -> DataFrame:
    """RBF-kernel SVM (random Fourier features) with calibrated probabilities, scoring the test quarter."""
    p = panel(spark, base_dir)
    num, _ = m.feature_columns(p)
    p = m.numeric_inputs(p, num, fill="zero")
    train = p.where(F.col("reference_date") < _date(TEST_DATE))
    test = p.where(F.col("reference_date") == _date(TEST_DATE))
    predict = m.fit_kernel_svm(train, num)
    return predict(test, KEEP)


def fit_stopped_regressor(train: DataFrame, numeric: list[str]):
    """Boosted regression trees, as many as give the smallest absolute error on the rows marked ``is_validation``."""
    model = m.fit_pipeline(train, numeric, [], m.gbt_regressor())
    errors = model.stages[-1].evaluateEachIteration(model.transform(train.where("is_validation")), "absolute")
    best = int(min(range(len(errors)), key=lambda i: (errors[i], i))) + 1
    return model if best == len(errors) else m.fit_pipeline(train, numeric, [], m.gbt_regressor(max_iter=best))


def boosted_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared-loss boosted trees predicting estimated income, trees chosen by validation absolute error."""
    p = panel(spark, base_dir).where(F.col("income_est").isNotNull())
    num, _ = m.feature_columns(p, exclude=(*PANEL_KEYS, "target", "income_est"))
    p = m.numeric_inputs(p, num).withColumn("label", F.col("income_est").cast("double"))
    rd = F.col("reference_date")
    train = p.where(rd <= _date("2024-09-30")).withColumn("is_validation", rd == _date("2024-09-30"))
    test = p.where(rd == _date(TEST_DATE))
    model = fit_stopped_regressor(train, num)
    out = model.transform(test)
    return out.select(*PANEL_KEYS, F.col("label").alias("actual"), F.col("prediction").alias("pred"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance table of the fitted boosted classifier, highest first."""
    model, _, _, names = _fit_boosted(spark, base_dir)
    return explain.importance_table(model.stages[-1], names)


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and validation log loss after each boosting iteration, and the first best iteration."""
    p, num, txt = prepared_panel(spark, base_dir)
    train, _ = _quarter_split(p)
    fit_rows, valid_rows = train.where(~F.col("is_validation")), train.where(F.col("is_validation"))
    model = m.fit_pipeline(fit_rows, num, txt, m.gbt_classifier(max_iter=40, depth=4, validation=None))
    gbt = model.stages[-1]
    tr = gbt.evaluateEachIteration(model.transform(fit_rows))
    va = gbt.evaluateEachIteration(model.transform(valid_rows))
    best = min(range(len(va)), key=lambda i: (va[i], i))
    # the library's loss is twice the log loss
    rows = [(i + 1, float(tr[i]) / 2, float(va[i]) / 2, i == best) for i in range(len(va))]
    return spark.createDataFrame(rows, "iteration int, train_loss double, validation_loss double, is_best boolean")


def row_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test row and feature, the additive log-odds contribution of the boosted classifier, with its base."""
    model, _, test, names = _fit_boosted(spark, base_dir)
    prepared = model.transform(test)
    return explain.row_attributions(prepared, model.stages[-1], names, PANEL_KEYS)


def _contributions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    p, num, txt = prepared_panel(spark, base_dir)
    train = p.where(F.col("reference_date") < _date(TEST_DATE))
    valid = p.where(F.col("reference_date") == _date(TEST_DATE))
    model = m.fit_pipeline(train, num, txt, m.gbt_classifier(max_iter=30, depth=4, validation=None))
    phi = explain.row_attributions(model.transform(valid), model.stages[-1], [*num, *txt], PANEL_KEYS)
    return phi, valid


def feature_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: mean absolute attribution and its contribution to validation log loss."""
    from ledgerlens.functions.mathcols import log_loss, sigmoid

    phi, valid = _contributions(spark, base_dir)
    totals = phi.groupBy(*PANEL_KEYS).agg((F.first("base") + F.sum("contribution")).alias("_margin"))
    j = phi.join(totals, PANEL_KEYS).join(valid.select(*PANEL_KEYS, "target"), PANEL_KEYS)
    full = log_loss(F.col("target"), sigmoid(F.col("_margin")))
    without = log_loss(F.col("target"), sigmoid(F.col("_margin") - F.col("contribution")))
    return j.groupBy("feature_name").agg(
        F.avg(F.abs("contribution")).alias("prediction_contribution"),
        F.avg(full - without).alias("error_contribution"),
    )


def select_by_error_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel in long form, projected onto the features whose validation error contribution is negative."""
    from ledgerlens.operators.aggregate import unpivot

    keep = feature_contributions(spark, base_dir).where(F.col("error_contribution") < 0).select("feature_name")
    p = panel(spark, base_dir)
    num, _ = m.feature_columns(p)
    long = unpivot(p, KEEP, num, "feature_name", "feature_value")
    # the kept list is bounded by the number of features
    return long.join(F.broadcast(keep), "feature_name", "left_semi").select(
        *KEEP, "feature_name", "feature_value"
    )


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the boosted classifier with features and parameters, reload it in a new session, score identically."""
    model, _, test, names = _fit_boosted(spark, base_dir)
    root = run_folder(spark, "model_roundtrip")
    m.save_model(model, names, m.fitted_parameters(model), root)
    before = m.score(model, test, PANEL_KEYS).withColumnRenamed("pred", "pred_before")
    # a new session shares only the files written above
    other = spark.newSession()
    features = [r["feature_name"] for r in other.read.parquet(os.path.join(root, "features")).orderBy("position").collect()]
    assert features == names, "saved feature list differs from the fitted one"
    _, test_again = _quarter_split(prepared_panel(other, base_dir)[0])
    after = m.score(m.load_model(root), test_again, PANEL_KEYS).withColumnRenamed("pred", "pred_after")
    return before.join(after, PANEL_KEYS)


def _auc_pr(scored: DataFrame, parts: list[str]) -> DataFrame:
    """ROC and PR areas per part from scored rows (target, pred)."""
    auc = ev.auc_by_part(scored, "pred", "target", parts)
    c = ev._score_counts(scored, "pred", "target", parts)
    prev_n = F.col("n_ge") - F.col("n")
    prev_tp = F.col("ev_ge") - F.col("ev")
    prec = F.try_divide(F.col("ev_ge").cast("double"), F.col("n_ge").cast("double"))
    prev_prec = F.when(prev_n == 0, F.lit(1.0)).otherwise(F.try_divide(prev_tp.cast("double"), prev_n.cast("double")))
    d_rec = F.try_divide(F.col("ev").cast("double"), F.col("events").cast("double"))
    pr = c.groupBy(*parts).agg(F.sum(d_rec * (prec + prev_prec) / 2.0).alias("pr_auc"))
    counts = scored.groupBy(*parts).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.sum("target").cast("long").alias("events")
    )
    return counts.join(auc, parts, "left").join(pr, parts, "left")


def baseline_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each baseline model trained on shared splits; ROC and PR areas per model on train and test."""
    p, num, txt = prepared_panel(spark, base_dir)
    rd = F.col("reference_date")
    p = p.withColumn("split", F.when(rd == _date(TEST_DATE), F.lit("test")).otherwise(F.lit("train")))
    train = p.where(F.col("split") == "train")
    keep = [*KEEP, "split"]
    scored = []
    gbt = m.fit_pipeline(train, num, txt, m.gbt_classifier(max_iter=30, depth=4, validation=None))
    scored.append(m.score(gbt, p, keep).withColumn("model_name", F.lit("boosted")))
    wtrain = m.class_weights(train)
    bal = m.fit_pipeline(wtrain, num, txt, m.gbt_classifier(max_iter=30, depth=4, validation=None, weight="weight"))
    scored.append(m.score(bal, p, keep).withColumn("model_name", F.lit("balanced_boosted")))
    pz, numz, txtz = prepared_panel(spark, base_dir, fill="zero")
    pz = pz.withColumn("split", F.when(rd == _date(TEST_DATE), F.lit("test")).otherwise(F.lit("train")))
    rf = m.fit_pipeline(pz.where(F.col("split") == "train"), numz, txtz, m.random_forest())
    scored.append(m.score(rf, pz, keep).withColumn("model_name", F.lit("random_forest")))
    predict = m.fit_kernel_svm(pz.where(F.col("split") == "train"), numz, txtz)
    scored.append(predict(pz, keep).withColumn("model_name", F.lit("kernel_svm")))
    allscores = scored[0]
    for s in scored[1:]:
        allscores = allscores.unionByName(s)
    root = run_folder(spark, "baseline_scores")
    allscores.write.mode("overwrite").partitionBy("model_name").parquet(root)
    table = spark.read.parquet(root)
    out = _auc_pr(table, ["model_name", "split"])
    return out.select("model_name", "split", "rows", "events", "auc", "pr_auc")


def _hash_unit(key_cols: list[str], seed: int, salt: str = "") -> F.Column:
    """A uniform number in [0, 1) from the key and seed: the same on every run and partitioning."""
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed), F.lit(salt))
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold balanced boosting with a fixed stratified 20% holdout; per-fold train and holdout metrics."""
    from ledgerlens.operators.prefix import ordered_cumulative

    p, num, txt = prepared_panel(spark, base_dir)
    u = _hash_unit(PANEL_KEYS, 42, "holdout")
    p = p.withColumn("_u", u)
    # exact 20% of each class by hash rank
    ranks = ordered_cumulative(p, ["target"], "_u", {"n": F.lit(1)}).select("target", "_u", "n_upto", "n_total")
    p = p.join(ranks, ["target", "_u"])
    p = p.withColumn("holdout", F.col("n_upto") <= F.round(0.2 * F.col("n_total")))
    rest = p.where(~F.col("holdout")).withColumn("_f", _hash_unit(PANEL_KEYS, 42, "fold"))
    fr = ordered_cumulative(rest, [], "_f", {"n": F.lit(1)}).select("_f", "n_upto")
    rest = rest.drop("n_upto", "n_total").join(fr, "_f").withColumn("fold", ((F.col("n_upto") - 1) % 5).cast("int"))
    root = run_folder(spark, "cross_validate")
    rest.write.mode("overwrite").parquet(os.path.join(root, "folds"))
    p.where("holdout").write.mode("overwrite").parquet(os.path.join(root, "holdout"))
    folds, hold = spark.read.parquet(os.path.join(root, "folds")), spark.read.parquet(os.path.join(root, "holdout"))
    rows = []
    for k in range(5):
        tr = m.class_weights(folds.withColumn("is_validation", F.col("fold") == k))
        model = fit_early_stopped(tr, num, txt, weight="weight", max_iter=30)
        t_s = m.score(model, tr.where(~F.col("is_validation")), ["target"])
        h_s = m.score(model, hold, ["target"])
        tr_auc = ev.auc_by_part(t_s.withColumn("_p", F.lit(0)), "pred", "target", ["_p"]).first()["auc"]
        h_auc = ev.auc_by_part(h_s.withColumn("_p", F.lit(0)), "pred", "target", ["_p"]).first()["auc"]
        ap = ev.average_precision(h_s, "pred", "target").first()["average_precision"]
        cm = ev.confusion_metrics(h_s, F.col("target"), (F.col("pred") >= 0.5).cast("int")).first()
        rows.append((k, tr_auc, h_auc, ap, cm["precision"], cm["recall"], cm["f1"]))
    return spark.createDataFrame(
        rows, "fold int, train_auc double, auc double, average_precision double, precision double, recall double, f1 double"
    )


def propensity_training(spark: SparkSession, base_dir: str, trials: int = 64, parallel: int = 8) -> DataFrame:
    """Random search over boosted-tree settings scored on validation PR area; refit and save the best.

    Trials are independent distributed fits run ``parallel`` at a time.  The
    result is the trials table with the chosen trial flagged.
    """
    p, num, txt = prepared_panel(spark, base_dir)
    train, test = _quarter_split(p)
    # features are indexed and assembled once for all trials
    inputs = m.fit_inputs(train.where(~F.col("is_validation")), num, txt).transform(train)
    inputs = materialize(inputs.select("target", "is_validation", "features"))
    fit_rows, valid_rows = inputs.where(~F.col("is_validation")), inputs.where("is_validation")
    rng = random.Random(42)
    grid = []
    for t in range(trials):
        grid.append(dict(
            trial=t, max_iter=rng.randint(5, 25), depth=rng.randint(2, 5),
            step=math.exp(rng.uniform(math.log(0.02), math.log(0.3))),
            subsample=rng.uniform(0.5, 1.0), col_fraction=round(rng.uniform(0.4, 1.0), 2),
        ))

    def run(g):
        est = m.gbt_classifier(max_iter=g["max_iter"], depth=g["depth"], step=g["step"], subsample=g["subsample"],
                               col_fraction=str(g["col_fraction"]), validation=None)
        s = m.score(est.fit(fit_rows), valid_rows, ["target"])
        return {**g, "pr_auc": ev.pr_auc(s, "pred", "target").first()["pr_auc"]}

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(run, grid))
    best = max(results, key=lambda r: (r["pr_auc"] or -1.0, -r["trial"]))
    est = m.gbt_classifier(max_iter=best["max_iter"], depth=best["depth"], step=best["step"],
                           subsample=best["subsample"], col_fraction=str(best["col_fraction"]), validation=None)
    final = m.fit_pipeline(train, num, txt, est)
    m.save_model(final, [*num, *txt], best, run_folder(spark, "propensity_model"))
    rows = [(r["trial"], r["max_iter"], r["depth"], float(r["step"]), float(r["subsample"]), float(r["col_fraction"]),
             float(r["pr_auc"]) if r["pr_auc"] is not None else None, r["trial"] == best["trial"]) for r in results]
    return spark.createDataFrame(
        rows, "trial int, max_iter int, depth int, step double, subsample double, col_fraction double, "
              "validation_pr_auc double, chosen boolean"
    )


def anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isolation-forest score of every panel row (256 trees, 0.1% contamination) and an anomaly flag."""
    from ledgerlens.modeling.anomaly import isolation_forest_scores

    p = panel(spark, base_dir)
    num, _ = m.feature_columns(p)
    p = m.numeric_inputs(p, num, fill="zero")
    return isolation_forest_scores(p, PANEL_KEYS, num, trees=256, sample=256, contamination=0.001)


def project_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projection of each panel row on the first two principal axes of the standardised features."""
    from ledgerlens.modeling.projection import principal_projection

    p = panel(spark, base_dir)
    num, _ = m.feature_columns(p)
    p = m.numeric_inputs(p, num, fill="zero")
    return principal_projection(p, PANEL_KEYS, num)


MUST_HAVE = ["ext_score", "age", "tenure_months"]  # features always offered to the models


def screen_features(spark: SparkSession, base_dir: str, corr_threshold: float = 0.7) -> list[tuple[str, str, float, str]]:
    """Univariate screening on the training quarters: (feature, family, relevance, reason) rows.

    Drops near-empty, constant and class-invariant features, then within each
    name family (the name up to the first '_') links features with
    |r| >= ``corr_threshold`` and keeps the one most correlated with the
    target from each linked group; must-have features are added back.
    """
    from ledgerlens.operators import selection as sel

    p = panel(spark, base_dir).where(F.col("reference_date") < _date(TEST_DATE))
    num, _ = m.feature_columns(p)
    prof = {r["feature_name"]: r["keep"] for r in sel.feature_profile(p, num, "target").collect()}
    rel = {r["feature_name"]: abs(r["r"]) for r in sel.target_correlation(p, num, "target").collect()}
    kept = [f for f in num if prof.get(f)]
    pairs = [(r["feature_1"], r["feature_2"], r["r"]) for r in sel.correlation_pairs(p, kept).collect()]
    parent = {f: f for f in kept}

    def find(f):
        while parent[f] != f:
            parent[f] = parent[parent[f]]
            f = parent[f]
        return f

    family = {f: f.split("_")[0] for f in kept}
    for a, b, r in pairs:
        if family[a] == family[b] and abs(r) >= corr_threshold:
            parent[find(b)] = find(a)
    groups: dict[str, list[str]] = {}
    for f in kept:
        groups.setdefault(find(f), []).append(f)
    chosen = {max(g, key=lambda f: (rel.get(f, 0.0), -kept.index(f))) for g in groups.values()}
    rows = [(f, family[f], float(rel.get(f, 0.0)), "screened") for f in kept if f in chosen]
    for f in MUST_HAVE:
        if f in num and f not in chosen:
            rows.append((f, f.split("_")[0], float(rel.get(f, 0.0)), "must_have"))
    return rows


def univariate_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The screened feature list of the training panel, written as a table."""
    rows = screen_features(spark, base_dir)
    df = spark.createDataFrame(rows, "feature_name string, family string, relevance double, reason string")
    path = run_folder(spark, "feature_list")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def multivariate_selection(spark: SparkSession, base_dir: str, bags: int = 10, bag_share: float = 0.3,
                           quantiles: int = 50, parallel: int = 8) -> DataFrame:
    """Rank screened features by importance averaged over bagged boosted fits, then score nested
    top-ranked subsets on the validation quarter and mark the best subset (validation PR area)."""
    from ledgerlens.operators.sampling import hash_unit

    feats = [r[0] for r in screen_features(spark, base_dir)]
    p, num, txt = prepared_panel(spark, base_dir)
    train, _ = _quarter_split(p)
    fit_rows, valid_rows = train.where(~F.col("is_validation")), train.where(F.col("is_validation"))

    def bag_importance(b):
        rows = fit_rows.where(hash_unit(PANEL_KEYS, 42, f"bag{b}") < bag_share)
        model = m.fit_pipeline(rows, feats, [], m.gbt_classifier(max_iter=10, depth=3, validation=None, seed=42 + b))
        return model.stages[-1].featureImportances.toArray()

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        imps = list(pool.map(bag_importance, range(bags)))
    mean_imp = [sum(v[i] for v in imps) / len(imps) for i in range(len(feats))]
    ranking = [f for _, _, f in sorted(((-mean_imp[i], i, f) for i, f in enumerate(feats)))]
    sizes = sorted({max(1, math.ceil(q * len(ranking) / quantiles)) for q in range(1, quantiles + 1)})

    def score_subset(k):
        cols = ranking[:k]
        model = m.fit_pipeline(fit_rows, cols, [], m.gbt_classifier(max_iter=10, depth=3, validation=None))
        s = m.score(model, valid_rows, ["target"])
        return k, ev.pr_auc(s, "pred", "target").first()["pr_auc"]

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        results = list(pool.map(score_subset, sizes))
    best_k = max(results, key=lambda t: (t[1] if t[1] is not None else -1.0, -t[0]))[0]
    rows = [(i + 1, k, float(a) if a is not None else None, k == best_k, ranking[:k]) for i, (k, a) in enumerate(results)]
    return spark.createDataFrame(
        rows, "run int, n_features int, validation_pr_auc double, chosen boolean, feature_names array<string>"
    )


def _pattern_rows(spark: SparkSession, base_dir: str):
    from ledgerlens.operators.neighbours import pattern_of, pattern_table

    p = panel(spark, base_dir).where(F.col("reference_date") == _date(TEST_DATE))
    num, _ = m.feature_columns(p)
    rows = p.select("holder_id", pattern_of(num).alias("mask"))
    return rows, pattern_table(rows, "holder_id"), len(num)


def jaccard_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each holder of the last quarter, the 25 nearest other holders by Jaccard distance of feature patterns."""
    from ledgerlens.operators.neighbours import exact_pattern_neighbours, holder_neighbours

    rows, pats, _ = _pattern_rows(spark, base_dir)
    return holder_neighbours(rows, "holder_id", exact_pattern_neighbours(pats))


def jaccard_neighbours_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 25 nearest holders by Jaccard distance, comparing distinct feature patterns that sort near to each other."""
    from ledgerlens.operators.neighbours import approx_pattern_neighbours, holder_neighbours

    rows, pats, nf = _pattern_rows(spark, base_dir)
    return holder_neighbours(rows, "holder_id", approx_pattern_neighbours(materialize(pats), nf))
