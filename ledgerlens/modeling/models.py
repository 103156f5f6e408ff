"""Propensity models: feature assembly, boosted trees, forests, kernel approximations, scoring.

All estimators are ``pyspark.ml`` stages, so training data stays distributed;
only fitted models (bounded by trees x nodes) and parameter tables are small.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

KEYS = ("holder_id", "reference_date")


def feature_columns(df: DataFrame, exclude: Sequence[str] = (*KEYS, "target")) -> tuple[list[str], list[str]]:
    """(numeric, string) feature columns of ``df`` in table order."""
    num, txt = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, NumericType):
            num.append(f.name)
        elif isinstance(f.dataType, StringType):
            txt.append(f.name)
    return num, txt


def fill_by_name(name: str) -> float:
    """Fill value for a missing numeric feature: 0 for sums and counts, -9999 otherwise."""
    return 0.0 if any(t in name for t in ("sum", "cnt", "count")) else -9999.0


def numeric_inputs(df: DataFrame, numeric: Sequence[str], fill: str = "name") -> DataFrame:
    """Numeric features as double, NaN as missing, missing filled ('name' rule or 'zero')."""
    cols = []
    for c in df.columns:
        if c in numeric:
            d = F.col(f"`{c}`").cast("double")
            d = F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)
            v = fill_by_name(c) if fill == "name" else 0.0
            cols.append(F.coalesce(d, F.lit(v)).alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def assembly_stages(numeric: Sequence[str], text: Sequence[str]) -> tuple[list, list[str]]:
    """Index string features (unseen values kept) and pack everything into ``features``."""
    stages, names = [], list(numeric)
    for t in text:
        stages.append(StringIndexer(inputCol=t, outputCol=f"{t}__idx", handleInvalid="keep"))
        names.append(t)
    assembler = VectorAssembler(
        inputCols=[*numeric, *[f"{t}__idx" for t in text]], outputCol="features", handleInvalid="keep"
    )
    stages.append(assembler)
    return stages, names


def with_text_defaults(df: DataFrame, text: Sequence[str]) -> DataFrame:
    return df.na.fill("missing", list(text)) if text else df


def class_weights(df: DataFrame, label: str = "target") -> DataFrame:
    """Add ``weight`` = N / (2 * N_class) for a balanced two-class fit (counts from one aggregation)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc").alias("_n"))
    from ledgerlens.operators.scalars import with_scalars

    w = with_scalars(counts, total)
    w = w.select(label, (F.col("_n") / (2.0 * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label)


def probability_of_one(scored: DataFrame) -> Column:
    return vector_to_array("probability")[1]


def gbt_classifier(
    max_iter: int = 30, depth: int = 4, step: float = 0.1, subsample: float = 0.8, col_fraction: str = "0.8",
    validation: str | None = "is_validation", weight: str | None = None, seed: int = 42, max_bins: int = 32,
) -> GBTClassifier:
    """Binary boosted trees with row and column subsampling and optional early stopping."""
    kw = dict(
        labelCol="target", featuresCol="features", maxIter=max_iter, maxDepth=depth, stepSize=step,
        subsamplingRate=subsample, featureSubsetStrategy=col_fraction, seed=seed, maxBins=max_bins,
    )
    if validation:
        kw.update(validationIndicatorCol=validation, validationTol=1e-6)
    if weight:
        kw["weightCol"] = weight
    return GBTClassifier(**kw)


def fit_pipeline(train: DataFrame, numeric: Sequence[str], text: Sequence[str], estimator) -> PipelineModel:
    stages, _ = assembly_stages(numeric, text)
    return Pipeline(stages=[*stages, estimator]).fit(train)


def fit_inputs(train: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> PipelineModel:
    """The part of ``fit_pipeline`` before the estimator: it adds the column ``features`` that estimators read."""
    return Pipeline(stages=assembly_stages(numeric, text)[0]).fit(train)


def score(model: Model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows of ``keep`` plus ``pred`` = predicted probability of class 1."""
    out = model.transform(df)
    return out.select(*keep, vector_to_array("probability")[1].alias("pred"))


def fitted_parameters(model: PipelineModel) -> dict:
    """Parameters of the fitted trees, as the model itself holds them."""
    trees = model.stages[-1]
    names = {"max_iter": "maxIter", "depth": "maxDepth", "step": "stepSize", "subsample": "subsamplingRate"}
    return {"trees": trees.getNumTrees} | {k: trees.getOrDefault(name) for k, name in names.items()}


def save_model(model: PipelineModel, features: Sequence[str], params: dict, path: str) -> None:
    """Save the fitted pipeline, its ordered feature list and a one-row parameter table."""
    from pyspark.sql import SparkSession

    model.write().overwrite().save(os.path.join(path, "model"))
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature_name string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "features"))
    spark.createDataFrame([tuple(str(v) for v in params.values())], ", ".join(f"{k} string" for k in params)) \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "params"))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(path, "model"))


def rff_matrix(d: int, dims: int = 100, gamma: float | None = None, seed: int = 7):
    """Random Fourier feature weights approximating an RBF kernel (Rahimi and Recht, 2007)."""
    import numpy as np

    rng = np.random.default_rng(seed)
    g = gamma if gamma is not None else 1.0 / max(d, 1)
    w = rng.normal(0.0, math.sqrt(2.0 * g), size=(d, dims))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
    return w, b


def rff_features(df: DataFrame, input_col: str, keep: Sequence[str], w, b, out_col: str = "features") -> DataFrame:
    """Map a standardised vector column to cos(x W + b) * sqrt(2 / D), batch by batch with numpy."""
    import numpy as np
    from pyspark.ml.functions import array_to_vector

    dims = w.shape[1]
    scale = math.sqrt(2.0 / dims)
    src = df.select(*keep, vector_to_array(input_col).alias("_x"))
    schema = src.select(*keep).schema.simpleString()[len("struct<"):-1].replace(":", " ")

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["_x"].to_numpy())
            z = np.cos(x @ w + b) * scale
            out = pdf[list(keep)].copy()
            out["_f"] = list(z)
            yield out

    mapped = src.mapInPandas(run, f"{schema}, _f array<double>")
    return mapped.select(*keep, array_to_vector("_f").alias(out_col))


def fit_kernel_svm(train: DataFrame, numeric: Sequence[str], text: Sequence[str] = (), dims: int = 100, seed: int = 7):
    """Standardise, map to random Fourier features, fit a linear SVM and calibrate its margin.

    Every value of a ``text`` column becomes a feature of its own, and so do values not seen in training.
    """
    coded = [StringIndexer(inputCol=t, outputCol=f"_{t}_no", handleInvalid="keep") for t in text]
    coded += [OneHotEncoder(inputCol=f"_{t}_no", outputCol=f"_{t}_is") for t in text]
    assembler = VectorAssembler(inputCols=[*numeric, *[f"_{t}_is" for t in text]], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_std", withMean=True, withStd=True)
    prep = Pipeline(stages=[*coded, assembler, scaler]).fit(train)
    w, b = rff_matrix(prep.stages[-1].mean.size, dims, seed=seed)

    def expand(df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return rff_features(prep.transform(df), "_std", keep, w, b)

    # iterative solvers read the expanded rows many times: keep them for the fit only
    tr = expand(train, ["target"]).persist()
    try:
        svm = LinearSVC(labelCol="target", featuresCol="features", maxIter=50, regParam=0.01).fit(tr)
        margin = svm.transform(tr).select("target", vector_to_array("rawPrediction")[1].alias("m"))
        calib = LogisticRegression(labelCol="target", featuresCol="mv", maxIter=50).fit(
            VectorAssembler(inputCols=["m"], outputCol="mv").transform(margin)
        )
    finally:
        tr.unpersist()

    def predict(df: DataFrame, keep: Sequence[str]) -> DataFrame:
        m = svm.transform(expand(df, keep)).select(*keep, vector_to_array("rawPrediction")[1].alias("m"))
        p = calib.transform(VectorAssembler(inputCols=["m"], outputCol="mv").transform(m))
        return p.select(*keep, vector_to_array("probability")[1].alias("pred"))

    return predict


def gbt_regressor(max_iter: int = 40, depth: int = 4, step: float = 0.1, seed: int = 42) -> GBTRegressor:
    return GBTRegressor(
        labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=depth, stepSize=step,
        subsamplingRate=0.8, seed=seed, lossType="squared", validationIndicatorCol="is_validation",
        validationTol=1e-6,
    )


def random_forest(trees: int = 256, depth: int = 5, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol="target", featuresCol="features", numTrees=trees, maxDepth=depth, impurity="gini", seed=seed
    )
