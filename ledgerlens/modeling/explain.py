"""Additive per-row attributions of boosted-tree models and feature importance tables.

Each tree's prediction is split along the path a row takes: every split adds
(child value - parent value) to the feature it tests, so the contributions
plus the root values add up exactly to the model's margin (the path method
of Saabas; see also Lundberg et al., 2018).  The node tables are read from the
saved model's parquet data (bounded by trees x nodes) and rows are scored in
Arrow batches with ``mapInPandas``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tree_tables(gbt_model, path: str) -> tuple[list[dict], list[float]]:
    """Node arrays and weights of every tree, read back from the saved model."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    gbt_model.write().overwrite().save(path)
    data = spark.read.parquet(os.path.join(path, "data")).collect()
    meta = spark.read.parquet(os.path.join(path, "treesMetadata")).collect()
    weights = {int(r[0]): float(r[2]) for r in meta}  # (tree id, metadata, weight)
    by_tree: dict[int, list] = {}
    for r in data:
        by_tree.setdefault(int(r["treeID"]), []).append(r["nodeData"])
    trees = []
    for t in sorted(by_tree):
        nodes = sorted(by_tree[t], key=lambda nd: nd["id"])
        size = max(nd["id"] for nd in nodes) + 1
        left = np.full(size, -1, dtype=np.int64)
        right = np.full(size, -1, dtype=np.int64)
        feat = np.full(size, -1, dtype=np.int64)
        thr = np.zeros(size)
        cat = np.zeros(size, dtype=bool)
        cats: dict[int, set] = {}
        pred = np.zeros(size)
        for nd in nodes:
            i = nd["id"]
            pred[i] = nd["prediction"]
            left[i], right[i] = nd["leftChild"], nd["rightChild"]
            sp = nd["split"]
            if left[i] >= 0:
                feat[i] = sp["featureIndex"]
                if sp["numCategories"] >= 0:
                    cat[i] = True
                    cats[i] = set(float(v) for v in sp["leftCategoriesOrThreshold"])
                else:
                    thr[i] = sp["leftCategoriesOrThreshold"][0]
        trees.append(dict(left=left, right=right, feat=feat, thr=thr, cat=cat, cats=cats, pred=pred))
    return trees, [weights[t] for t in sorted(by_tree)]


def path_contributions(x: np.ndarray, trees: list[dict], weights: list[float], scale: float) -> tuple[np.ndarray, float]:
    """(rows x features contributions, base) of the margin, times ``scale``."""
    rows, nf = x.shape
    out = np.zeros((rows, nf))
    base = 0.0
    for tree, w in zip(trees, weights):
        node = np.zeros(rows, dtype=np.int64)
        base += w * tree["pred"][0]
        for _ in range(64):
            internal = tree["left"][node] >= 0
            if not internal.any():
                break
            idx = np.nonzero(internal)[0]
            nd = node[idx]
            f = tree["feat"][nd]
            v = x[idx, f]
            go_left = np.where(tree["cat"][nd], False, v <= tree["thr"][nd])
            for j in np.nonzero(tree["cat"][nd])[0]:
                go_left[j] = v[j] in tree["cats"][int(nd[j])]
            child = np.where(go_left, tree["left"][nd], tree["right"][nd])
            np.add.at(out, (idx, f), w * (tree["pred"][child] - tree["pred"][nd]))
            node[idx] = child
    return out * scale, base * scale


def row_attributions(
    prepared: DataFrame, gbt_model, feature_names: Sequence[str], keys: Sequence[str], scale: float = 2.0
) -> DataFrame:
    """Long table (keys..., feature_name, contribution, base) of log-odds contributions.

    ``prepared`` must hold the assembled ``features`` vector.  For MLlib's
    binary boosted trees the log-odds are twice the margin, hence ``scale=2``.
    """
    from ledgerlens.session import run_folder

    path = run_folder(prepared.sparkSession, "tree_tables")
    trees, weights = tree_tables(gbt_model, path)
    names = list(feature_names)
    key_list = list(keys)
    spark = prepared.sparkSession
    bc = spark.sparkContext.broadcast((trees, weights))
    rows = prepared.select(*key_list, vector_to_array("features").alias("_x"))
    schema = rows.select(*key_list).schema.simpleString()[len("struct<"):-1].replace(":", " ")
    out_schema = f"{schema}, feature_name string, contribution double, base double"

    def run(batches):
        t, w = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["_x"].to_numpy())
            contrib, base = path_contributions(x, t, w, scale)
            n = len(pdf)
            out = {k: np.repeat(pdf[k].to_numpy(), len(names)) for k in key_list}
            out["feature_name"] = np.tile(np.array(names, dtype=object), n)
            out["contribution"] = contrib.reshape(-1)
            out["base"] = np.full(n * len(names), base)
            yield pd.DataFrame(out)

    return rows.mapInPandas(run, out_schema)


def importance_table(model, feature_names: Sequence[str]) -> DataFrame:
    """(feature_name, importance, rank_no): importances summing to 1, ties by column order."""
    from pyspark.sql import SparkSession, Window

    spark = SparkSession.getActiveSession()
    imp = model.featureImportances.toArray()
    total = imp.sum()
    rows = [(f, float(imp[i] / total) if total > 0 else 0.0, i) for i, f in enumerate(feature_names)]
    df = spark.createDataFrame(rows, "feature_name string, importance double, position int")
    w = Window.orderBy(F.desc("importance"), F.asc("position"))
    return df.select("feature_name", "importance", F.row_number().over(w).cast("int").alias("rank_no"))
