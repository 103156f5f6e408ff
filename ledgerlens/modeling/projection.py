"""Two-dimensional linear embedding: principal axes of the standardised features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_projection(df: DataFrame, keys: Sequence[str], features: Sequence[str], k: int = 2) -> DataFrame:
    """(keys..., x1..xk): projections on the first k principal axes, largest variance first.

    Constant columns are left out; each axis's sign makes its largest-magnitude
    loading positive.  The covariance is a features x features aggregate.
    """
    stds = df.agg(*[F.stddev_samp(F.col(f"`{c}`")).alias(f"s{i}") for i, c in enumerate(features)]).first()
    usable = [c for i, c in enumerate(features) if stds[f"s{i}"] not in (None, 0.0)]
    assembled = VectorAssembler(inputCols=usable, outputCol="_raw").transform(df)
    scaled = StandardScaler(inputCol="_raw", outputCol="_z", withMean=True, withStd=True).fit(assembled).transform(assembled)
    pca = PCA(k=k, inputCol="_z", outputCol="_pc").fit(scaled)
    loadings = pca.pc.toArray()
    signs = [1.0 if loadings[np.argmax(np.abs(loadings[:, j])), j] >= 0 else -1.0 for j in range(k)]
    out = pca.transform(scaled).withColumn("_a", vector_to_array("_pc"))
    return out.select(*keys, *[(F.col("_a")[j] * signs[j]).alias(f"x{j + 1}") for j in range(k)])
