"""Population stability index per feature and quarter against a plain pandas computation."""

import math
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlens.plans.binning import score_drift


def _brute(base, n=10, floor=1e-4):
    path = os.path.join(base, "feature_panel.parquet")
    schema = pq.read_schema(path)
    feats = [f.name for f in schema if (pa.types.is_integer(f.type) or pa.types.is_floating(f.type)
             or pa.types.is_decimal(f.type)) and f.name not in ("holder_id", "reference_date", "target")]
    p = pd.read_parquet(path)
    first = p["reference_date"].min()
    out = {}
    for f in feats:
        x = pd.to_numeric(p[f].astype("float64"), errors="coerce")
        ok = x.notna()
        base_vals = np.sort(x[ok & (p["reference_date"] == first)].to_numpy())
        m = len(base_vals) - 1
        cuts = sorted({base_vals[(i * m) // n] for i in range(1, n)}) if len(base_vals) else []
        bins = x[ok].apply(lambda v: 1 + sum(c < v for c in cuts))
        dates = p.loc[ok, "reference_date"]
        tab = pd.crosstab(dates, bins, normalize="index")
        b0 = tab.loc[first]
        for d, row in tab.iterrows():
            keys = set(b0[b0 > 0].index) | set(row[row > 0].index)
            psi = 0.0
            for k in keys:
                s, s0 = max(row.get(k, 0.0), floor), max(b0.get(k, 0.0), floor)
                psi += (s - s0) * math.log(s / s0)
            out[(f, d)] = psi
    return out


def test_psi_matches_pandas(spark, sf001):
    want = _brute(sf001)
    got = {(r["feature_name"], r["reference_date"]): r["psi"] for r in score_drift(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12), (k, got[k], v)
