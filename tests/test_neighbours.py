"""Jaccard neighbours against brute force over all pairs of the last panel quarter."""

import os

import numpy as np
import pandas as pd
import pytest

from ledgerlens.plans import models


def _brute(base):
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = os.path.join(base, "feature_panel.parquet")
    schema = pq.read_schema(path)
    numeric = [f.name for f in schema if pa.types.is_integer(f.type) or pa.types.is_floating(f.type)
               or pa.types.is_decimal(f.type)]
    p = pd.read_parquet(path)
    p = p[p["reference_date"] == pd.Timestamp("2024-12-31").date()]
    feats = [c for c in numeric if c not in ("holder_id", "reference_date", "target")]
    sets = {}
    for _, r in p.iterrows():
        sets[int(r["holder_id"])] = {f for f in feats if pd.notna(r[f]) and r[f] != 0}
    ids = sorted(sets)
    out = {}
    for h in ids:
        a = sets[h]
        cands = []
        for o in ids:
            if o == h:
                continue
            b = sets[o]
            u = len(a | b)
            cands.append((0.0 if u == 0 else 1 - len(a & b) / u, o))
        cands.sort()
        out[h] = cands[:25]
    return out


@pytest.fixture(scope="module")
def expected(sf001):
    return _brute(sf001)


def test_exact_matches_brute_force(spark, sf001, expected):
    got = {}
    for r in models.jaccard_neighbours(spark, sf001).collect():
        got.setdefault(r["holder_id"], []).append((r["rank_no"], r["distance"], r["neighbour_id"]))
    assert set(got) == set(expected)
    for h, want in expected.items():
        have = [(d, n) for _, d, n in sorted(got[h])]
        assert [n for _, n in have] == [n for _, n in want], h
        assert np.allclose([d for d, _ in have], [d for d, _ in want])


def test_approx_recall_and_exact_distances(spark, sf001, expected):
    got = {}
    for r in models.jaccard_neighbours_approx(spark, sf001).collect():
        got.setdefault(r["holder_id"], set()).add((r["neighbour_id"], round(r["distance"], 12)))
    found = total = 0
    for h, want in expected.items():
        cut = want[-1][0]
        must = {(n, round(d, 12)) for d, n in want if d < cut}
        total += len(must)
        found += len(must & got.get(h, set()))
    assert total == 0 or found / total >= 0.9
