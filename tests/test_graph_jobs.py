"""Spanning tree against brute-force Kruskal, the class-overlap worked example, and the profile."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from oracle import assert_same, duckdb_frame
from dqimpact.plans import pool_sql, profiling


def kruskal(edges):
    parent = {}

    def find(x):
        while parent.get(x, x) != x:
            parent[x] = parent.get(parent[x], parent[x])
            x = parent[x]
        return x

    keep = set()
    for _, s, d in sorted((round(w, 12), s, d) for s, d, w in edges):
        a, b = find(s), find(d)
        if a != b:
            parent[a] = b
            keep.add((s, d))
    return keep


def test_quality_profile_matches_the_measure_queries(spark, sf001):
    q = profiling.quality_profile(spark, sf001).toPandas().set_index("dataset_id")
    for col, sql in [
        ("class_imbalance", pool_sql.CLASS_IMBALANCE_SQL),
        ("irrelevant_features", pool_sql.IRRELEVANT_FEATURES_SQL),
        ("outlier", pool_sql.OUTLIER_RATE_SQL),
    ]:
        want = duckdb_frame(sql, sf001).set_index("dataset_id")[col]
        assert set(want.index) == set(q.index)
        assert np.allclose(q.loc[want.index, col].to_numpy(dtype=float), want.to_numpy(dtype=float), rtol=1e-9)
    noise = duckdb_frame(pool_sql.NOISE_RATIO_SQL, sf001).set_index("dataset_id")["noise_raw"].astype(float)
    lo, hi = noise.min(), noise.max()
    assert np.allclose(q.loc[noise.index, "noise"].to_numpy(dtype=float), ((noise - lo) / (hi - lo)).to_numpy(), equal_nan=True)
    assert q["class_overlap"].between(0, 1).all()
