"""Influence jobs against reference SQL, worked examples and properties of the learned model."""

from __future__ import annotations

import math

import pytest
from oracle import assert_same

from dqimpact.operators import influence as ops
from dqimpact.plans import influence, influence_sql

CASES = [
    ("melt_scores", influence.melt_scores, influence_sql.MELT_SCORES_SQL, ["dataset_id", "model"]),
    ("impute_median", influence.impute_median, influence_sql.IMPUTE_MEDIAN_SQL, ["dataset_id", "model"]),
    ("holdout_split", influence.holdout_split, influence_sql.HOLDOUT_SPLIT_SQL, ["dataset_id", "model"]),
    ("bin_mean_terms", influence.bin_mean_terms, influence_sql.BIN_MEAN_TERMS_SQL, ["model", "feature", "bin"]),
    ("monotonize", influence.monotonize, influence_sql.MONOTONIZE_SQL, ["model", "feature", "bin"]),
    ("predict_additive", influence.predict_additive, influence_sql.PREDICT_ADDITIVE_SQL, ["dataset_id", "model"]),
    ("regression_metrics", influence.regression_metrics, influence_sql.REGRESSION_METRICS_SQL, ["model"]),
    ("shape_functions", influence.shape_functions, influence_sql.SHAPE_FUNCTIONS_SQL, ["model", "feature", "position"]),
    ("term_importance", influence.term_importance, influence_sql.TERM_IMPORTANCE_SQL, ["model", "feature"]),
    ("influence_matrix", influence.influence_matrix, influence_sql.INFLUENCE_MATRIX_SQL, ["model", "feature"]),
    ("export_results", influence.export_results, influence_sql.MELT_SCORES_SQL, ["dataset_id", "model"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_influence_job_matches_sql(spark, sf001, name, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key, rel=1e-9, abs_=1e-12)


def test_monotonize_worked_example(spark):
    terms = spark.createDataFrame(
        [("M", "noise", i, float(i), float(i), s, w, 0.5) for i, (s, w) in enumerate(
            [(-3.0, 1.0), (2.0, 1.0), (-1.0, 2.0), (3.0, 1.0)])],
        "model string, feature string, bin int, lower double, upper double, score double, weight double, intercept double",
    )
    got = [r.score for r in ops.monotonize(terms).orderBy("bin").collect()]
    assert got == pytest.approx([-3.0, 0.0, 0.0, 3.0])
    imp = ops.term_importance(ops.monotonize(terms)).collect()[0]
    assert imp.importance == pytest.approx(1.2)


def test_decreasing_direction_keeps_weighted_mean(spark):
    scores = [(0.5, 2.0), (0.6, 1.0), (-0.2, 3.0), (-0.1, 1.0), (-0.4, 2.0)]
    terms = spark.createDataFrame(
        [("M", "outlier", i, float(i), float(i), s, w, 0.0) for i, (s, w) in enumerate(scores)],
        "model string, feature string, bin int, lower double, upper double, score double, weight double, intercept double",
    )
    got = [r.score for r in ops.monotonize(terms).orderBy("bin").collect()]
    assert all(a >= b - 1e-12 for a, b in zip(got, got[1:]))
    before = sum(s * w for s, w in scores)
    after = sum(g * w for g, (_, w) in zip(got, scores))
    assert after == pytest.approx(before)


def test_fitted_terms_are_centred_and_recover_a_planted_effect(spark):
    # made-up merged rows: accuracy falls with overlap only
    rows = []
    for i in range(200):
        ovl = (i * 37 % 101) / 100
        rows.append((i, "DT", (i * 53 % 97) / 97, ovl, (i * 29 % 89) / 89, 0.9, (i * 17 % 83) / 830,
                     0.9 - 0.4 * ovl + ((i * 13 % 7) - 3) / 1000.0, "train" if i % 5 else "test"))
    df = spark.createDataFrame(
        rows,
        "dataset_id long, model string, class_imbalance double, class_overlap double, noise double, "
        "irrelevant_features double, outlier double, balanced_accuracy double, split string",
    )
    terms = ops.fit_additive(df, bins=16, bags=2, max_rounds=300).cache()
    pdf = terms.toPandas()
    n_train = sum(1 for r in rows if r[-1] == "train")
    for _, g in pdf.groupby("feature"):
        assert g["weight"].sum() == n_train
        assert abs((g["weight"] * g["score"]).sum() / g["weight"].sum()) < 1e-9
        assert (g["lower"] <= g["upper"]).all()
    imp = ops.term_importance(ops.monotonize(terms)).toPandas()
    top = imp.sort_values("rank").iloc[0]
    assert top["feature"] == "class_overlap"


def test_regression_metrics_example(spark):
    df = spark.createDataFrame(
        [(1, "M", "test", 0.0, 1.0), (2, "M", "test", 1.0, 0.0), (3, "M", "test", 0.0, 2.0), (4, "M", "train", 0.5, 0.5)],
        "dataset_id long, model string, split string, balanced_accuracy double, prediction double",
    )
    r = ops.regression_metrics(df).collect()[0]
    assert r.mae == pytest.approx(4 / 3)
    assert r.mse == pytest.approx(2.0)
    assert r.rmse == pytest.approx(math.sqrt(2))
    assert (r.train_size, r.test_size) == (1, 3)
