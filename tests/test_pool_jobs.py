"""Pool jobs against their reference SQL, on the regular and the dirty tables."""

from __future__ import annotations

import pytest
from oracle import assert_same

from dqimpact.plans import pool, pool_sql

CASES = [
    ("validate_pool", pool.validate_pool, pool_sql.VALIDATE_POOL_SQL, ["dataset_id"]),
    ("stratified_split", pool.stratified_split, pool_sql.STRATIFIED_SPLIT_SQL, ["row_id"]),
    ("to_cells", pool.to_cells, pool_sql.TO_CELLS_SQL, ["row_id", "position"]),
    ("dataset_shape", pool.dataset_shape, pool_sql.DATASET_SHAPE_SQL, ["dataset_id"]),
    ("class_imbalance", pool.class_imbalance, pool_sql.CLASS_IMBALANCE_SQL, ["dataset_id"]),
    ("discretize", pool.discretize, pool_sql.DISCRETIZE_SQL, ["row_id", "position"]),
    ("feature_entropy", pool.feature_entropy, pool_sql.FEATURE_ENTROPY_SQL, ["dataset_id", "position"]),
    ("mutual_information", pool.mutual_information, pool_sql.MUTUAL_INFORMATION_SQL, ["dataset_id", "position"]),
    ("irrelevant_features", pool.irrelevant_features, pool_sql.IRRELEVANT_FEATURES_SQL, ["dataset_id"]),
    ("noise_ratio", pool.noise_ratio, pool_sql.NOISE_RATIO_SQL, ["dataset_id"]),
    ("iqr_outliers", pool.iqr_outliers, pool_sql.IQR_OUTLIERS_SQL, ["dataset_id", "position"]),
    ("outlier_rate", pool.outlier_rate, pool_sql.OUTLIER_RATE_SQL, ["dataset_id"]),
    ("gaussian_nb", pool.gaussian_nb, pool_sql.GAUSSIAN_NB_SQL, ["row_id"]),
    ("naive_bayes_benchmark", pool.naive_bayes_benchmark, pool_sql.NAIVE_BAYES_BENCHMARK_SQL, ["dataset_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_pool_job_matches_sql(spark, sf001, name, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("name,job,sql,key", CASES[:5] + CASES[11:12], ids=[c[0] for c in CASES[:5] + CASES[11:12]])
def test_pool_job_matches_sql_on_dirty_tables(spark, odd, name, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key, rel=1e-7, abs_=1e-9)
