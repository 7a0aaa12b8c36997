"""Run-log jobs against their reference SQL, on the regular and the dirty tables."""

from __future__ import annotations

import pytest
from oracle import assert_same, duckdb_frame
from dqimpact.plans import runlogs, runlogs_sql

CASES = [
    ("score_table_wide", runlogs.score_table_wide, runlogs_sql.SCORE_TABLE_WIDE_SQL, ["dataset_id"]),
    ("run_summary", runlogs.run_summary, runlogs_sql.RUN_SUMMARY_SQL, ["model"]),
    ("performance_summary", runlogs.performance_summary, runlogs_sql.PERFORMANCE_SUMMARY_SQL, ["algorithm"]),
    ("compare_classifiers", runlogs.compare_classifiers, runlogs_sql.COMPARE_CLASSIFIERS_SQL, ["model"]),
    ("merge_run_logs", runlogs.merge_run_logs, runlogs_sql.MERGE_RUN_LOGS_SQL, ["dataset_id"]),
    ("minmax_normalize", runlogs.minmax_normalize, runlogs_sql.MINMAX_NORMALIZE_SQL, ["run_id", "dataset_id"]),
    ("quality_summary_stats", runlogs.quality_summary_stats, runlogs_sql.QUALITY_SUMMARY_STATS_SQL, ["quality_issue"]),
    ("issue_cooccurrence", runlogs.issue_cooccurrence, runlogs_sql.ISSUE_COOCCURRENCE_SQL, ["issue_a", "issue_b"]),
    ("quality_box_stats", runlogs.quality_box_stats, runlogs_sql.QUALITY_BOX_STATS_SQL, ["issue"]),
    ("scores_by_family", runlogs.scores_by_family, runlogs_sql.SCORES_BY_FAMILY_SQL, ["family", "model"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_runlog_job_matches_sql(spark, sf001, name, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key, rel=1e-9, abs_=1e-12)


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_runlog_job_matches_sql_on_dirty_tables(spark, odd, name, job, sql, key):
    assert_same(job(spark, odd), sql, odd, key, rel=1e-9, abs_=1e-12)


def test_approx_score_quantiles_within_rank_bound(spark, sf001):
    got = runlogs.approx_score_quantiles(spark, sf001).toPandas().set_index("model")
    scores = duckdb_frame(
        "WITH " + runlogs_sql._LOG_STEPS.strip() + " SELECT model, balanced_accuracy FROM scores_long",
        sf001,
    )
    for model, grp in scores.groupby("model"):
        vals = sorted(grp["balanced_accuracy"])
        n = len(vals)
        assert got.loc[model, "n"] == n
        bound = max(1, 0.01 * n)
        for col, p in [("q25", 0.25), ("median", 0.5), ("q75", 0.75)]:
            v = got.loc[model, col]
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks, (model, col, v)
            assert min(abs(r - (n - 1) * p) for r in ranks) <= bound
