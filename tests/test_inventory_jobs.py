"""Pool inventory and catalogue jobs against reference SQL; approximate counts within bounds."""

from __future__ import annotations

import pytest
from oracle import duckdb_frame
from dqimpact.plans import inventory_sql, pool


def test_feature_quartiles_do_not_gather_a_feature_in_one_task(spark, odd):
    plan = pool.feature_summary_stats(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "stddev_samp(" in plan and "percentile(" not in plan


def test_approx_distinct_vectors_within_five_percent(spark, odd):
    got = pool.approx_distinct_vectors(spark, odd).toPandas().set_index("dataset_id")
    want = duckdb_frame(
        "WITH " + inventory_sql._ROWS.strip()
        + " SELECT dataset_id, count(*) AS n, count(DISTINCT features) AS d FROM rows GROUP BY dataset_id",
        odd,
    ).set_index("dataset_id")
    assert set(got.index) == set(want.index)
    for ds, row in want.iterrows():
        assert got.loc[ds, "n_rows"] == row["n"]
        assert abs(got.loc[ds, "n_distinct_approx"] - row["d"]) <= 0.05 * row["d"]
