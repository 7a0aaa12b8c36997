"""The quality table stays current when rows come later in a period that was already processed."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from dqimpact.plans import profiling
from dqimpact.session import new_output_dir

SCHEMA = (
    "row_id long, dataset_id long, target int, features array<double>, feature_names array<string>, loaded_at timestamp"
)


def _pool(spark, dataset_id, day):
    """Made-up dataset of 30 modules with three metrics."""
    draw = random.Random(dataset_id)
    rows = [
        (dataset_id * 100 + n, dataset_id, n % 2, [float(draw.randint(0, 9)) for _ in range(3)], ["a", "b", "c"],
         dt.datetime(2024, 1, day))
        for n in range(30)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_second_load_in_the_same_month_is_processed(spark):
    state = new_output_dir(spark, "refresh")
    early = _pool(spark, 1, 5)
    assert [r["dataset_id"] for r in profiling.refresh_quality(spark, early, state).collect()] == [1]
    both = early.union(_pool(spark, 2, 20))
    assert {r["dataset_id"] for r in profiling.refresh_quality(spark, both, state).collect()} == {1, 2}
