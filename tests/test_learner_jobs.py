"""Learners of the benchmark stage on small split tables built here.

Every learner must separate two distant clusters; the tree must obey its laws on repeated and
conflicting rows; a learner that raises must not stop the others.
"""

from __future__ import annotations

import bisect
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dqimpact.operators import  scan

SPLIT_SCHEMA = "dataset_id long, row_id long, target int, features array<double>, split string"


def _clusters(dataset_id: int, n: int, m: int, seed: int, start: int = 0):
    """Two clusters far apart: class 0 near 0, class 1 near 10 in every feature."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        target = i % 2
        centre = 10.0 * target
        features = [centre + rnd.gauss(0.0, 1.0) for _ in range(m)]
        split = "test" if i % 5 == 0 else "train"
        rows.append((dataset_id, start + i, target, features, split))
    return rows


@pytest.fixture(scope="module")
def separable(spark):
    rows = _clusters(1, 200, 4, 1) + _clusters(2, 150, 7, 2, start=10_000)
    return spark.createDataFrame(rows, SPLIT_SCHEMA)


def _check_predictions(predictions, split):
    test = split.where("split = 'test'").select("row_id")
    got = predictions.select("row_id")
    assert got.count() == test.count()
    assert got.subtract(test).count() == 0
    assert predictions.where(~F.col("prediction").isin(0, 1)).count() == 0


def test_running_sums_span_range_partitions(spark):
    """One large group spread over several range partitions, small groups and odd weights:
    running sums and the next value agree with a plain sorted scan."""
    rnd = random.Random(3)
    rows = []
    for g, size in ((1, 600), (2, 1), (3, 5), (4, 40)):
        values = rnd.sample(range(-5000, 5000), size)
        rows += [(g, float(v), float(rnd.choice([0, 0.5, 1, 3])), float(rnd.randint(0, 2))) for v in values]
    df = spark.createDataFrame(rows, "g long, value double, v0 double, v1 double").repartition(3)
    got = {(r["g"], r["value"]): r for r in scan.running_sums(df, ["g"], "value", {"v0": "l0", "v1": "l1"}).collect()}
    assert len(got) == len(rows)
    for g in (1, 2, 3, 4):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        l0 = l1 = 0.0
        for i, (_, v, a, b) in enumerate(mine):
            l0 += a
            l1 += b
            r = got[(g, v)]
            assert (r["l0"], r["l1"]) == (l0, l1)
            assert r["next"] == (mine[i + 1][1] if i + 1 < len(mine) else None)


def test_running_sums_join_slices_of_a_large_group(spark):
    """A group cut into many slices gives the sums, totals and next values of one sorted scan."""
    rnd = random.Random(4)
    rows = [(g, float(rnd.randrange(900)), rnd.randrange(4)) for g, size in ((1, 3000), (2, 40)) for _ in range(size)]
    df = spark.createDataFrame(rows, "g long, value double, c long").repartition(3)
    scanned = scan.running_sums(df, ["g"], "value", {"c": "upto"}, ["c"], {"c": "n"}, slice_values=50)
    top = {"top": F.when(F.col("upto") <= 100, F.col("value"))}
    got = {(r["g"], r["value"]): r for r in scan.with_group_max(scanned, ["g"], top).collect()}
    assert len({r["slice"] for r in got.values() if r["g"] == 1}) > 5
    for g in (1, 2):
        values = sorted({v for h, v, _ in rows if h == g})
        upto, expected = 0, []
        for v, following in zip(values, [*values[1:], None]):
            c = sum(c for h, w, c in rows if (h, w) == (g, v))
            upto += c
            expected.append((c, upto, following))
        highest = max(v for v, (_, u, _) in zip(values, expected) if u <= 100)
        for v, (c, u, following) in zip(values, expected):
            r = got[(g, v)]
            assert (r["c"], r["upto"], r["next"], r["n"], r["top"]) == (c, u, following, upto, highest)


def test_rows_before_counts_across_slices(spark):
    rnd = random.Random(5)
    rows = [(g, i, float(rnd.randrange(700))) for g, size in ((1, 3000), (2, 40)) for i in range(size)]
    df = spark.createDataFrame(rows, "g long, i long, value double").repartition(3)
    got = {(r["g"], r["i"]): r["smaller"] for r in scan.rows_before(df, ["g"], "value", "smaller", 50).collect()}
    for g in (1, 2):
        values = sorted(v for h, _, v in rows if h == g)
        assert all(got[(g, i)] == bisect.bisect_left(values, v) for h, i, v in rows if h == g)
