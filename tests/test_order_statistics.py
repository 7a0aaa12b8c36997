"""Exact quantiles against Spark's own and a plain sort, on groups made up here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dqimpact.operators.order_statistics import order_statistics, quantiles


def test_quantiles_equal_percentile(spark):
    draw, rows = random.Random(9), []
    for group, size in ((None, 1), ("b", 2), ("c", 3), ("d", 7), ("e", 50), ("f", 30_000)):
        rows += [(group, draw.choice([draw.gauss(0, 1), float(draw.randrange(4))])) for _ in range(size)]
    rows += [("f", None), ("g", None)]
    table = spark.createDataFrame(rows, "g string, x double").repartition(5)
    shares = [0.0, 0.25, 1 / 3, 0.5, 0.75, 1.0]
    got = {r["g"]: (r["n"], r["q"]) for r in quantiles(table, ["g"], "x", shares).collect()}
    plain = table.where("x IS NOT NULL").groupBy("g").agg(F.count("x"), F.percentile("x", F.array(*map(F.lit, shares))))
    assert got == {r[0]: (r[1], r[2]) for r in plain.collect()}


def test_order_statistics_take_any_rank(spark):
    values = random.Random(2).choices(range(3000), k=9_000)
    table = spark.createDataFrame([(1, float(v)) for v in values], "g long, x double")
    ranks = [1, 2, 17, 4_500, 8_999, 9_000]
    got = order_statistics(table, ["g"], "x", lambda n: [F.lit(r) for r in ranks]).first()
    assert got["n"] == 9_000 and got["stats"] == [float(sorted(values)[r - 1]) for r in ranks]
