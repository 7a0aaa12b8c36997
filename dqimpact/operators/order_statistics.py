"""Exact order statistics and quantiles of groups of any size.

A mergeable sketch brackets each wanted rank between two values of the group. One more pass counts what lies
below the bracket and keeps the few values inside, about half a percent of the group, among which the
rank is exact. So no task sorts a whole group or holds its distinct values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 1000


def order_statistics(rows: DataFrame, by: list[str], value: str, ranks: Callable[[Column], list[Column]]) -> DataFrame:
    """``by``, the count ``n`` of non-null values and ``stats``, the values at the ``ranks``.

    ``ranks`` gets the count of a group and returns ranks from 1. NULLs in ``by`` are a group like others.
    """
    values = rows.where(F.col(value).isNotNull()).select(F.struct(*by).alias("group"), F.col(value).cast("double").alias("v"))
    sketch = values.groupBy("group").agg(
        F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"),
        F.percentile_approx("v", [k / STEPS for k in range(STEPS + 1)], 10 * STEPS).alias("steps"),
    )
    wanted = ranks(F.col("n"))

    def bracket(rank: Column) -> Column:
        at = rank * STEPS / F.col("n")
        low, high = F.floor(at).cast("int") - 2, F.ceil(at).cast("int") + 4  # positions from 1, with room for the sketch's error
        return F.struct(
            rank.cast("long").alias("rank"),
            F.when(low < 1, F.col("low")).otherwise(F.try_element_at("steps", F.greatest(low, F.lit(1)))).alias("low"),
            F.when(high > STEPS + 1, F.col("high")).otherwise(F.try_element_at("steps", high)).alias("high"),
        )

    brackets = sketch.select("group", "n", F.array(*map(bracket, wanted)).alias("brackets"))
    placed = values.join(brackets, "group")
    below = placed.groupBy("group").agg(
        F.array(*[F.count_if(F.col("v") < F.col("brackets")[k]["low"]) for k in range(len(wanted))]).alias("below")
    )
    inside = placed.select("group", "v", F.posexplode("brackets").alias("k", "b")).where("v BETWEEN b.low AND b.high")
    inside = inside.groupBy("group", "k", "v").agg(F.count("*").alias("times"), F.first("b.rank").alias("rank"))
    upto = F.sum("times").over(Window.partitionBy("group", "k").orderBy("v"))
    counted = inside.withColumn("upto", upto).join(below, "group").withColumn("upto", F.col("upto") + F.col("below")[F.col("k")])
    found = counted.where("upto >= rank").groupBy("group", "k").agg(F.min("v").alias("v"))
    stats = found.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("k", "v"))).alias("found"))
    return stats.join(brackets, "group").select(
        *[F.col("group").getField(c).alias(c) for c in by], "n", F.transform("found", lambda f: f["v"]).alias("stats")
    )


def quantiles(rows: DataFrame, by: list[str], value: str, shares: list[float]) -> DataFrame:
    """``by``, ``n`` and ``q``: the quantiles at ``shares``, linearly interpolated as ``percentile`` does."""
    place = lambda n, share: (n - 1) * F.lit(float(share))
    found = order_statistics(
        rows, by, value, lambda n: [side(place(n, p)).cast("long") + 1 for p in shares for side in (F.floor, F.ceil)]
    )

    def between(k: int, share: float) -> Column:
        at, low, high = place(F.col("n"), share), F.col("stats")[2 * k], F.col("stats")[2 * k + 1]
        mixed = (F.ceil(at) - at) * low + (at - F.floor(at)) * high
        return F.when(low == high, low).otherwise(mixed)

    return found.select(*by, "n", F.array(*[between(k, p) for k, p in enumerate(shares)]).alias("q"))
