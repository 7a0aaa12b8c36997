"""Running sums over ordered groups that may be far too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values of a group that one task sorts, and the share of them that places the cuts.
SLICE_VALUES = 1_000_000
CUT_SHARE = 128


def _cuts(df: DataFrame, keys: list[str], order: str, slice_values: int) -> DataFrame:
    """``_cuts``, ascending ``order`` values that cut a group into slices; large groups only.

    The values are chosen by their hash, so a repeated task finds the same cuts.
    """
    share = min(CUT_SHARE, slice_values)
    chosen = df.where(F.pmod(F.xxhash64(*keys, order), F.lit(share)) == 0)
    step = slice_values // share
    values = chosen.groupBy(*keys).agg(F.array_sort(F.collect_set(order)).alias("_values"))
    return values.where(F.size("_values") > step).select(
        *keys, F.filter("_values", lambda _, i: i % step == step - 1).alias("_cuts")
    )


def in_slices(df: DataFrame, keys: list[str], order: str, slice_values: int = SLICE_VALUES) -> DataFrame:
    """Adds ``slice``, the rank of the row's slice in its group (0 in groups of one slice), and ``sliced``."""
    cuts = F.broadcast(_cuts(df, keys, order, slice_values))
    earlier_cuts = F.size(F.filter("_cuts", lambda c: c < F.col(order)))
    return df.join(cuts, keys, "left").select(
        *df.columns, F.col("_cuts").isNotNull().alias("sliced"),
        F.when(F.col("_cuts").isNotNull(), earlier_cuts).otherwise(0).alias("slice"),
    )


def rows_before(df: DataFrame, keys: list[str], order: str, out: str, slice_values: int = SLICE_VALUES) -> DataFrame:
    """Adds ``out``, the number of rows of the ``keys`` group with a smaller ``order``.

    The rows are exchanged once and ranked within slices of their group, as in ``running_sums``.
    """
    placed = in_slices(df, keys, order, slice_values)
    sizes = placed.where("sliced").groupBy(*keys, "slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "slice", F.sum("_n").over(before).alias("_off"))
    rank = F.rank().over(Window.partitionBy(*keys, "slice").orderBy(order))
    return placed.withColumn("_rank", rank).join(F.broadcast(offsets), [*keys, "slice"], "left").select(
        *df.columns, (F.col("_rank") - 1 + F.coalesce("_off", F.lit(0))).alias(out)
    )


def running_sums(df: DataFrame, keys: list[str], order: str, sums: dict[str, str],
                 keep: list[str] | None = None, totals: dict[str, str] | None = None,
                 slice_values: int = SLICE_VALUES) -> DataFrame:
    """One row per ``order`` value of each ``keys`` group: running sums ``sums[c] = sum(c)`` in its
    order, and ``next``, the following value of the group (NULL on the last row), with the sums of
    the columns ``keep`` over the value's rows and, for each ``totals[c]``, the sum of ``c`` over the
    whole group. Rows also carry ``slice`` (0 in groups of one slice) and ``sliced``.

    A window partitioned by ``keys`` would sort a whole group in one task, and a dataset holding
    a third of the pool has one group per feature with every distinct value.
    Groups of more than about ``slice_values`` values are therefore cut into slices of that size.
    The rows are exchanged once, by group and slice, and all sums are local to a slice; the totals of
    the earlier slices (one row per slice of a large group) are added as offsets.
    """
    keep = keep or []
    totals = totals or {}
    used = list(dict.fromkeys([*sums, *keep, *totals]))
    placed = in_slices(df.select(*keys, order, *used), keys, order, slice_values)
    part = [*keys, "slice", "sliced"]
    values = placed.repartition(*keys, "slice").groupBy(*part, order).agg(*[F.sum(c).alias(c) for c in used])
    per_slice = placed.where("sliced").groupBy(*part).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in used], F.min(order).alias("_first")
    )
    by_slice = Window.partitionBy(*keys).orderBy("slice")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *keys, "slice",
        *[F.sum(f"_tot_{c}").over(before).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_tot_{c}").over(Window.partitionBy(*keys)).alias(f"_all_{c}") for c in totals],
        F.lead("_first").over(by_slice).alias("_next_first"),
    )
    whole = Window.partitionBy(*keys, "slice")
    local = whole.orderBy(order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = values.select(
        *part, order, *keep,
        *[F.sum(c).over(upto).alias(f"_run_{c}") for c in sums],
        *[F.sum(c).over(whole).alias(f"_tot_{c}") for c in totals],
        F.lead(order).over(local).alias("_next"),
    )
    return scanned.join(F.broadcast(offsets), [*keys, "slice"], "left").select(
        *part, order, *keep,
        *[(F.col(f"_run_{c}") + F.coalesce(f"_off_{c}", F.lit(0))).alias(out) for c, out in sums.items()],
        *[F.coalesce(f"_all_{c}", f"_tot_{c}").alias(out) for c, out in totals.items()],
        F.coalesce("_next", "_next_first").alias("next"),
    )


def with_group_max(scanned: DataFrame, keys: list[str], columns: dict[str, Column]) -> DataFrame:
    """Rows of ``running_sums`` with the maximum of each of ``columns`` over the whole group.

    Only large groups need more than their own slice.
    """
    slice_w = Window.partitionBy(*keys, "slice")
    large = scanned.where("sliced").groupBy(*keys).agg(*[F.max(c).alias(f"_all_{n}") for n, c in columns.items()])
    local = scanned.withColumns({f"_own_{n}": F.max(c).over(slice_w) for n, c in columns.items()})
    joined = local.join(F.broadcast(large), keys, "left")
    return joined.select(*scanned.columns, *[F.coalesce(f"_all_{n}", f"_own_{n}").alias(n) for n in columns])
