"""Preparing the pool: removing re-delivered copies, validating datasets, splitting, long views.

The pool holds many datasets of different widths in one table, keyed by ``dataset_id``. Every
operator here treats the dataset as a grouping key, so one plan serves the whole pool, and none
gathers a whole dataset into one task: a dataset may hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqimpact.functions.columns import SEED, hash_order

POOL_COLUMNS = ["row_id", "dataset_id", "target", "features", "feature_names", "loaded_at"]

# Reasons a dataset cannot be used, in the order they are tested.
INVALID_REASONS = ["no_label", "bad_label", "bad_cell", "ragged", "one_class", "small_class"]


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """One row per ``row_id``: all columns from the copy with the earliest ``loaded_at``.

    Copies normally agree in everything but ``loaded_at``; when they do not, the earliest copy
    wins and equal load times are broken by the other columns in order, so the choice is the same
    in every job. Rows with different ids are never merged, even when otherwise identical. This is
    one partial aggregate keyed by ``row_id``, which spreads evenly however skewed datasets are.
    Without ``loaded_at`` any copy is taken.
    """
    others = [c for c in rows.columns if c not in ("row_id", "loaded_at")]
    if "loaded_at" in rows.columns:
        first = F.min(F.struct("loaded_at", *others)).alias("_first")
        out = rows.groupBy("row_id").agg(first).select("row_id", "_first.*")
    else:
        out = rows.groupBy("row_id").agg(*[F.any_value(c).alias(c) for c in others])
    return out.select(*rows.columns)


def has_bad_cell(features: str = "features") -> Column:
    return F.exists(F.col(features), lambda x: x.isNull() | F.isnan(x))


def name_ranges(rows: DataFrame) -> DataFrame:
    """Smallest and largest ``feature_names`` list per dataset; they differ when rows disagree.

    Copies of a row share their names, so this runs on the raw rows without removing copies.
    """
    return rows.groupBy("dataset_id").agg(
        F.min("feature_names").alias("min_names"), F.max("feature_names").alias("max_names")
    )


def dataset_checks(rows: DataFrame) -> DataFrame:
    """Per dataset the counts that decide whether it is usable (one partial aggregate)."""
    t = F.col("target")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t.isNull()).alias("n_null_target"),
        F.count_if(t.isNotNull() & ~t.isin(0, 1)).alias("n_bad_target"),
        F.count_if(has_bad_cell()).alias("n_bad_rows"),
        F.min(F.size("features")).alias("min_width"),
        F.max(F.size("features")).alias("max_width"),
        F.count_if(t == 0).alias("n0"),
        F.count_if(t == 1).alias("n1"),
    ]
    if "feature_names" in rows.columns:
        aggs += [F.min("feature_names").alias("min_names"), F.max("feature_names").alias("max_names")]
    return rows.groupBy("dataset_id").agg(*aggs)


def validate_pool(rows: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """``dataset_id, ok, reason, n_rows, n0, n1`` for deduplicated pool rows.

    A dataset is unusable when some label is missing (``no_label``) or not 0/1 (``bad_label``),
    some feature value is NULL or NaN (``bad_cell``), rows differ in width or feature names
    (``ragged``), it has one class only (``one_class``) or a class of fewer than two rows
    (``small_class``, too small to split). The first reason that holds is reported.

    ``rows`` need not carry ``feature_names`` when ``names`` (``name_ranges`` of the raw rows)
    is given, which keeps the name lists out of the copy-removing shuffle.
    """
    c = dataset_checks(rows)
    if names is not None:
        c = c.join(names, "dataset_id", "left")
    reason = (
        F.when(F.col("n_null_target") > 0, "no_label")
        .when(F.col("n_bad_target") > 0, "bad_label")
        .when(F.col("n_bad_rows") > 0, "bad_cell")
        .when(
            (F.col("min_width") != F.col("max_width"))
            | (F.col("min_names") != F.col("max_names")),
            "ragged",
        )
        .when((F.col("n0") == 0) | (F.col("n1") == 0), "one_class")
        .when(F.least("n0", "n1") < 2, "small_class")
    )
    return c.select(
        "dataset_id",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        "n_rows",
        "n0",
        "n1",
    )


def valid_rows(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """Rows of usable datasets only (a semi join on the small per-dataset table)."""
    return rows.join(F.broadcast(checks.where("ok").select("dataset_id")), "dataset_id", "left_semi")


def take_first(
    df: DataFrame,
    group_cols: list[str],
    order_hash: Column,
    tiebreak: str,
    quota: DataFrame,
    quota_col: str,
    flag: str,
    bucket_digits: int = 4,
) -> DataFrame:
    """Flag the first ``quota`` rows of each group in ``(order_hash, tiebreak)`` order.

    Sorting a whole group would put a large group into one task. Instead rows are bucketed by
    the leading hex digits of the hash; cumulative bucket counts (a small table) locate the
    bucket that holds the cut, and only that bucket's rows are exchanged and ranked. Its
    size is the group's size divided by ``16**bucket_digits``; all other rows stay in place.

    ``quota`` has one row per group with ``quota_col``; groups without a row take no rows.
    """
    h = "_order_hash"
    b = "_bucket"
    keyed = df.withColumn(h, order_hash).withColumn(b, F.substring(h, 1, bucket_digits))
    counts = keyed.groupBy(*group_cols, b).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum", F.sum("_n").over(w))
    cut = (
        counts.join(quota.select(*group_cols, F.col(quota_col).alias("_k")), group_cols)
        .where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
        .select(
            *group_cols,
            F.col(b).alias("_cut_bucket"),
            (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_k_in_bucket"),
        )
    )
    placed = keyed.join(F.broadcast(cut), group_cols, "left")
    at_cut = F.coalesce(F.col(b) == F.col("_cut_bucket"), F.lit(False))
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(h, tiebreak))
    clear = placed.where(~at_cut).withColumn(flag, F.coalesce(F.col(b) < F.col("_cut_bucket"), F.lit(False)))
    ranked = placed.where(at_cut).withColumn(flag, rank <= F.col("_k_in_bucket"))
    return clear.unionByName(ranked).drop(h, b, "_cut_bucket", "_k_in_bucket")


def holdout_size(n: Column, share: float = 0.2) -> Column:
    """ceil(share * n), in integer arithmetic for the default share of 0.2."""
    if abs(share - 0.2) < 1e-15:
        return F.floor((n + 4) / 5).cast("long")
    return F.ceil(F.lit(share) * n).cast("long")


def class_quotas(checks: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Training places per ``(dataset_id, target)``.

    Test size is ``ceil(0.2 n)`` and train size ``t = n - test``. Class ``c`` gets
    ``floor(n_c t / n)`` places; the remaining place (at most one with two classes) goes to the
    class with the larger remainder, ties to class 0.
    """
    n = F.col("n_rows")
    t = n - holdout_size(n, test_share)
    d = checks.where("ok").select("dataset_id", "n_rows", "n0", "n1", t.alias("t"))
    base0 = F.floor(F.col("n0") * F.col("t") / F.col("n_rows")).cast("long")
    base1 = F.floor(F.col("n1") * F.col("t") / F.col("n_rows")).cast("long")
    rem0 = F.col("n0") * F.col("t") - base0 * F.col("n_rows")
    rem1 = F.col("n1") * F.col("t") - base1 * F.col("n_rows")
    extra = F.col("t") - base0 - base1
    q0 = base0 + F.when((extra > 0) & (rem0 >= rem1), 1).otherwise(0)
    q1 = base1 + F.when((extra > 0) & (rem0 < rem1), 1).otherwise(0)
    q1 = q1 + F.when(extra > 1, extra - 1).otherwise(0)
    return d.select(
        "dataset_id",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("target"), q0.alias("train_places")),
                F.struct(F.lit(1).alias("target"), q1.alias("train_places")),
            )
        ),
    )


def stratified_split(
    rows: DataFrame, checks: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Class-preserving split of every usable dataset: adds ``split`` ("train"/"test").

    Within a class rows are ordered by the MD5 of ``"<seed>:<dataset_id>:<row_id>"`` then by
    ``row_id``, and the first quota rows train. Counts and membership are exact and repeatable.
    """
    usable = valid_rows(rows, checks)
    quotas = class_quotas(checks, test_share)
    flagged = take_first(
        usable,
        ["dataset_id", "target"],
        hash_order("dataset_id", "row_id", seed=seed),
        "row_id",
        quotas,
        "train_places",
        "_train",
    )
    return flagged.withColumn(
        "split", F.when(F.col("_train"), "train").otherwise("test")
    ).drop("_train")


def to_cells(rows: DataFrame) -> DataFrame:
    """Long view: one row per feature element with ``position`` (1-based), ``feature``, ``value``.

    NaN becomes NULL. Other columns of ``rows`` except the arrays are carried along.
    """
    keep = [c for c in rows.columns if c not in ("features", "feature_names")]
    has_names = "feature_names" in rows.columns

    def cell(x: Column, i: Column) -> Column:
        name = (
            F.try_element_at(F.col("feature_names"), i + 1)
            if has_names
            else F.lit(None).cast("string")
        )
        return F.struct(
            (i + 1).alias("position"),
            name.alias("feature"),
            F.when(~F.isnan(x), x).alias("value"),
        )

    return rows.select(*keep, F.inline(F.transform("features", cell)))


def minmax_normalize(df: DataFrame, col: str, out: str) -> DataFrame:
    """``(x - min) / (max - min)`` over all rows of ``df``; NULL when x is NULL or max = min.

    The one-row extremes table is joined to every row, so no value passes through the driver.
    """
    ext = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    scaled = F.when(
        F.col(col).isNotNull() & (F.col("_hi") != F.col("_lo")),
        (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")),
    )
    # The extremes table has exactly one row, so broadcasting it is bounded.
    return df.crossJoin(F.broadcast(ext)).withColumn(out, scaled).drop("_lo", "_hi")


def count_smaller(df: DataFrame, by: list[str], value: str, out: str = "smaller",
                  decimals: int = 12) -> DataFrame:
    """Adds ``out``: the number of rows of the same group whose value (rounded to ``decimals``)
    is strictly smaller. NULL values get NULL.

    The running count is a window over the group's distinct values with their counts, joined
    back, so ties collapse before any sorting.
    """
    r = f"_{value}_r"
    keyed = df.withColumn(r, F.round(F.col(value), decimals))
    counts = keyed.where(F.col(r).isNotNull()).groupBy(*by, r).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by).orderBy(r).rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn(out, F.sum("_c").over(w) - F.col("_c")).drop("_c")
    return keyed.join(counts, [*by, r], "left").drop(r)
