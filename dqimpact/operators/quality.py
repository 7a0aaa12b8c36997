"""Data-quality measures of each dataset's training split.

All per-feature measures start from one pre-aggregated table, ``value_counts``: the number of
training cells per ``(dataset_id, position, value, target)``. It is built by one partial
aggregate (map-side combine), so a dataset with many repeated values shuffles few rows, and every
later step (quartiles, bins, entropies, outlier counts) works on that compact table instead of
on the cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqimpact.functions.columns import entropy_term, exact_cube_root_floor, rank_bin
from dqimpact.operators.prepare import to_cells
from dqimpact.operators.scan import rows_before, running_sums, with_group_max


def training_rows(split_rows: DataFrame) -> DataFrame:
    return split_rows.where(F.col("split") == "train").drop("split")


def training_cells(train_rows: DataFrame) -> DataFrame:
    """``dataset_id, row_id, target, position, value`` of the training rows (names not carried)."""
    return to_cells(train_rows.select("dataset_id", "row_id", "target", "features")).drop(
        "feature"
    )


def dataset_names(rows: DataFrame) -> DataFrame:
    """``dataset_id, feature_names`` from each dataset's first row by ``row_id``."""
    return rows.groupBy("dataset_id").agg(
        F.min_by("feature_names", "row_id").alias("feature_names")
    )


def with_feature_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Adds ``feature``: the dataset's name at ``position`` (1-based)."""
    return df.join(names, "dataset_id", "left").withColumn(
        "feature", F.try_element_at("feature_names", F.col("position"))
    ).drop("feature_names")


def dataset_shape(train_rows: DataFrame) -> DataFrame:
    """``dataset_id, n_rows, n_features``: training rows and features array length."""
    return train_rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.size("features")).cast("int").alias("n_features"),
    )


def class_counts(train_rows: DataFrame) -> DataFrame:
    return train_rows.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("target") == 0).alias("n0"),
        F.count_if(F.col("target") == 1).alias("n1"),
    )


def class_imbalance(train_rows: DataFrame) -> DataFrame:
    """C2 = 1 - 1/IR with IR = (c-1)/c * sum n_i/(n-n_i); for two classes (n0-n1)^2/(n0^2+n1^2)."""
    c = class_counts(train_rows)
    n0 = F.col("n0").cast("double")
    n1 = F.col("n1").cast("double")
    return c.select(
        "dataset_id",
        F.try_divide((n0 - n1) * (n0 - n1), n0 * n0 + n1 * n1).alias("class_imbalance"),
    )


def value_counts(train_cells: DataFrame) -> DataFrame:
    """``dataset_id, position, value, target, cnt``: training cells per distinct value and class."""
    return train_cells.groupBy("dataset_id", "position", "value", "target").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def value_bins(vc: DataFrame, shape: DataFrame, bins: int | None = None) -> DataFrame:
    """Equal-frequency bin of every distinct (rounded) value of every feature.

    ``k = floor(cbrt(n))`` bins unless ``bins`` is given; ``r`` = training values strictly smaller
    than the value after rounding to 12 decimals; ``bin = max(0, floor((r k - 1)/(n - 1)))``.
    The running count is over distinct values of one feature, not over its cells, and a feature of
    a very large dataset is scanned in slices, so it is not sorted in one task. ``cnt1`` counts the
    value's cells of class 1.
    """
    vals = vc.select(
        "dataset_id", "position", F.round("value", 12).alias("v12"), "cnt",
        F.when(F.col("target") == 1, F.col("cnt")).otherwise(0).alias("cnt1"),
    )
    vals = running_sums(vals, ["dataset_id", "position"], "v12", {"cnt": "upto"}, keep=["cnt", "cnt1"])
    vals = vals.withColumn("smaller", F.col("upto") - F.col("cnt"))
    n = F.col("n_rows")
    k = F.lit(bins) if bins else exact_cube_root_floor(n)
    return vals.join(F.broadcast(shape.select("dataset_id", "n_rows")), "dataset_id").select(
        "dataset_id", "position", "v12", "cnt", "cnt1", rank_bin(F.col("smaller"), n, k).alias("bin")
    )


def discretize(train_cells: DataFrame, shape: DataFrame, bins: int | None = None) -> DataFrame:
    """Bin of every training cell: ``dataset_id, row_id, position, target, bin``."""
    cells = train_cells.select(
        "dataset_id", "row_id", "position", "target", F.round("value", 12).alias("v12")
    ).where(F.col("v12").isNotNull())
    ranked = rows_before(cells, ["dataset_id", "position"], "v12", "smaller")
    n = F.col("n_rows")
    k = F.lit(bins) if bins else exact_cube_root_floor(n)
    return ranked.join(F.broadcast(shape.select("dataset_id", "n_rows")), "dataset_id").select(
        "dataset_id", "row_id", "position", "target", rank_bin(F.col("smaller"), n, k).alias("bin")
    )


def feature_entropy(vc: DataFrame, counts: DataFrame, bins: int | None = None) -> DataFrame:
    """``dataset_id, position, h_feature, h_target, h_joint`` in bits, from value counts.

    ``counts`` is ``class_counts`` of the training rows (``n_rows, n0, n1``).
    """
    per_bin = value_bins(vc, counts, bins).groupBy("dataset_id", "position", "bin").agg(
        F.sum("cnt").alias("c"), F.sum("cnt1").alias("c1")
    )
    n = counts.select("dataset_id", F.col("n_rows").cast("double").alias("n"))
    per_bin = per_bin.join(F.broadcast(n), "dataset_id")
    per_class = entropy_term(F.col("c") - F.col("c1"), F.col("n")) + entropy_term(F.col("c1"), F.col("n"))
    per_feature = per_bin.groupBy("dataset_id", "position").agg(
        F.sum(per_class).alias("h_joint"), F.sum(entropy_term(F.col("c"), F.col("n"))).alias("h_feature")
    )
    target = counts.select(
        "dataset_id",
        (
            entropy_term(F.col("n0"), F.col("n_rows").cast("double"))
            + entropy_term(F.col("n1"), F.col("n_rows").cast("double"))
        ).alias("h_target"),
    )
    return per_feature.join(F.broadcast(target), "dataset_id").select(
        "dataset_id", "position", "h_feature", "h_target", "h_joint"
    )


def mutual_information(entropy: DataFrame) -> DataFrame:
    """``mi = max(0, H(X) + H(Y) - H(X, Y))`` per feature."""
    return entropy.select(
        "dataset_id",
        "position",
        F.greatest(
            F.lit(0.0), F.col("h_feature") + F.col("h_target") - F.col("h_joint")
        ).alias("mi"),
    )


def irrelevant_features(mi: DataFrame) -> DataFrame:
    """``1 - mean(mi)`` per dataset; constant features stay in the mean. Higher is worse."""
    return mi.groupBy("dataset_id").agg((1 - F.avg("mi")).alias("irrelevant_features"))


def noise_ratio(entropy: DataFrame) -> DataFrame:
    """Noise-to-signal ratio ``(sum H(X) - sum mi) / sum mi``; NULL when ``sum mi`` is 0."""
    mi = F.greatest(F.lit(0.0), F.col("h_feature") + F.col("h_target") - F.col("h_joint"))
    s = entropy.groupBy("dataset_id").agg(
        F.sum("h_feature").alias("s_h"), F.sum(mi).alias("s_mi")
    )
    return s.select(
        "dataset_id",
        F.when(F.col("s_mi") != 0, (F.col("s_h") - F.col("s_mi")) / F.col("s_mi")).alias(
            "noise_raw"
        ),
    )


def _interpolated(p: float) -> tuple[Column, Column]:
    """For a row of ``running_sums`` over a feature's distinct values (``value, cnt, upto, n,
    next``): whether it holds the lower rank of quantile ``p``, and the quantile it gives.

    Position ``(n-1)p`` between ranks ``floor`` and ``ceil``, interpolated as
    ``(ceil - pos) * lower + (pos - floor) * upper`` exactly as Spark's ``percentile`` (and
    NumPy's linear rule), so the quartiles are the same doubles.
    """
    pos = (F.col("n") - 1).cast("double") * F.lit(p)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    holds = (F.col("upto") - F.col("cnt") <= lo) & (lo < F.col("upto"))
    upper = F.when(hi < F.col("upto"), F.col("value")).otherwise(F.col("next"))
    q = F.when((hi == lo) | (upper == F.col("value")), F.col("value")).otherwise(
        (hi - pos) * F.col("value") + (pos - lo) * upper
    )
    return holds, q


def quartiles(vd: DataFrame) -> DataFrame:
    """``q``, the array of both interpolated quartiles, per dataset and feature.

    ``vd`` has the distinct values (``value``) of a feature with their counts ``cnt``. Quartiles
    interpolate at ``(n-1)p`` like NumPy and Spark's ``percentile``. They are read from the running
    counts of each feature's distinct values and picked by a grouped ``max`` with partial
    aggregation, so no task holds all distinct values of one very large feature.
    """
    ranked = running_sums(vd, ["dataset_id", "position"], "value", {"cnt": "upto"},
                          keep=["cnt"], totals={"cnt": "n"})
    (h1, q1), (h3, q3) = _interpolated(0.25), _interpolated(0.75)
    return ranked.groupBy("dataset_id", "position").agg(
        F.array(F.max(F.when(h1, q1)), F.max(F.when(h3, q3))).alias("q")
    )


def iqr_outliers(vc: DataFrame, k: float = 1.5) -> DataFrame:
    """Interpolated quartiles, Tukey fences and cells strictly outside, per dataset and feature.

    When q3 = q1 every other value is outside.
    """
    keys = ["dataset_id", "position"]
    ranked = running_sums(vc, keys, "value", {"cnt": "upto"}, keep=["cnt"], totals={"cnt": "n"})
    (h1, q1), (h3, q3) = _interpolated(0.25), _interpolated(0.75)
    fenced = with_group_max(ranked, keys, {"q1": F.when(h1, q1), "q3": F.when(h3, q3)}).withColumns(
        {
            "lower": F.col("q1") - k * (F.col("q3") - F.col("q1")),
            "upper": F.col("q3") + k * (F.col("q3") - F.col("q1")),
        }
    )
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    fences = ["q1", "q3", "lower", "upper"]
    return fenced.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in fences],
        F.sum(F.when(outside, F.col("cnt")).otherwise(0)).cast("long").alias("n_outliers"),
    )


def outlier_rate(outliers: DataFrame, shape: DataFrame) -> DataFrame:
    """Share of training cells outside their feature's fences."""
    s = outliers.groupBy("dataset_id").agg(F.sum("n_outliers").alias("n_out"))
    return s.join(shape, "dataset_id").select(
        "dataset_id",
        F.try_divide(
            F.col("n_out").cast("double"), F.col("n_rows") * F.col("n_features")
        ).alias("outlier"),
    )


def approx_iqr_outliers(train_cells: DataFrame, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """As ``iqr_outliers`` with quartiles from ``percentile_approx`` (no interpolation).

    For features too large for exact quartiles: the sketch has bounded memory per group and its
    rank error is at most ``n / accuracy``. Fences and counts follow exactly from the quartiles.
    """
    q = train_cells.groupBy("dataset_id", "position").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q")
    )
    fences = q.select(
        "dataset_id", "position", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")
    ).withColumns(
        {
            "lower": F.col("q1") - k * (F.col("q3") - F.col("q1")),
            "upper": F.col("q3") + k * (F.col("q3") - F.col("q1")),
        }
    )
    counted = (
        train_cells.join(
            fences.select("dataset_id", "position", "lower", "upper"), ["dataset_id", "position"]
        )
        .groupBy("dataset_id", "position")
        .agg(
            F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias(
                "n_outliers"
            )
        )
    )
    return fences.join(counted, ["dataset_id", "position"]).select(
        "dataset_id", "position", "q1", "q3", "lower", "upper", "n_outliers"
    )
