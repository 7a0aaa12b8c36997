"""Operators over the logs of earlier profiling and benchmark runs.

``quality_log`` holds one row per run and dataset; ``score_log`` one row per run, dataset and
model. Both carry re-sent copies. "Latest" always means the greatest ``run_id``, never arrival
order, so results do not depend on when copies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqimpact.functions.columns import MEASURES, MODELS, SCORE_PREFIX, nan_to_null, normalize_model


def clean_quality_log(quality_log: DataFrame) -> DataFrame:
    """Exact copies counted once, NaN measures as NULL."""
    return quality_log.dropDuplicates().select(
        "run_id", "dataset_id", *[nan_to_null(m).alias(m) for m in MEASURES], "recorded_at"
    )


def latest_quality(quality_log: DataFrame) -> DataFrame:
    """Per dataset the row of the greatest ``run_id`` (one partial aggregate, no window)."""
    q = quality_log.select(
        "dataset_id",
        F.struct("run_id", *[nan_to_null(m).alias(m) for m in MEASURES], "recorded_at").alias("r"),
    )
    latest = q.groupBy("dataset_id").agg(F.max_by("r", "r.run_id").alias("r"))
    return latest.select("dataset_id", "r.run_id", *[f"r.{m}" for m in MEASURES], "r.recorded_at")


def normalized_scores(score_log: DataFrame) -> DataFrame:
    """score_log with model names normalised and unknown models dropped."""
    return score_log.withColumn("model", normalize_model("model")).where(F.col("model").isNotNull())


def latest_scores(score_log: DataFrame) -> DataFrame:
    """``dataset_id, model, run_id, balanced_accuracy, error`` of the greatest run per pair.

    Copies within a run agree, so the maximum of ``(run_id, ...)`` as a struct picks the latest
    run deterministically with map-side partial aggregation.
    """
    s = normalized_scores(score_log)
    latest = s.groupBy("dataset_id", "model").agg(
        F.max(F.struct("run_id", "balanced_accuracy", "error")).alias("r")
    )
    return latest.select("dataset_id", "model", "r.run_id", "r.balanced_accuracy", "r.error")


def score_table_wide(score_log: DataFrame) -> DataFrame:
    """One row per dataset of score_log with a ``balanced_acc_<model>`` column per model.

    Datasets whose rows all name unknown models still get a row of NULLs.
    """
    s = score_log.withColumn("model", normalize_model("model"))
    aggs = [
        F.max(
            F.when(F.col("model") == m, F.struct("run_id", "balanced_accuracy"))
        ).alias(f"_{m}")
        for m in MODELS
    ]
    wide = s.groupBy("dataset_id").agg(*aggs)
    return wide.select(
        "dataset_id",
        *[F.col(f"_{m}.balanced_accuracy").alias(SCORE_PREFIX + m.lower()) for m in MODELS],
    )


def wide_to_long(wide: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """``dataset_id, model, balanced_accuracy`` for the non-null score columns."""
    id_cols = id_cols or ["dataset_id"]
    score_cols = [c for c in wide.columns if c.startswith(SCORE_PREFIX)]
    long = wide.unpivot(id_cols, score_cols, "model", "balanced_accuracy")
    return long.where(F.col("balanced_accuracy").isNotNull()).withColumn(
        "model", F.upper(F.substring("model", len(SCORE_PREFIX) + 1, 100))
    )


def run_summary(score_log: DataFrame) -> DataFrame:
    """Datasets, runs, successes, failures and success rate per model and overall ("ALL").

    A run is a distinct ``(run_id, dataset_id, model)``; copies count once.
    """
    runs = (
        normalized_scores(score_log)
        .groupBy("run_id", "dataset_id", "model")
        .agg(F.max(F.col("balanced_accuracy").isNotNull()).alias("ok"))
    )
    s = runs.rollup("model").agg(
        F.count_distinct("dataset_id").alias("n_datasets"),
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if("ok").alias("n_success"),
        F.grouping("model").alias("_total"),
    )
    return s.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("model")).alias("model"),
        "n_datasets",
        "n_runs",
        "n_success",
        (F.col("n_runs") - F.col("n_success")).alias("n_failed"),
        (F.col("n_success") / F.col("n_runs")).alias("success_rate"),
    )


def merge_run_logs(quality_log: DataFrame, score_log: DataFrame) -> DataFrame:
    """Latest quality row per dataset joined with the scores of that same run, one column per model.

    A dataset whose latest quality run has no score row is left out (inner join).
    """
    q = latest_quality(quality_log).drop("recorded_at")
    s = normalized_scores(score_log).select(
        "run_id", "dataset_id", "model", "balanced_accuracy"
    )
    per_run = s.join(q.select("run_id", "dataset_id"), ["run_id", "dataset_id"], "left_semi")
    wide = per_run.groupBy("dataset_id").agg(
        *[
            F.max(F.when(F.col("model") == m, F.col("balanced_accuracy"))).alias(
                SCORE_PREFIX + m.lower()
            )
            for m in MODELS
        ]
    )
    return q.drop("run_id").join(wide, "dataset_id", "inner")


def scores_by_family(wide: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean, min and max current score per metric family and model ("unknown" family if none)."""
    long = wide_to_long(wide)
    fam = catalog.select("dataset_id", "family")
    j = long.join(fam, "dataset_id", "left").withColumn(
        "family", F.coalesce(F.col("family"), F.lit("unknown"))
    )
    return j.groupBy("family", "model").agg(
        F.count_distinct("dataset_id").alias("n_datasets"),
        F.avg("balanced_accuracy").alias("mean_balanced_accuracy"),
        F.min("balanced_accuracy").alias("min"),
        F.max("balanced_accuracy").alias("max"),
    )


def compare_classifiers(wide: DataFrame) -> DataFrame:
    """Which model does best across datasets, and Friedman's test of whether they differ by chance.

    Only datasets with a score of every model count. Models are ranked within each dataset, 1 for the highest
    score; equal scores share the mean of their ranks. One row per model; the test is the same on all. It is
    NULL where all ranks are ties, and the mean rank where no dataset counts.
    """
    scores = {m: nan_to_null(SCORE_PREFIX + m.lower()) for m in MODELS}
    complete = wide.select(*[s.alias(m) for m, s in scores.items()]).dropna()
    higher = {m: sum((F.col(o) > F.col(m)).cast("double") for o in MODELS if o != m) for m in MODELS}
    equal = {m: sum((F.col(o) == F.col(m)).cast("double") for o in MODELS if o != m) for m in MODELS}
    ranks = {m: 1 + higher[m] + equal[m] / 2 for m in MODELS}
    totals = complete.agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(sum(r * r for r in ranks.values())), F.lit(0.0)).alias("squares"),
        *[F.coalesce(F.sum(ranks[m]), F.lit(0.0)).alias(f"sum_{m}") for m in MODELS],
        *[F.count_if(higher[m] == 0).alias(f"best_{m}") for m in MODELS],
    )
    n, k = F.col("n"), len(MODELS)
    spread = sum((F.col(f"sum_{m}") - n * (k + 1) / 2) ** 2 for m in MODELS)
    chi_square = F.try_divide((k - 1) * spread, F.col("squares") - n * k * (k + 1) ** 2 / 4)
    rows = [
        F.struct(
            F.lit(m).alias("model"),
            F.try_divide(F.col(f"sum_{m}"), n).alias("mean_rank"),
            F.col(f"best_{m}").alias("n_best"),
        )
        for m in MODELS
    ]
    half = F.col("chi_square") / 2  # the upper tail in closed form, for the four degrees of freedom of five models
    return totals.select("n", chi_square.alias("chi_square"), F.explode(F.array(*rows)).alias("row")).select(
        "row.model", F.col("n").alias("n_datasets"), "row.mean_rank", "row.n_best", "chi_square",
        ((1 + half) * F.exp(-half)).alias("p_value"),
    )
