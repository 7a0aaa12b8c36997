"""Jobs over the logs of earlier runs: current scores, run counts, the merged analysis table and
the profiling stage's cross-dataset reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqimpact.functions.columns import MEASURE_TITLES, MEASURES
from dqimpact.operators import logs, summarize
from dqimpact.operators.prepare import minmax_normalize as _minmax
from dqimpact.session import cut_lineage, new_output_dir
from dqimpact.sources.tables import CATALOG, QUALITY_LOG, SCORE_LOG, read_table


def _scores(spark, tables_dir):
    return read_table(spark, tables_dir, SCORE_LOG)


def _quality(spark, tables_dir):
    return read_table(spark, tables_dir, QUALITY_LOG)


def score_table_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest score of every dataset and model as one wide row per dataset."""
    return logs.score_table_wide(_scores(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets, runs, successes and failures per model and overall."""
    return logs.run_summary(_scores(spark, tables_dir))


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max, mean, sd and quartiles of each model's latest scores across datasets."""
    long = logs.wide_to_long(logs.score_table_wide(_scores(spark, tables_dir)))
    s = summarize.summary_stats(long, ["model"], "balanced_accuracy")
    return s.select(F.col("model").alias("algorithm"), "min", "max", "mean", "sd", "q25", "q75")


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rank of each model's latest scores across datasets, with Friedman's test."""
    return logs.compare_classifiers(logs.score_table_wide(_scores(spark, tables_dir)))


def merged_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged analysis table (latest quality joined with the same run's scores).

    It has one row per dataset and every later stage reads it many times (tertiles, issue pairs,
    per-model fits), so it is checkpointed into the shared folder once instead of being
    recomputed inside every branch of those plans.
    """
    return cut_lineage(logs.merge_run_logs(_quality(spark, tables_dir), _scores(spark, tables_dir)))


def merge_run_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the merged table, write it, and return it read back sorted by dataset."""
    out = new_output_dir(spark, "merged")
    merged_table(spark, tables_dir).orderBy("dataset_id").write.parquet(out)
    return spark.read.parquet(out).orderBy("dataset_id")


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported noise rescaled to [0, 1] across all distinct quality_log rows."""
    q = logs.clean_quality_log(_quality(spark, tables_dir))
    return _minmax(q.select("run_id", "dataset_id", "noise"), "noise", "noise_scaled")


def _latest_long(spark, tables_dir) -> DataFrame:
    latest = logs.latest_quality(_quality(spark, tables_dir))
    return summarize.long_measures(latest, ["dataset_id"])


def quality_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure across datasets: min, max, mean, sd, quartiles, rounded to 4 places."""
    s = summarize.summary_stats(_latest_long(spark, tables_dir), ["issue"], decimals=4)
    title = F.create_map(*[x for m in MEASURES for x in (F.lit(m), F.lit(MEASURE_TITLES[m]))])
    return s.select(
        title[F.col("issue")].alias("quality_issue"), "min", "max", "mean", "sd", "q25", "q75"
    )


def issue_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets showing each pair of quality issues at once."""
    latest = logs.latest_quality(_quality(spark, tables_dir))
    return summarize.issue_cooccurrence(latest)


def quality_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of each quality measure across datasets."""
    return summarize.box_stats(_latest_long(spark, tables_dir), ["issue"])


def scores_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current mean, min and max score per metric family and model."""
    wide = logs.score_table_wide(_scores(spark, tables_dir))
    return logs.scores_by_family(wide, read_table(spark, tables_dir, CATALOG))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each model's current scores, for very many datasets."""
    long = logs.wide_to_long(logs.score_table_wide(_scores(spark, tables_dir)))
    return summarize.approx_quantiles(long, ["model"], "balanced_accuracy")
