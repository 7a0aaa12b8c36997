"""Influence jobs: per classifier, how much each quality measure matters to its accuracy.

The chain is merged table -> ``melt_scores`` -> ``impute_median`` -> ``holdout_split`` -> terms
(exact centred bin means, or the boosted additive model) -> ``monotonize`` -> prediction,
metrics, importances and shape curves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqimpact.operators import influence
from dqimpact.plans.runlogs import merged_table
from dqimpact.session import cut_lineage, new_output_dir
from dqimpact.sources.results import read_results_csv, write_results_csv


def _melted(spark, tables_dir):
    return influence.melt_scores(merged_table(spark, tables_dir))


def _split(spark, tables_dir):
    return cut_lineage(influence.holdout_split(influence.impute_median(_melted(spark, tables_dir))))


def melt_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset and model with a score, measures alongside."""
    return _melted(spark, tables_dir)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing measures filled with the model's median, counting the filled values."""
    return influence.impute_median(_melted(spark, tables_dir))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 80/20 split of each model's rows."""
    return _split(spark, tables_dir).select("dataset_id", "model", "split")


def bin_mean_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive terms from centred bin means of the training rows (no boosting)."""
    return influence.bin_mean_terms(_split(spark, tables_dir))


def _monotone_bin_means(spark, tables_dir):
    return influence.monotonize(influence.bin_mean_terms(_split(spark, tables_dir)))


def monotonize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bin-mean terms made monotone per model and measure."""
    return _monotone_bin_means(spark, tables_dir)


def predict_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted accuracy of every row from the monotone bin-mean terms."""
    rows = _split(spark, tables_dir)
    terms = influence.monotonize(influence.bin_mean_terms(rows))
    return influence.predict_additive(rows, terms)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test error of the monotone bin-mean model per classifier."""
    rows = _split(spark, tables_dir)
    terms = influence.monotonize(influence.bin_mean_terms(rows))
    return influence.regression_metrics(influence.predict_additive(rows, terms))


def shape_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contribution curves of the monotone terms."""
    return influence.shape_functions(_monotone_bin_means(spark, tables_dir))


def term_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted mean absolute contribution per model and measure, ranked."""
    return influence.term_importance(_monotone_bin_means(spark, tables_dir))


def influence_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each measure in each model's total influence, in percent."""
    return influence.influence_matrix(_monotone_bin_means(spark, tables_dir))


def fit_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted additive model of accuracy on the five measures, per classifier."""
    return influence.fit_additive(_split(spark, tables_dir))


def write_influence_stage(merged: DataFrame, out: str) -> DataFrame:
    """Influence stage on a merged table: writes the model rows, terms, metrics, importances,
    shares and curves under ``out`` and returns the importances."""
    spark = merged.sparkSession
    rows = influence.holdout_split(influence.impute_median(influence.melt_scores(merged)))
    rows.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    terms = influence.monotonize(influence.fit_additive(rows))
    terms.write.parquet(f"{out}/terms")
    terms = spark.read.parquet(f"{out}/terms")
    influence.regression_metrics(influence.predict_additive(rows, terms)).write.parquet(f"{out}/metrics")
    imp = influence.term_importance(terms)
    write_results_csv(imp.orderBy("model", F.desc("importance")), f"{out}/importance",
                      partition_by=["model"], order_by=["rank"])
    influence.influence_matrix(terms).groupBy("model").pivot("feature").agg(F.first("percent")).write.parquet(
        f"{out}/influence_share"
    )
    influence.shape_functions(terms).write.parquet(f"{out}/shape_functions")
    return imp


def influence_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 3 end to end; writes the merged table, metrics, importances, shares and curves.

    Returns per model and measure the training-weighted importance and its rank.
    """
    out = new_output_dir(spark, "influence")
    merged_table(spark, tables_dir).orderBy("dataset_id").write.parquet(f"{out}/merged")
    imp = write_influence_stage(spark.read.parquet(f"{out}/merged"), out)
    return imp.select("model", F.col("feature").alias("measure"), "importance", "rank")


def export_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the melted scores as headered CSV, one folder per model sorted by dataset, and read
    them back with the stored schema."""
    melted = _melted(spark, tables_dir)
    out = new_output_dir(spark, "export") + "/melted_scores"
    write_results_csv(melted, out, partition_by=["model"], order_by=["dataset_id"])
    back = read_results_csv(spark, out, melted.schema)
    return back.select(*melted.columns)
