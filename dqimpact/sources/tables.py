"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POOL = "module_rows"
RAW_LINES = "raw_lines"
CATALOG = "dataset_catalog"
FAMILIES = "metric_families"
QUALITY_LOG = "quality_log"
SCORE_LOG = "score_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read as Parquet (filters and projections reach the scan)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pool of labelled rows: ``row_id, dataset_id, target, features, feature_names, loaded_at``."""
    return read_table(spark, tables_dir, POOL)
