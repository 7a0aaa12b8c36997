"""Writing result tables as headered CSV and reading them back with their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_results_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
                      order_by: list[str] | None = None) -> None:
    """Headered comma-separated files, optionally one folder per value of ``partition_by`` and
    sorted by ``order_by`` within it.

    Rows are range-partitioned on the folder and sort keys, so each task writes one sorted,
    non-overlapping run and part files follow each other in key order; no single task has to
    sort a whole folder. NULL is written as an empty field; doubles use Java's shortest
    round-tripping text, so reading back gives the same values.
    """
    partition_by = partition_by or []
    order_by = order_by or []
    keys = [*partition_by, *order_by]
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    w = out.write.option("header", True).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_results_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_results_csv`` with an explicit schema (no inference)."""
    return spark.read.option("header", True).schema(schema).csv(path)
