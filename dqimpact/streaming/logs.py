"""Streaming jobs over the run logs, arriving in any order with late and re-sent rows.

Each job is a Structured Streaming query: a keyed streaming aggregation (state in the checkpoint
folder) whose updated rows a ``foreachBatch`` sink appends to a change table. When the input is consumed,
the changes since the last run are merged into the current table, which has one row per key. Because
every aggregate is a max/min that a repeat cannot change, a replayed micro-batch after a restart appends
rows that change nothing, so the result never depends on arrival order and a restart neither loses nor
repeats an update.

A job given the ``state_dir`` of an earlier run goes on from there; without it, it starts afresh.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqimpact.functions.columns import MEASURES, nan_to_null, normalize_model
from dqimpact.session import new_output_dir
from dqimpact.sources.tables import QUALITY_LOG, SCORE_LOG


def table_stream(spark: SparkSession, source_dir: str, name: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """A table read as a stream, files of about ``batch_bytes`` together per batch.

    The table may be one file or a folder of part files. The last letter of its name is given as a
    pattern, because Spark streams a single file only from a path with a pattern.
    """
    path = f"{source_dir.rstrip('/')}/{name}"
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )


def run_to_table(updates: DataFrame, state_dir: str, output_mode: str = "update") -> None:
    """Run ``updates`` until the available input is consumed, appending every micro-batch's
    updated rows (with its batch id) to ``state_dir/changes``; progress lives in
    ``state_dir/checkpoint`` so a restart resumes after the last committed batch."""
    changes = f"{state_dir}/changes"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("append").partitionBy("_batch").parquet(changes)

    q = (
        updates.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_changes(spark: SparkSession, state_dir: str, keys: list[str], merged: list[Column]) -> DataFrame | None:
    """Merge the changes that came since the last merge into the current table, and return it.

    ``merged`` are the aggregates, under the names of their columns, that make one row of several with equal
    ``keys``. Every merge writes a new version and then enters it in ``state_dir/versions`` with the last micro-batch
    that it holds. So readers never see half a table, and a merge that was stopped is done again.
    """
    changes = _read_or_none(spark, f"{state_dir}/changes")
    if changes is None:
        return None
    versions = _read_or_none(spark, f"{state_dir}/versions")
    rows, current = changes, None
    if versions is not None:
        name, done = versions.select("name", "last_batch").orderBy(F.desc("last_batch")).first()
        current = spark.read.parquet(f"{state_dir}/{name}")
        rows = changes.where(F.col("_batch") > done)
    last_batch = rows.agg(F.max("_batch")).first()[0]
    if last_batch is None:
        return current
    rows = rows.drop("_batch")
    if current is not None:
        rows = rows.unionByName(current)
    name = f"current-{uuid.uuid4().hex}"
    rows.groupBy(*keys).agg(*merged).write.parquet(f"{state_dir}/{name}")
    entry = spark.range(1).select(F.lit(name).alias("name"), F.lit(last_batch).cast("long").alias("last_batch"))
    entry.write.mode("append").parquet(f"{state_dir}/versions")
    return spark.read.parquet(f"{state_dir}/{name}")


def latest_scores_stream(spark: SparkSession, scores: DataFrame, state_dir: str) -> DataFrame:
    """Current score of every (dataset, model): the row of the greatest run_id, kept up to date
    from a stream of score_log rows; an older run arriving late never replaces a newer one."""
    keyed = scores.withColumn("model", normalize_model("model")).where(F.col("model").isNotNull())
    agg = keyed.groupBy("dataset_id", "model").agg(
        F.max(F.struct("run_id", "balanced_accuracy", "error")).alias("r")
    )
    run_to_table(agg, state_dir)
    cur = merge_changes(spark, state_dir, ["dataset_id", "model"], [F.max("r").alias("r")])
    if cur is None:
        return spark.createDataFrame(
            [], "dataset_id long, model string, run_id long, balanced_accuracy double, error string"
        )
    return cur.select("dataset_id", "model", "r.run_id", "r.balanced_accuracy", "r.error")


def score_log_stream_latest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """score_log read as a stream into a current-scores table keyed by (dataset_id, model)."""
    stream = table_stream(spark, tables_dir, f"{SCORE_LOG}.parquet")
    return latest_scores_stream(spark, stream, state_dir or new_output_dir(spark, "scores-stream"))


def quality_upsert_stream(spark: SparkSession, quality: DataFrame, state_dir: str) -> DataFrame:
    """One current quality row per dataset: the greatest run_id, NaN as NULL."""
    row = F.struct("run_id", *[nan_to_null(m).alias(m) for m in MEASURES], "recorded_at")
    agg = quality.groupBy("dataset_id").agg(F.max(row).alias("r"))
    run_to_table(agg, state_dir)
    cur = merge_changes(spark, state_dir, ["dataset_id"], [F.max("r").alias("r")])
    cols = ["dataset_id", "run_id", *MEASURES, "recorded_at"]
    if cur is None:
        return spark.createDataFrame([], "dataset_id long, run_id long, " + ", ".join(f"{m} double" for m in MEASURES) + ", recorded_at timestamp")
    return cur.select("dataset_id", "r.*").select(*cols)


def quality_log_upsert_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """quality_log read as a stream and merged into a current quality table keyed by dataset."""
    stream = table_stream(spark, tables_dir, f"{QUALITY_LOG}.parquet")
    return quality_upsert_stream(spark, stream, state_dir or new_output_dir(spark, "quality-stream"))


def failure_rate_stream(spark: SparkSession, scores: DataFrame, state_dir: str) -> DataFrame:
    """Daily runs and failed runs per model.

    A run is a distinct (run_id, dataset_id, model) dated by the UTC day of the earliest
    ``recorded_at`` of its copies, so a late copy neither adds a run nor moves it. The stream may
    deliver rows in any order, so no watermark drops "late" rows: the state keeps one small row
    per run (use a RocksDB state store for very long logs), and the current table keeps the
    earliest time of each run.
    """
    keyed = scores.withColumn("model", normalize_model("model")).where(F.col("model").isNotNull())
    runs = (
        keyed.groupBy("run_id", "dataset_id", "model")
        .agg(F.min("recorded_at").alias("first_at"), F.max(F.col("balanced_accuracy").isNull()).alias("failed"))
    )
    run_to_table(runs, state_dir)
    merged = [F.min("first_at").alias("first_at"), F.max("failed").alias("failed")]
    per_run = merge_changes(spark, state_dir, ["run_id", "dataset_id", "model"], merged)
    if per_run is None:
        return spark.createDataFrame([], "day date, model string, n_runs long, n_failed long, failure_rate double")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("first_at") / 86400).cast("int"))
    daily = per_run.groupBy(utc_day.alias("day"), "model").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if("failed").alias("n_failed")
    )
    return daily.select("day", "model", "n_runs", "n_failed", (F.col("n_failed") / F.col("n_runs")).alias("failure_rate"))


def daily_failure_rate_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """score_log read as a stream into daily run and failure counts per model."""
    stream = table_stream(spark, tables_dir, f"{SCORE_LOG}.parquet")
    return failure_rate_stream(spark, stream, state_dir or new_output_dir(spark, "failures-stream"))
