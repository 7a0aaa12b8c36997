"""Landing lines read as a stream and turned into pool rows file by file.

Each micro-batch appends its lines to a staging table. A file is complete once the newest arrival
seen so far is ``lateness`` past its last line; complete files are parsed, validated and merged
into the landed pool exactly as the batch ingest does (keys never written twice, processed files
recorded). When the available input is consumed the remaining files are flushed, so no line of
the input is lost. Progress is checkpointed, so a restart resumes after the last batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqimpact.plans.landing import ingest_landing, landed_rows
from dqimpact.session import new_output_dir
from dqimpact.sources.tables import RAW_LINES
from dqimpact.streaming.logs import table_stream

POOL_COLUMNS = ["dataset_id", "row_id", "target", "features", "feature_names"]


def landing_stream(spark: SparkSession, lines: DataFrame, state_dir: str,
                   lateness: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    staged = f"{state_dir}/lines"
    no_pool = spark.createDataFrame([], "dataset_id long, row_id long")

    def complete_files(all_lines: DataFrame, cutoff) -> DataFrame:
        last = all_lines.groupBy("file_name").agg(F.max("received_at").alias("_last"))
        done = last if cutoff is None else last.where(F.col("_last") <= F.lit(cutoff))
        return all_lines.join(done.select("file_name"), "file_name", "left_semi")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(staged)
        all_lines = spark.read.parquet(staged)
        newest = all_lines.agg(F.max("received_at")).first()[0]  # one scalar
        if newest is not None:
            ingest_landing(spark, complete_files(all_lines, newest - lateness), no_pool, state_dir)

    q = (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    try:
        all_lines = spark.read.parquet(staged)
    except AnalysisException:
        return spark.createDataFrame(
            [], "dataset_id long, row_id long, target int, features array<double>, feature_names array<string>"
        )
    ingest_landing(spark, complete_files(all_lines, None), no_pool, state_dir)
    return landed_rows(spark, state_dir).select(*POOL_COLUMNS)


def landing_stream_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """raw_lines read as a stream; pool rows of every accepted landed file.

    Without ``state_dir``, the folder of an earlier run, it starts afresh.
    """
    stream = table_stream(spark, tables_dir, f"{RAW_LINES}.parquet")
    return landing_stream(spark, stream, state_dir or new_output_dir(spark, "landing-stream"))
