"""Streaming jobs: final state equals the batch definition, whatever the arrival order, and a
restart over the same input changes nothing."""

from __future__ import annotations

import pytest
from oracle import assert_same

from dqimpact.plans import streams_sql
from dqimpact.session import new_output_dir
from dqimpact.streaming import landing as landing_stream
from dqimpact.streaming import logs


def shuffled_chunks(spark, table_path: str, pieces: int = 4):
    """Write the table as several files in a scrambled order, to be read as a stream."""
    from pyspark.sql import functions as F

    out = new_output_dir(spark, "stream-source")
    df = spark.read.parquet(table_path)
    df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(pieces))).repartition(pieces, "_piece").drop(
        "_piece"
    ).write.parquet(out)
    return out


CASES = [
    ("score_log_stream_latest", logs.score_log_stream_latest, streams_sql.SCORE_LOG_STREAM_LATEST_SQL,
     ["dataset_id", "model"]),
    ("quality_log_upsert_stream", logs.quality_log_upsert_stream, streams_sql.QUALITY_LOG_UPSERT_STREAM_SQL,
     ["dataset_id"]),
    ("daily_failure_rate_stream", logs.daily_failure_rate_stream, streams_sql.DAILY_FAILURE_RATE_STREAM_SQL,
     ["day", "model"]),
    ("landing_stream_ingest", landing_stream.landing_stream_ingest, None, ["dataset_id", "row_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_stream_final_state_matches_sql(spark, sf001, name, job, sql, key):
    assert_same(job(spark, sf001), sql, sf001, key)


def test_scores_stream_in_pieces_and_restart(spark, sf001):
    src = shuffled_chunks(spark, f"{sf001}/score_log.parquet")
    state = new_output_dir(spark, "scores-state")
    stream = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(src)
    first = logs.latest_scores_stream(spark, stream, state)
    assert_same(first, streams_sql.SCORE_LOG_STREAM_LATEST_SQL, sf001, ["dataset_id", "model"])
    again = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(src)
    second = logs.latest_scores_stream(spark, again, state)
    assert_same(second, streams_sql.SCORE_LOG_STREAM_LATEST_SQL, sf001, ["dataset_id", "model"])


def test_a_table_of_part_files_streams_whole(spark, sf001):
    folder = new_output_dir(spark, "part-files")
    scores = spark.read.parquet(f"{sf001}/score_log.parquet")
    scores.repartition(3).write.parquet(f"{folder}/score_log.parquet")
    assert_same(
        logs.score_log_stream_latest(spark, folder), streams_sql.SCORE_LOG_STREAM_LATEST_SQL, sf001, ["dataset_id", "model"]
    )


def test_lines_that_come_after_a_file_seemed_complete_are_kept(spark):
    import datetime as dt

    folder = new_output_dir(spark, "late-lines")
    schema = "file_name string, line_no int, text string, received_at timestamp"
    first = dt.datetime(2024, 1, 1)

    def write(numbers, days, name="pool/7.csv"):
        # made-up landed file
        rows = [(name, n, f"{n},{n % 5},{n % 2}" if n else "a,b,target", first + dt.timedelta(days=days)) for n in numbers]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
        return {r["row_id"] for r in landing_stream.landing_stream(spark, stream, state).collect()}

    state = new_output_dir(spark, "late-state")
    write(range(0, 21), 0)
    assert run() == set(range(1, 21))
    write(range(21, 41), 9)
    assert run() == set(range(1, 41))


def test_current_scores_are_one_row_per_key_after_each_run(spark):
    folder, state = new_output_dir(spark, "score-parts"), new_output_dir(spark, "score-state")
    schema = "dataset_id long, model string, run_id long, balanced_accuracy double, error string"

    def run(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        return {r[:4] for r in map(tuple, logs.latest_scores_stream(spark, stream, state).collect())}

    # made-up scores; the second run repeats a row and brings an older one late
    assert run((1, "DT", 5, 0.5, None), (2, "DT", 5, 0.6, None)) == {(1, "DT", 5, 0.5), (2, "DT", 5, 0.6)}
    assert run((1, "DT", 5, 0.5, None), (2, "DT", 3, 0.1, None), (1, "NB", 6, 0.7, None)) == {
        (1, "DT", 5, 0.5), (2, "DT", 5, 0.6), (1, "NB", 6, 0.7)
    }
    versions = spark.read.parquet(f"{state}/versions").orderBy("last_batch").collect()
    assert len(versions) == 2
    assert spark.read.parquet(f"{state}/{versions[-1]['name']}").count() == 3


def test_small_files_of_a_table_share_a_batch(spark, sf001):
    folder = new_output_dir(spark, "many-files")
    spark.read.parquet(f"{sf001}/score_log.parquet").repartition(12).write.parquet(f"{folder}/score_log.parquet")
    state = new_output_dir(spark, "scores-state")
    got = logs.score_log_stream_latest(spark, folder, state)
    assert_same(got, streams_sql.SCORE_LOG_STREAM_LATEST_SQL, sf001, ["dataset_id", "model"])
    assert spark.read.parquet(f"{state}/changes").select("_batch").distinct().count() == 1
