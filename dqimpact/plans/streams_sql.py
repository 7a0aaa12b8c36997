"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

A stream's result after the whole table has arrived equals a batch query over the table.
"""

from dqimpact.plans.runlogs_sql import LATEST_SCORES_SQL, _MODELS

SCORE_LOG_STREAM_LATEST_SQL = LATEST_SCORES_SQL

QUALITY_LOG_UPSERT_STREAM_SQL = """
SELECT dataset_id, run_id,
       list_filter([class_imbalance], lambda v: NOT isnan(v))[1] AS class_imbalance,
       list_filter([class_overlap], lambda v: NOT isnan(v))[1] AS class_overlap,
       list_filter([noise], lambda v: NOT isnan(v))[1] AS noise,
       list_filter([irrelevant_features], lambda v: NOT isnan(v))[1] AS irrelevant_features,
       list_filter([outlier], lambda v: NOT isnan(v))[1] AS outlier,
       recorded_at
FROM quality_log
QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY run_id DESC, recorded_at DESC) = 1
"""

DAILY_FAILURE_RATE_STREAM_SQL = f"""
WITH s AS (
  SELECT run_id, dataset_id, regexp_replace(upper(trim(model)), '^BALANCED_ACC_', '') AS model,
         balanced_accuracy, recorded_at
  FROM score_log
),
runs AS (
  SELECT run_id, dataset_id, model, min(recorded_at) AS first_at, bool_or(balanced_accuracy IS NULL) AS failed
  FROM s WHERE model IN {_MODELS} GROUP BY ALL
)
SELECT CAST(first_at AS DATE) AS day, model, count(*) AS n_runs, count_if(failed) AS n_failed,
       count_if(failed) / count(*) AS failure_rate
FROM runs GROUP BY ALL
"""
