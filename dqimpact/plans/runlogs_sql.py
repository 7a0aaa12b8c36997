"""Reference SQL (DuckDB dialect) for the run-log jobs, over the tables as views."""

_MODELS = "('DT', 'RF', 'SVM', 'NB', 'MLP')"

# Shared steps: normalised latest scores, latest quality row per dataset, its long form.
_LOG_STEPS = f"""
s AS (
  SELECT dataset_id, run_id, balanced_accuracy, error, recorded_at,
         regexp_replace(upper(trim(model)), '^BALANCED_ACC_', '') AS model
  FROM score_log
),
sk AS (SELECT * FROM s WHERE model IN {_MODELS}),
latest AS (
  SELECT * FROM sk
  QUALIFY row_number() OVER (PARTITION BY dataset_id, model
                             ORDER BY run_id DESC, balanced_accuracy DESC NULLS LAST) = 1
),
wide AS (
  SELECT d.dataset_id,
         max(CASE WHEN model = 'DT' THEN balanced_accuracy END) AS balanced_acc_dt,
         max(CASE WHEN model = 'RF' THEN balanced_accuracy END) AS balanced_acc_rf,
         max(CASE WHEN model = 'SVM' THEN balanced_accuracy END) AS balanced_acc_svm,
         max(CASE WHEN model = 'NB' THEN balanced_accuracy END) AS balanced_acc_nb,
         max(CASE WHEN model = 'MLP' THEN balanced_accuracy END) AS balanced_acc_mlp
  FROM (SELECT DISTINCT dataset_id FROM score_log) d LEFT JOIN latest USING (dataset_id)
  GROUP BY d.dataset_id
),
scores_long AS (SELECT dataset_id, model, balanced_accuracy FROM latest WHERE balanced_accuracy IS NOT NULL),
ql AS (
  SELECT dataset_id, run_id,
         list_filter([class_imbalance], lambda v: NOT isnan(v))[1] AS class_imbalance,
         list_filter([class_overlap], lambda v: NOT isnan(v))[1] AS class_overlap,
         list_filter([noise], lambda v: NOT isnan(v))[1] AS noise,
         list_filter([irrelevant_features], lambda v: NOT isnan(v))[1] AS irrelevant_features,
         list_filter([outlier], lambda v: NOT isnan(v))[1] AS outlier
  FROM quality_log
  QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY run_id DESC) = 1
),
ql_long AS (
  UNPIVOT (SELECT dataset_id, class_imbalance, class_overlap, noise, irrelevant_features, outlier FROM ql)
  ON class_imbalance, class_overlap, noise, irrelevant_features, outlier
  INTO NAME issue VALUE value
),
merged AS (
  SELECT q.dataset_id, any_value(q.class_imbalance) AS class_imbalance,
         any_value(q.class_overlap) AS class_overlap, any_value(q.noise) AS noise,
         any_value(q.irrelevant_features) AS irrelevant_features, any_value(q.outlier) AS outlier,
         max(CASE WHEN k.model = 'DT' THEN k.balanced_accuracy END) AS balanced_acc_dt,
         max(CASE WHEN k.model = 'RF' THEN k.balanced_accuracy END) AS balanced_acc_rf,
         max(CASE WHEN k.model = 'SVM' THEN k.balanced_accuracy END) AS balanced_acc_svm,
         max(CASE WHEN k.model = 'NB' THEN k.balanced_accuracy END) AS balanced_acc_nb,
         max(CASE WHEN k.model = 'MLP' THEN k.balanced_accuracy END) AS balanced_acc_mlp
  FROM ql q JOIN sk k ON k.run_id = q.run_id AND k.dataset_id = q.dataset_id
  GROUP BY q.dataset_id
)
"""


def _with(select: str) -> str:
    return "WITH " + _LOG_STEPS.strip() + "\n" + select.strip() + "\n"


SCORE_TABLE_WIDE_SQL = _with("SELECT * FROM wide")

LATEST_SCORES_SQL = _with(
    "SELECT dataset_id, model, run_id, balanced_accuracy, error FROM latest"
)

RUN_SUMMARY_SQL = _with(
    """
, runs AS (
  SELECT run_id, dataset_id, model, bool_or(balanced_accuracy IS NOT NULL) AS ok
  FROM sk GROUP BY ALL
)
SELECT coalesce(model, 'ALL') AS model, count(DISTINCT dataset_id) AS n_datasets,
       count(*) AS n_runs, count_if(ok) AS n_success, count(*) - count_if(ok) AS n_failed,
       count_if(ok) / count(*) AS success_rate
FROM runs GROUP BY ROLLUP (model)
"""
)

PERFORMANCE_SUMMARY_SQL = _with(
    """
SELECT model AS algorithm, min(balanced_accuracy) AS min, max(balanced_accuracy) AS max,
       avg(balanced_accuracy) AS mean, stddev_samp(balanced_accuracy) AS sd,
       quantile_cont(balanced_accuracy, 0.25) AS q25, quantile_cont(balanced_accuracy, 0.75) AS q75
FROM scores_long GROUP BY model
"""
)

COMPARE_CLASSIFIERS_SQL = _with(
    """
, scored AS (
  SELECT dataset_id, unnest(['DT', 'RF', 'SVM', 'NB', 'MLP']) AS model,
         unnest([balanced_acc_dt, balanced_acc_rf, balanced_acc_svm, balanced_acc_nb, balanced_acc_mlp]) AS score
  FROM wide
), complete AS (
  SELECT * FROM scored WHERE dataset_id IN (
    SELECT dataset_id FROM scored GROUP BY dataset_id HAVING count_if(score IS NOT NULL AND NOT isnan(score)) = 5)
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY dataset_id ORDER BY score DESC)
            + (count(*) OVER (PARTITION BY dataset_id, score) - 1) / 2 AS place,
         score = max(score) OVER (PARTITION BY dataset_id) AS best
  FROM complete
), sums AS (
  SELECT model, count(*) AS n, sum(place) AS total, sum(place * place) AS squares, count_if(best) AS n_best
  FROM ranked GROUP BY model
), test AS (
  SELECT 4 * sum((total - 3 * n) ** 2) / nullif(sum(squares) - 45 * max(n), 0) AS chi_square FROM sums
)
SELECT m.model, coalesce(n, 0) AS n_datasets, total / n AS mean_rank, coalesce(n_best, 0) AS n_best, chi_square,
       (1 + chi_square / 2) * exp(-chi_square / 2) AS p_value
FROM (SELECT unnest(['DT', 'RF', 'SVM', 'NB', 'MLP']) AS model) m LEFT JOIN sums USING (model), test
"""
)

MERGE_RUN_LOGS_SQL = _with("SELECT * FROM merged ORDER BY dataset_id")

MINMAX_NORMALIZE_SQL = """
WITH q AS (
  SELECT DISTINCT run_id, dataset_id, list_filter([noise], lambda v: NOT isnan(v))[1] AS noise
  FROM quality_log
),
e AS (SELECT min(noise) AS lo, max(noise) AS hi FROM q)
SELECT run_id, dataset_id, noise,
       CASE WHEN noise IS NOT NULL AND hi <> lo THEN (noise - lo) / (hi - lo) END AS noise_scaled
FROM q, e
"""

QUALITY_SUMMARY_STATS_SQL = _with(
    """
SELECT CASE issue WHEN 'class_imbalance' THEN 'Class Imbalance' WHEN 'class_overlap' THEN 'Class Overlap'
                  WHEN 'noise' THEN 'Noise' WHEN 'irrelevant_features' THEN 'Irrelevant Features'
                  ELSE 'Outlier' END AS quality_issue,
       round_even(min(value), 4) AS min, round_even(max(value), 4) AS max,
       round_even(avg(value), 4) AS mean, round_even(stddev_samp(value), 4) AS sd,
       round_even(quantile_cont(value, 0.25), 4) AS q25, round_even(quantile_cont(value, 0.75), 4) AS q75
FROM ql_long GROUP BY issue
"""
)

ISSUE_COOCCURRENCE_SQL = _with(
    """
, flags AS (
  SELECT dataset_id, issue, coalesce(round_even(value, 2) > 0, false) AS has FROM ql_long
),
issues AS (SELECT unnest(['class_imbalance', 'class_overlap', 'noise', 'irrelevant_features', 'outlier']) AS issue)
SELECT a.issue AS issue_a, b.issue AS issue_b,
       (SELECT count(*) FROM flags fa JOIN flags fb USING (dataset_id)
        WHERE fa.issue = a.issue AND fb.issue = b.issue AND fa.has AND fb.has) AS n_datasets
FROM issues a, issues b
"""
)

QUALITY_BOX_STATS_SQL = _with(
    """
, q AS (
  SELECT issue, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM ql_long GROUP BY issue
)
SELECT issue, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM ql_long JOIN q USING (issue) GROUP BY issue
"""
)

SCORES_BY_FAMILY_SQL = _with(
    """
SELECT coalesce(c.family, 'unknown') AS family, l.model, count(DISTINCT l.dataset_id) AS n_datasets,
       avg(l.balanced_accuracy) AS mean_balanced_accuracy, min(l.balanced_accuracy) AS min,
       max(l.balanced_accuracy) AS max
FROM scores_long l LEFT JOIN dataset_catalog c USING (dataset_id) GROUP BY ALL
"""
)
