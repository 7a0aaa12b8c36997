"""Reference SQL (DuckDB dialect) for the influence jobs that have an exact answer.

The boosted additive model has none (its scores are learned), so only the bin-mean terms and
everything computed from them are stated here.
"""

from dqimpact.plans.runlogs_sql import _LOG_STEPS

_INFLUENCE_STEPS = """
, melted AS (
  SELECT dataset_id, upper(substr(model, 14)) AS model, class_imbalance, class_overlap, noise,
         irrelevant_features, outlier, balanced_accuracy
  FROM (UNPIVOT merged
        ON balanced_acc_dt, balanced_acc_rf, balanced_acc_svm, balanced_acc_nb, balanced_acc_mlp
        INTO NAME model VALUE balanced_accuracy)
),
medians AS (
  SELECT model, quantile_cont(class_imbalance, 0.5) AS m_ci, quantile_cont(class_overlap, 0.5) AS m_co,
         quantile_cont(noise, 0.5) AS m_no, quantile_cont(irrelevant_features, 0.5) AS m_if,
         quantile_cont(outlier, 0.5) AS m_ou
  FROM melted GROUP BY model
),
imputed AS (
  SELECT t.dataset_id, t.model,
         coalesce(class_imbalance, m_ci) AS class_imbalance, coalesce(class_overlap, m_co) AS class_overlap,
         coalesce(noise, m_no) AS noise, coalesce(irrelevant_features, m_if) AS irrelevant_features,
         coalesce(outlier, m_ou) AS outlier, balanced_accuracy,
         ((class_imbalance IS NULL AND m_ci IS NOT NULL)::INTEGER + (class_overlap IS NULL AND m_co IS NOT NULL)::INTEGER
          + (noise IS NULL AND m_no IS NOT NULL)::INTEGER + (irrelevant_features IS NULL AND m_if IS NOT NULL)::INTEGER
          + (outlier IS NULL AND m_ou IS NOT NULL)::INTEGER) AS n_filled
  FROM melted t JOIN medians USING (model)
),
holdout AS (
  SELECT i.*, CASE WHEN row_number() OVER (PARTITION BY model ORDER BY md5('42:' || dataset_id), dataset_id)
                        <= (count(*) OVER (PARTITION BY model) + 4) // 5 THEN 'test' ELSE 'train' END AS split
  FROM imputed i
),
train_long AS (
  SELECT dataset_id, model, balanced_accuracy, feature, x FROM (
    UNPIVOT (SELECT * FROM holdout WHERE split = 'train')
    ON class_imbalance, class_overlap, noise, irrelevant_features, outlier INTO NAME feature VALUE x)
),
ntrain AS (SELECT model, count(*) AS n, avg(balanced_accuracy) AS intercept FROM holdout WHERE split = 'train' GROUP BY model),
binned AS (
  SELECT l.*, CASE WHEN t.n <= 1 THEN 0 ELSE greatest(0, floor(
           ((rank() OVER (PARTITION BY l.model, l.feature ORDER BY round(l.x, 12)) - 1) * 8 - 1) / (t.n - 1)))::INTEGER
         END AS bin, t.intercept
  FROM train_long l JOIN ntrain t USING (model)
),
terms AS (
  SELECT model, feature, bin, min(x) AS lower, max(x) AS upper, avg(balanced_accuracy) - any_value(intercept) AS score,
         count(*)::DOUBLE AS weight, any_value(intercept) AS intercept
  FROM binned GROUP BY model, feature, bin
),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY model, feature ORDER BY bin) AS p,
         rank() OVER (PARTITION BY model, feature ORDER BY score)
           + (count(*) OVER (PARTITION BY model, feature, score) - 1) / 2.0 AS srank
  FROM terms
),
dir AS (
  SELECT model, feature, CASE WHEN corr(p::DOUBLE, srank) < 0 THEN -1.0 ELSE 1.0 END AS sgn
  FROM pos GROUP BY model, feature
),
cum AS (
  SELECT p.*, d.sgn,
         sum(weight) OVER (PARTITION BY model, feature ORDER BY p) AS cw,
         sum(weight * score * d.sgn) OVER (PARTITION BY model, feature ORDER BY p) AS cs
  FROM pos p JOIN dir d USING (model, feature)
),
seg AS (
  SELECT a.model, a.feature, a.p AS a, b.p AS b,
         (b.cs - (a.cs - a.weight * a.score * a.sgn)) / (b.cw - (a.cw - a.weight)) AS m
  FROM cum a JOIN cum b ON a.model = b.model AND a.feature = b.feature AND a.p <= b.p
),
fit AS (
  SELECT model, feature, i, max(mn) AS f FROM (
    SELECT s.model, s.feature, c.p AS i, s.a, min(s.m) AS mn
    FROM seg s JOIN cum c ON c.model = s.model AND c.feature = s.feature AND s.a <= c.p AND c.p <= s.b
    GROUP BY ALL) GROUP BY ALL
),
mono AS (
  SELECT c.model, c.feature, c.bin, c.lower, c.upper, f.f * c.sgn AS score, c.weight, c.intercept
  FROM cum c JOIN fit f ON f.model = c.model AND f.feature = c.feature AND f.i = c.p
),
all_long AS (
  UNPIVOT (SELECT dataset_id, model, split, balanced_accuracy, class_imbalance, class_overlap, noise,
                  irrelevant_features, outlier FROM holdout)
  ON class_imbalance, class_overlap, noise, irrelevant_features, outlier INTO NAME feature VALUE x
),
contrib AS (
  SELECT l.dataset_id, l.model, l.feature,
         coalesce(arg_max(m.score, m.lower) FILTER (WHERE m.lower <= l.x), arg_min(m.score, m.bin), 0) AS c
  FROM all_long l LEFT JOIN mono m ON m.model = l.model AND m.feature = l.feature
  GROUP BY l.dataset_id, l.model, l.feature, l.x
),
predictions AS (
  SELECT h.dataset_id, h.model, h.split, h.balanced_accuracy,
         coalesce(any_value(i.intercept), 0) + coalesce(sum(c.c), 0) AS prediction
  FROM holdout h LEFT JOIN contrib c ON c.dataset_id = h.dataset_id AND c.model = h.model
  LEFT JOIN (SELECT model, any_value(intercept) AS intercept FROM mono GROUP BY model) i ON i.model = h.model
  GROUP BY h.dataset_id, h.model, h.split, h.balanced_accuracy
)
"""


def _with(select: str) -> str:
    return "WITH " + _LOG_STEPS.strip() + _INFLUENCE_STEPS + select.strip() + "\n"


MELT_SCORES_SQL = _with("SELECT * FROM melted")

IMPUTE_MEDIAN_SQL = _with("SELECT * FROM imputed")

HOLDOUT_SPLIT_SQL = _with("SELECT dataset_id, model, split FROM holdout")

BIN_MEAN_TERMS_SQL = _with("SELECT * FROM terms")

MONOTONIZE_SQL = _with("SELECT * FROM mono")

PREDICT_ADDITIVE_SQL = _with("SELECT * FROM predictions")

REGRESSION_METRICS_SQL = _with(
    """
SELECT model, avg(abs(prediction - balanced_accuracy)) FILTER (WHERE split = 'test') AS mae,
       avg((prediction - balanced_accuracy) ^ 2) FILTER (WHERE split = 'test') AS mse,
       sqrt(avg((prediction - balanced_accuracy) ^ 2) FILTER (WHERE split = 'test')) AS rmse,
       count_if(split = 'train') AS train_size, count_if(split = 'test') AS test_size
FROM predictions GROUP BY model
"""
)

SHAPE_FUNCTIONS_SQL = _with(
    """
SELECT model, feature, row_number() OVER (PARTITION BY model, feature ORDER BY bin)::INTEGER AS position,
       lower AS x, score AS contribution
FROM mono
"""
)

TERM_IMPORTANCE_SQL = _with(
    """
SELECT model, feature, importance,
       row_number() OVER (PARTITION BY model ORDER BY importance DESC,
         list_position(['class_imbalance', 'class_overlap', 'noise', 'irrelevant_features', 'outlier'], feature))::INTEGER
         AS rank
FROM (SELECT model, feature, sum(weight * abs(score)) / sum(weight) AS importance FROM mono GROUP BY ALL)
"""
)

INFLUENCE_MATRIX_SQL = _with(
    """
SELECT model, feature,
       round_even(CASE WHEN sum(m) OVER (PARTITION BY model) <> 0
                       THEN 100 * m / sum(m) OVER (PARTITION BY model) END, 2) AS percent
FROM (SELECT model, feature, avg(abs(score)) AS m FROM mono GROUP BY ALL)
"""
)
