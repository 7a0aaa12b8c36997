"""Reference SQL (DuckDB dialect) for the stratified interaction jobs."""

from dqimpact.plans.runlogs_sql import _LOG_STEPS

_STRATA_STEPS = """
, mlong AS (
  UNPIVOT (SELECT dataset_id, class_imbalance, class_overlap, noise, irrelevant_features, outlier FROM merged)
  ON class_imbalance, class_overlap, noise, irrelevant_features, outlier
  INTO NAME measure VALUE value
),
edges AS (
  SELECT measure, count(*) AS n, quantile_cont(value, [0, 1 / 3, 2 / 3, 1]) AS e FROM mlong GROUP BY measure
),
good AS (SELECT measure, n FROM edges WHERE NOT (e[1] = e[2] OR e[2] = e[3] OR e[3] = e[4])),
levels AS (
  SELECT dataset_id, measure,
         CASE WHEN n <= 1 THEN 0 ELSE greatest(0, floor(
           ((rank() OVER (PARTITION BY measure ORDER BY round(value, 12)) - 1) * 3 - 1) / (n - 1)))::INTEGER
         END AS level
  FROM mlong JOIN good USING (measure)
),
slong AS (
  SELECT dataset_id, upper(substr(model, 14)) AS model, balanced_accuracy FROM (
    UNPIVOT (SELECT dataset_id, balanced_acc_dt, balanced_acc_rf, balanced_acc_svm, balanced_acc_nb,
                    balanced_acc_mlp FROM merged)
    ON balanced_acc_dt, balanced_acc_rf, balanced_acc_svm, balanced_acc_nb, balanced_acc_mlp
    INTO NAME model VALUE balanced_accuracy)
),
strata AS (
  SELECT s.model, p.measure AS primary_issue, q.measure AS secondary_issue,
         p.level AS primary_level, q.level AS secondary_level, s.balanced_accuracy
  FROM levels p JOIN levels q ON p.dataset_id = q.dataset_id AND p.measure <> q.measure
  JOIN slong s ON s.dataset_id = p.dataset_id
),
grid AS (
  SELECT m.model, p.measure AS primary_issue, q.measure AS secondary_issue
  FROM (SELECT unnest(['DT', 'RF', 'SVM', 'NB', 'MLP']) AS model) m, good p, good q
  WHERE p.measure <> q.measure
),
cells AS (
  SELECT model, primary_issue, secondary_issue, primary_level, secondary_level, count(*) AS n,
         avg(balanced_accuracy) AS mean, var_pop(balanced_accuracy) AS vp
  FROM strata GROUP BY ALL
)
"""


def _with(select: str) -> str:
    return "WITH " + _LOG_STEPS.strip() + _STRATA_STEPS + select.strip() + "\n"


QUANTILE_STRATA_SQL = _with(
    "SELECT dataset_id, measure, level, ['Low', 'Medium', 'High'][level + 1] AS label FROM levels"
)

STRATUM_STATS_SQL = _with(
    """
SELECT model, primary_issue, secondary_issue, 'cell' AS grouping,
       ['Low', 'Medium', 'High'][primary_level + 1] || '_' || ['Low', 'Medium', 'High'][secondary_level + 1] AS label,
       count(*) AS count, round_even(avg(balanced_accuracy), 4) AS mean,
       round_even(quantile_cont(balanced_accuracy, 0.5), 4) AS median,
       round_even(stddev_samp(balanced_accuracy), 4) AS std
FROM strata GROUP BY model, primary_issue, secondary_issue, primary_level, secondary_level
UNION ALL
SELECT model, primary_issue, secondary_issue, 'primary', ['Low', 'Medium', 'High'][primary_level + 1],
       count(*), round_even(avg(balanced_accuracy), 4), round_even(quantile_cont(balanced_accuracy, 0.5), 4),
       round_even(stddev_samp(balanced_accuracy), 4)
FROM strata GROUP BY model, primary_issue, secondary_issue, primary_level
UNION ALL
SELECT model, primary_issue, secondary_issue, 'secondary', ['Low', 'Medium', 'High'][secondary_level + 1],
       count(*), round_even(avg(balanced_accuracy), 4), round_even(quantile_cont(balanced_accuracy, 0.5), 4),
       round_even(stddev_samp(balanced_accuracy), 4)
FROM strata GROUP BY model, primary_issue, secondary_issue, secondary_level
"""
)

INTERACTION_STRENGTH_SQL = _with(
    """
, per_level AS (
  SELECT model, primary_issue, secondary_issue, primary_level, max(mean) - min(mean) AS range
  FROM cells GROUP BY ALL HAVING count(*) >= 2
)
SELECT g.model, g.primary_issue, g.secondary_issue,
       max(range) FILTER (WHERE primary_level = 0) AS low_range,
       max(range) FILTER (WHERE primary_level = 1) AS medium_range,
       max(range) FILTER (WHERE primary_level = 2) AS high_range,
       avg(range) AS average_interaction
FROM grid g LEFT JOIN per_level USING (model, primary_issue, secondary_issue)
GROUP BY g.model, g.primary_issue, g.secondary_issue
"""
)

CELL_ANOVA_F_SQL = _with(
    """
, tot AS (
  SELECT model, primary_issue, secondary_issue, count(*) AS k, sum(n) AS nn, sum(n * mean) / sum(n) AS gm
  FROM cells GROUP BY ALL
),
ss AS (
  SELECT c.model, c.primary_issue, c.secondary_issue, any_value(t.k) AS k, any_value(t.nn) AS nn,
         sum(c.n * (c.mean - t.gm) ^ 2) AS ssb, sum(c.n * c.vp) AS ssw
  FROM cells c JOIN tot t USING (model, primary_issue, secondary_issue) GROUP BY ALL
)
SELECT model, primary_issue, secondary_issue,
       CASE WHEN nn > k AND ssw <> 0 THEN (ssb / (k - 1)) / (ssw / (nn - k)) END AS f_statistic,
       k::INTEGER AS groups_tested, (k - 1)::DOUBLE AS d1, (nn - k)::DOUBLE AS d2
FROM ss WHERE k >= 3
"""
)

CELL_MEAN_MATRIX_SQL = _with(
    """
SELECT g.model, g.primary_issue, g.secondary_issue, ['Low', 'Medium', 'High'][l.lv + 1] AS secondary_level,
       max(c.mean) FILTER (WHERE c.primary_level = 0) AS low,
       max(c.mean) FILTER (WHERE c.primary_level = 1) AS medium,
       max(c.mean) FILTER (WHERE c.primary_level = 2) AS high
FROM grid g CROSS JOIN (SELECT unnest([0, 1, 2]) AS lv) l
LEFT JOIN cells c ON c.model = g.model AND c.primary_issue = g.primary_issue
  AND c.secondary_issue = g.secondary_issue AND c.secondary_level = l.lv
GROUP BY g.model, g.primary_issue, g.secondary_issue, l.lv
"""
)

STRATA_BOX_STATS_SQL = _with(
    """
, labelled AS (
  SELECT model, primary_issue, secondary_issue,
         ['Low', 'Medium', 'High'][primary_level + 1] || '_' || ['Low', 'Medium', 'High'][secondary_level + 1] AS cell,
         balanced_accuracy AS v
  FROM strata
),
q AS (
  SELECT model, primary_issue, secondary_issue, cell, count(*) AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM labelled GROUP BY ALL
)
SELECT model, primary_issue, secondary_issue, cell, any_value(n) AS n, any_value(q1) AS q1,
       any_value(median) AS median, any_value(q3) AS q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM labelled JOIN q USING (model, primary_issue, secondary_issue, cell) GROUP BY ALL
"""
)

DENSITY_PROFILE_SQL = _with(
    """
, vals AS (
  SELECT s.model, l.measure AS issue, ['Low', 'Medium', 'High'][l.level + 1] AS level, s.balanced_accuracy AS v
  FROM levels l JOIN slong s USING (dataset_id)
),
st AS (
  SELECT model, issue, level, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
         stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM vals GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
pts AS (
  SELECT model, issue, level, n, h, p AS point,
         (lo - 2 * h) + p * ((hi + 2 * h) - (lo - 2 * h)) / 99 AS x
  FROM st, range(100) t(p)
)
SELECT p.model, p.issue, p.level, p.point::INTEGER AS point, any_value(p.x) AS x,
       sum(exp(-((p.x - v.v) ^ 2) / (2 * p.h ^ 2))) / (any_value(p.n) * any_value(p.h) * sqrt(2 * pi())) AS density
FROM pts p JOIN vals v USING (model, issue, level)
GROUP BY p.model, p.issue, p.level, p.point
"""
)
