"""Reference SQL (DuckDB dialect) stating what the pool jobs return, over the tables as views.

Each constant is one self-contained query named for what it computes. Tests run them with DuckDB
over the same Parquet tables and compare with the Spark jobs. They sort whole groups with window
functions, which is fine for checking and is exactly what the Spark jobs avoid.
"""

# Shared steps: one copy per row_id, dataset checks, class quotas, the hash-ordered split.
_PREPARED = """
rows AS (
SELECT row_id, w.dataset_id AS dataset_id, w.target AS target, w.features AS features,
         w.feature_names AS feature_names
  FROM (SELECT row_id, first({'dataset_id': dataset_id, 'target': target, 'features': features,
                              'feature_names': feature_names}
                             ORDER BY loaded_at, dataset_id NULLS FIRST, target NULLS FIRST,
                                      features NULLS FIRST, feature_names NULLS FIRST) AS w
        FROM module_rows GROUP BY row_id)
),
names AS (
  SELECT dataset_id, min(feature_names) AS min_names, max(feature_names) AS max_names,
         arg_min(feature_names, row_id) AS feature_names
  FROM rows GROUP BY dataset_id
),
checks AS (
  SELECT dataset_id, count(*) AS n_rows,
         count_if(target IS NULL) AS n_null,
         count_if(target IS NOT NULL AND target NOT IN (0, 1)) AS n_bad,
         count_if(len(list_filter(features, lambda x: x IS NULL OR isnan(x))) > 0) AS n_bad_rows,
         min(len(features)) AS minw, max(len(features)) AS maxw,
         count_if(target = 0) AS n0, count_if(target = 1) AS n1
  FROM rows GROUP BY dataset_id
),
valid AS (
  SELECT c.*, CASE
      WHEN n_null > 0 THEN 'no_label'
      WHEN n_bad > 0 THEN 'bad_label'
      WHEN n_bad_rows > 0 THEN 'bad_cell'
      WHEN minw <> maxw OR min_names <> max_names THEN 'ragged'
      WHEN n0 = 0 OR n1 = 0 THEN 'one_class'
      WHEN least(n0, n1) < 2 THEN 'small_class' END AS reason
  FROM checks c JOIN names USING (dataset_id)
),
sizes AS (
  SELECT dataset_id, n_rows, n0, n1, n_rows - (n_rows + 4) // 5 AS t
  FROM valid WHERE reason IS NULL
),
quotas AS (
  SELECT dataset_id, n0 * t // n_rows AS b0, n1 * t // n_rows AS b1,
         n0 * t - (n0 * t // n_rows) * n_rows AS r0, n1 * t - (n1 * t // n_rows) * n_rows AS r1, t
  FROM sizes
),
places AS (
  SELECT dataset_id, 0 AS target, b0 + CASE WHEN t - b0 - b1 > 0 AND r0 >= r1 THEN 1 ELSE 0 END AS q
  FROM quotas
  UNION ALL
  SELECT dataset_id, 1, b1 + CASE WHEN t - b0 - b1 > 0 AND r0 < r1 THEN 1 ELSE 0 END FROM quotas
),
ranked AS (
  SELECT r.*, row_number() OVER (
           PARTITION BY r.dataset_id, r.target
           ORDER BY md5('42:' || r.dataset_id || ':' || r.row_id), r.row_id) AS rn
  FROM rows r JOIN sizes USING (dataset_id)
),
split AS (
  SELECT k.dataset_id, k.row_id, k.target, k.features,
         CASE WHEN k.rn <= p.q THEN 'train' ELSE 'test' END AS split
  FROM ranked k JOIN places p USING (dataset_id, target)
),
train AS (SELECT * FROM split WHERE split = 'train'),
cells AS (
  SELECT dataset_id, row_id, target, unnest(generate_series(1, len(features))) AS position,
         unnest(features) AS value
  FROM train
),
shape AS (
  SELECT dataset_id, count(*) AS n_rows, max(len(features))::INTEGER AS n_features,
         count_if(target = 0) AS n0, count_if(target = 1) AS n1,
         CAST(floor(cbrt(count(*))) AS BIGINT) AS k0
  FROM train GROUP BY dataset_id
),
kbins AS (
  SELECT *, CASE WHEN (k0 + 1) * (k0 + 1) * (k0 + 1) <= n_rows THEN k0 + 1
                 WHEN k0 * k0 * k0 > n_rows THEN k0 - 1 ELSE k0 END AS k
  FROM shape
),
binned AS (
  SELECT c.*, CASE WHEN s.n_rows <= 1 THEN 0 ELSE greatest(0, floor(
           ((rank() OVER (PARTITION BY c.dataset_id, c.position ORDER BY round(c.value, 12)) - 1)
             * s.k - 1) / (s.n_rows - 1)))::INTEGER END AS bin,
         s.n_rows::DOUBLE AS n
  FROM cells c JOIN kbins s USING (dataset_id)
),
entropy AS (
  SELECT j.dataset_id, j.position, j.h_joint, f.h_feature, y.h_target FROM
    (SELECT dataset_id, position, -sum(c / n * log2(c / n)) AS h_joint FROM
       (SELECT dataset_id, position, bin, target, count(*) AS c, any_value(n) AS n
        FROM binned GROUP BY ALL) GROUP BY ALL) j
  JOIN
    (SELECT dataset_id, position, -sum(c / n * log2(c / n)) AS h_feature FROM
       (SELECT dataset_id, position, bin, count(*) AS c, any_value(n) AS n
        FROM binned GROUP BY ALL) GROUP BY ALL) f USING (dataset_id, position)
  JOIN
    (SELECT dataset_id,
            -(CASE WHEN n0 > 0 THEN n0 / n_rows * log2(n0 / n_rows) ELSE 0 END)
            -(CASE WHEN n1 > 0 THEN n1 / n_rows * log2(n1 / n_rows) ELSE 0 END) AS h_target
     FROM shape) y USING (dataset_id)
),
mi AS (
  SELECT dataset_id, position, greatest(0, h_feature + h_target - h_joint) AS mi, h_feature
  FROM entropy
),
fences AS (
  SELECT dataset_id, position, q[1] AS q1, q[2] AS q3,
         q[1] - 1.5 * (q[2] - q[1]) AS lower, q[2] + 1.5 * (q[2] - q[1]) AS upper
  FROM (SELECT dataset_id, position, quantile_cont(value, [0.25, 0.75]) AS q
        FROM cells GROUP BY ALL)
),
outliers AS (
  SELECT f.dataset_id, f.position, any_value(f.q1) AS q1, any_value(f.q3) AS q3,
         any_value(f.lower) AS lower, any_value(f.upper) AS upper,
         count_if(c.value < f.lower OR c.value > f.upper) AS n_outliers
  FROM fences f JOIN cells c USING (dataset_id, position) GROUP BY ALL
)
"""


def _with(select: str) -> str:
    return "WITH " + _PREPARED.strip() + "\n" + select.strip() + "\n"


VALIDATE_POOL_SQL = _with(
    "SELECT dataset_id, reason IS NULL AS ok, reason, n_rows FROM valid"
)

STRATIFIED_SPLIT_SQL = _with("SELECT dataset_id, row_id, target, split FROM split")

DATASET_SHAPE_SQL = _with("SELECT dataset_id, n_rows, n_features FROM shape")

CLASS_IMBALANCE_SQL = _with(
    "SELECT dataset_id, (n0 - n1)::DOUBLE * (n0 - n1) / (n0::DOUBLE * n0 + n1::DOUBLE * n1)"
    " AS class_imbalance FROM shape"
)

DISCRETIZE_SQL = _with("SELECT dataset_id, row_id, position::INTEGER AS position, target, bin FROM binned")

FEATURE_ENTROPY_SQL = _with(
    "SELECT e.dataset_id, e.position::INTEGER AS position, n.feature_names[e.position] AS feature,"
    " h_feature, h_target, h_joint FROM entropy e JOIN names n USING (dataset_id)"
)

MUTUAL_INFORMATION_SQL = _with(
    "SELECT m.dataset_id, m.position::INTEGER AS position, n.feature_names[m.position] AS feature,"
    " mi FROM mi m JOIN names n USING (dataset_id)"
)

IRRELEVANT_FEATURES_SQL = _with(
    "SELECT dataset_id, 1 - avg(mi) AS irrelevant_features FROM mi GROUP BY dataset_id"
)

NOISE_RATIO_SQL = _with(
    "SELECT dataset_id, CASE WHEN sum(mi) <> 0 THEN (sum(h_feature) - sum(mi)) / sum(mi) END"
    " AS noise_raw FROM mi GROUP BY dataset_id"
)

IQR_OUTLIERS_SQL = _with(
    "SELECT o.dataset_id, o.position::INTEGER AS position, n.feature_names[o.position] AS feature,"
    " q1, q3, lower, upper, n_outliers FROM outliers o JOIN names n USING (dataset_id)"
)

OUTLIER_RATE_SQL = _with(
    "SELECT o.dataset_id, sum(n_outliers)::DOUBLE / (any_value(s.n_rows) * any_value(s.n_features))"
    " AS outlier FROM outliers o JOIN shape s USING (dataset_id) GROUP BY o.dataset_id"
)

TO_CELLS_SQL = """
WITH rows AS (
SELECT row_id, w.dataset_id AS dataset_id, w.target AS target, w.features AS features,
         w.feature_names AS feature_names
  FROM (SELECT row_id, first({'dataset_id': dataset_id, 'target': target, 'features': features,
                              'feature_names': feature_names}
                             ORDER BY loaded_at, dataset_id NULLS FIRST, target NULLS FIRST,
                                      features NULLS FIRST, feature_names NULLS FIRST) AS w
        FROM module_rows GROUP BY row_id)
)
SELECT dataset_id, row_id, target, position::INTEGER AS position,
       feature_names[position] AS feature,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM (SELECT *, unnest(generate_series(1, len(features))) AS position, unnest(features) AS value
      FROM rows WHERE len(features) > 0)
"""

_NB_STEPS = """
, test_cells AS (
  SELECT dataset_id, row_id, target, unnest(generate_series(1, len(features))) AS position,
         unnest(features) AS value
  FROM split WHERE split = 'test'
),
params AS (
  SELECT dataset_id, position,
         avg(value) FILTER (WHERE target = 0) AS m0, var_pop(value) FILTER (WHERE target = 0) AS v0,
         avg(value) FILTER (WHERE target = 1) AS m1, var_pop(value) FILTER (WHERE target = 1) AS v1,
         var_pop(value) AS va
  FROM cells GROUP BY ALL
),
smoothed AS (
  SELECT dataset_id, position, m0, m1, v0 + 1e-9 * max(va) OVER (PARTITION BY dataset_id) AS v0,
         v1 + 1e-9 * max(va) OVER (PARTITION BY dataset_id) AS v1
  FROM params
),
usable AS (SELECT dataset_id FROM smoothed GROUP BY ALL HAVING min(least(v0, v1)) > 0),
scores AS (
  SELECT t.dataset_id, t.row_id, any_value(t.target) AS target,
         sum(-0.5 * ln(2 * pi() * v0) - (value - m0) ^ 2 / (2 * v0)) AS l0,
         sum(-0.5 * ln(2 * pi() * v1) - (value - m1) ^ 2 / (2 * v1)) AS l1
  FROM test_cells t JOIN smoothed s USING (dataset_id, position)
  WHERE t.dataset_id IN (SELECT dataset_id FROM usable) GROUP BY ALL
)
"""

GAUSSIAN_NB_SQL = _with(_NB_STEPS + """
SELECT s.dataset_id, s.row_id, s.target,
       CASE WHEN ln(h.n1 / h.n_rows) + l1 > ln(h.n0 / h.n_rows) + l0 THEN 1 ELSE 0 END AS prediction
FROM scores s JOIN shape h USING (dataset_id)
""")

NAIVE_BAYES_BENCHMARK_SQL = _with(
    _NB_STEPS
    + """,
predictions AS (
  SELECT s.dataset_id, s.row_id, s.target,
         CASE WHEN ln(h.n1 / h.n_rows) + l1 > ln(h.n0 / h.n_rows) + l0 THEN 1 ELSE 0 END AS prediction
  FROM scores s JOIN shape h USING (dataset_id)
),
recalls AS (
  SELECT dataset_id, target, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS recall
  FROM predictions GROUP BY ALL
),
ba AS (SELECT dataset_id, avg(recall) AS balanced_accuracy FROM recalls GROUP BY ALL)
SELECT v.dataset_id, ba.balanced_accuracy,
       CASE WHEN ba.balanced_accuracy IS NULL THEN 'zero variance' END AS error
FROM valid v LEFT JOIN ba USING (dataset_id) WHERE v.reason IS NULL
"""
)
