"""Reference SQL (DuckDB dialect) for the pool inventory and catalogue jobs."""

from dqimpact.plans.pool_sql import _with as _with_prepared

_ROWS = """
rows AS (
SELECT row_id, w.dataset_id AS dataset_id, w.target AS target, w.features AS features,
         w.feature_names AS feature_names
  FROM (SELECT row_id, first({'dataset_id': dataset_id, 'target': target, 'features': features,
                              'feature_names': feature_names}
                             ORDER BY loaded_at, dataset_id NULLS FIRST, target NULLS FIRST,
                                      features NULLS FIRST, feature_names NULLS FIRST) AS w
        FROM module_rows GROUP BY row_id)
),
first_names AS (
  SELECT dataset_id, arg_min(feature_names, row_id) AS feature_names FROM rows GROUP BY dataset_id
),
cells AS (
  SELECT dataset_id, unnest(generate_series(1, len(features))) AS position, unnest(features) AS value FROM rows
),
positions AS (
  SELECT dataset_id, position, count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS d,
         min(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS v,
         count(value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS n_values
  FROM cells GROUP BY ALL
)
"""

POOL_INVENTORY_SQL = "WITH " + _ROWS.strip() + """,
g AS (
  SELECT dataset_id, features, count(*) AS g_rows, count(target) AS g_lab, count(DISTINCT target) AS g_t
  FROM rows GROUP BY dataset_id, features
),
gs AS (
  SELECT dataset_id, sum(CASE WHEN g_rows > 1 THEN g_rows ELSE 0 END) AS n_repeated,
         sum(CASE WHEN g_t > 1 THEN g_lab ELSE 0 END) AS n_conflicting
  FROM g GROUP BY dataset_id
),
const AS (SELECT dataset_id, count(*) AS n_constant FROM positions WHERE d <= 1 GROUP BY dataset_id),
base AS (
  SELECT dataset_id, count(*) AS n_rows, max(len(features))::INTEGER AS n_features, sum(len(features)) AS n_cells,
         count(DISTINCT feature_names) AS n_headers,
         sum(len(list_filter(features, lambda x: x IS NULL OR isnan(x)))) AS n_null_cells,
         count_if(target IS NULL) AS n_null_target, count_if(target = 1) AS n_pos, count_if(target = 0) AS n_neg
  FROM rows GROUP BY dataset_id
)
SELECT b.dataset_id, n_rows, n_features, n_cells, n_headers, coalesce(n_constant, 0) AS n_constant,
       coalesce(n_repeated, 0) AS n_repeated, coalesce(n_conflicting, 0) AS n_conflicting,
       n_null_cells, n_null_target, n_pos, n_neg
FROM base b LEFT JOIN gs USING (dataset_id) LEFT JOIN const USING (dataset_id)
"""

CONSTANT_FEATURES_SQL = "WITH " + _ROWS.strip() + """
SELECT p.dataset_id, p.position::INTEGER AS position, f.feature_names[p.position] AS feature, p.v AS value, p.n_values
FROM positions p JOIN first_names f USING (dataset_id) WHERE p.d <= 1
"""

CONFLICTING_LABEL_ROWS_SQL = "WITH " + _ROWS.strip() + """,
lab AS (SELECT * FROM rows WHERE target IS NOT NULL),
g AS (
  SELECT dataset_id, features, count(*) AS gs, count_if(target = 1) AS np
  FROM lab GROUP BY dataset_id, features HAVING count_if(target = 1) > 0 AND count_if(target = 0) > 0
)
SELECT l.dataset_id, l.row_id, l.target, g.gs AS group_size, g.np AS n_positive
FROM lab l JOIN g ON l.dataset_id = g.dataset_id AND l.features IS NOT DISTINCT FROM g.features
"""

FEATURE_SUMMARY_STATS_SQL = _with_prepared(
    """
, allcells AS (
  SELECT r.dataset_id, unnest(generate_series(1, len(r.features))) AS position, unnest(r.features) AS value
  FROM rows r JOIN valid v USING (dataset_id) WHERE v.reason IS NULL
)
SELECT a.dataset_id, a.position::INTEGER AS position, any_value(n.feature_names[a.position]) AS feature,
       count(value) AS n, min(value) AS min, max(value) AS max, avg(value) AS mean, stddev_samp(value) AS sd,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75
FROM allcells a JOIN names n USING (dataset_id) GROUP BY a.dataset_id, a.position
"""
)

CATALOG_RECONCILIATION_SQL = """
WITH rows AS (
SELECT row_id, w.dataset_id AS dataset_id, w.target AS target, w.features AS features,
         w.feature_names AS feature_names
  FROM (SELECT row_id, first({'dataset_id': dataset_id, 'target': target, 'features': features,
                              'feature_names': feature_names}
                             ORDER BY loaded_at, dataset_id NULLS FIRST, target NULLS FIRST,
                                      features NULLS FIRST, feature_names NULLS FIRST) AS w
        FROM module_rows GROUP BY row_id)
),
p AS (
  SELECT dataset_id, count(*) AS actual_rows, count(DISTINCT feature_names) AS lists, min(feature_names) AS names
  FROM rows GROUP BY dataset_id
),
c AS (SELECT dataset_id, declared_rows, header FROM dataset_catalog WHERE zone = 'pool')
SELECT coalesce(c.dataset_id, p.dataset_id) AS dataset_id, c.dataset_id IS NOT NULL AS in_catalog,
       p.dataset_id IS NOT NULL AS in_pool, c.declared_rows::INTEGER AS declared_rows,
       coalesce(p.actual_rows, 0) AS actual_rows,
       CASE WHEN p.dataset_id IS NOT NULL AND c.declared_rows IS NOT NULL THEN c.declared_rows = p.actual_rows END
         AS rows_match,
       CASE WHEN c.dataset_id IS NOT NULL AND p.dataset_id IS NOT NULL
            THEN p.lists = 1 AND c.header = array_to_string(p.names, ',') || ',target' END AS header_match
FROM c FULL OUTER JOIN p ON c.dataset_id = p.dataset_id
"""

FAMILY_SCHEMA_CHECK_SQL = """
WITH rows AS (
SELECT row_id, w.dataset_id AS dataset_id, w.target AS target, w.features AS features,
         w.feature_names AS feature_names
  FROM (SELECT row_id, first({'dataset_id': dataset_id, 'target': target, 'features': features,
                              'feature_names': feature_names}
                             ORDER BY loaded_at, dataset_id NULLS FIRST, target NULLS FIRST,
                                      features NULLS FIRST, feature_names NULLS FIRST) AS w
        FROM module_rows GROUP BY row_id)
),
per AS (
  SELECT dataset_id, count(DISTINCT feature_names) AS n_lists, arg_min(feature_names, row_id) AS names
  FROM rows GROUP BY dataset_id
),
j AS (
  SELECT per.*, c.family, f.feature_names AS fam
  FROM per LEFT JOIN (SELECT dataset_id, family FROM dataset_catalog WHERE zone = 'pool') c USING (dataset_id)
  LEFT JOIN metric_families f ON f.family = c.family
),
d AS (
  SELECT *, list_sort(list_distinct(list_filter(fam, lambda x: NOT list_contains(names, x)))) AS miss,
         list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(fam, x)))) AS extra_names
  FROM j
)
SELECT dataset_id, family, n_lists,
       CASE WHEN fam IS NOT NULL THEN miss END AS missing,
       CASE WHEN fam IS NOT NULL THEN extra_names END AS extra,
       CASE WHEN fam IS NOT NULL THEN len(miss) = 0 AND len(extra_names) = 0 AND names <> fam END AS reordered,
       CASE WHEN fam IS NULL THEN 'no_family' WHEN n_lists > 1 THEN 'ragged'
            WHEN len(miss) > 0 OR len(extra_names) > 0 THEN 'mismatch' ELSE 'ok' END AS status
FROM d
"""

DISCOVER_DATASETS_SQL = """
SELECT DISTINCT file_name AS path, regexp_extract(file_name, '([^/]*)\\.csv$', 1) AS stem,
       TRY_CAST(regexp_extract(file_name, '([^/]*)\\.csv$', 1) AS BIGINT) AS dataset_id
FROM dataset_catalog
WHERE file_name LIKE '%.csv' AND regexp_matches(regexp_extract(file_name, '([^/]*)\\.csv$', 1), '^[0-9]+$')
"""
