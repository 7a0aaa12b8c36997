"""Reference SQL (DuckDB dialect) for the landing-zone jobs that return parsed lines."""

from dqimpact.sources.landing import DECIMAL_PATTERN


def _number(cell: str) -> str:
    return f"CASE WHEN regexp_matches(trim({cell}), '{DECIMAL_PATTERN}') THEN CAST(trim({cell}) AS DOUBLE) END"


_LINES = f"""
lines AS (
  SELECT file_name, line_no, first(text ORDER BY received_at, text) AS text
  FROM raw_lines GROUP BY file_name, line_no
),
hdr AS (
  SELECT file_name,
         list_transform(string_split(regexp_replace(regexp_replace(text, '^' || chr(65279), ''), '[\\s\\r]+$', ''), ','),
                        lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS columns
  FROM lines WHERE line_no = 0
),
p AS (
  SELECT l.file_name, l.line_no, l.text, h.columns, coalesce(list_position(h.columns, 'target'), 0) AS lp,
         len(h.columns) AS nh, string_split(regexp_replace(l.text, '[\\s\\r]+$', ''), ',') AS cells,
         trim(regexp_replace(l.text, '[\\s\\r]+$', '')) = '' AS blank,
         regexp_matches(l.file_name, '(^|/)[0-9]+[.]csv$') AS dsf
  FROM lines l LEFT JOIN hdr h USING (file_name)
),
r AS (
  SELECT p.*, CASE
      WHEN NOT dsf THEN 'not_csv'
      WHEN line_no > 0 AND lp = 0 THEN 'no_label'
      WHEN line_no = 0 THEN NULL
      WHEN blank THEN 'blank'
      WHEN len(cells) > nh THEN 'too_many_cells'
      WHEN len(cells) < nh THEN 'too_few_cells'
      WHEN len(list_filter(range(1, nh + 1), lambda i: i <> lp AND ({_number('cells[i]')}) IS NULL)) > 0
        THEN 'bad_cell'
      WHEN coalesce(({_number('cells[lp]')}) NOT IN (0.0, 1.0), true) THEN 'bad_label'
    END AS reason
  FROM p
)
"""

HEADER_GROUPS_SQL = "WITH " + _LINES.strip() + """
SELECT columns, count(*) AS n_files, list_sort(list(file_name)) AS files, list_contains(columns, 'target') AS has_target
FROM hdr WHERE file_name LIKE '%.csv' GROUP BY columns
"""

QUARANTINE_LANDING_LINES_SQL = "WITH " + _LINES.strip() + """
SELECT file_name, line_no::INTEGER AS line_no, reason, text FROM r WHERE reason IS NOT NULL
"""

READ_LANDING_POOL_SQL = "WITH " + _LINES.strip() + f""",
labelled AS (SELECT *, {_number('cells[lp]')} AS lv FROM p WHERE dsf AND lp > 0 AND line_no > 0 AND NOT blank
             AND len(cells) <= nh)
SELECT TRY_CAST(regexp_extract(file_name, '([^/]*)[.]csv$', 1) AS BIGINT) AS dataset_id, line_no::BIGINT AS row_id,
       CASE WHEN lv IS NOT NULL AND lv = floor(lv) AND abs(lv) < 2147483648 THEN lv::INTEGER END AS target,
       list_transform(list_filter(range(1, nh + 1), lambda i: i <> lp), lambda i: {_number('cells[i]')}) AS features,
       list_transform(list_filter(range(1, nh + 1), lambda i: i <> lp), lambda i: columns[i]) AS feature_names
FROM labelled
"""
