r"""Reference SQL (DuckDB dialect) for the day-block jobs, used as an independent test."""

LINES_CTES = r"""
kept AS (
  SELECT file, line_no, regexp_replace(text, '\r$', '') AS text FROM load_blocks
  WHERE regexp_matches(file, '^drop/[^/]*\.csv$')
  QUALIFY row_number() OVER (PARTITION BY file, line_no ORDER BY text) = 1
),
raw AS (
  SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY line_no) - 1 AS INTEGER) AS row_no,
         string_split(text, ',') AS cells
  FROM kept WHERE text <> ''
),
scan AS (SELECT file, row_no, cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, cells[4] AS c3 FROM raw),
blk AS (
  SELECT *, row_no // 100 AS b, row_no % 100 AS pos, max(row_no) OVER (PARTITION BY file) AS last_row FROM scan
),
dated AS (
  SELECT *, max(CASE WHEN pos = 0 THEN right(c0, 10) END) OVER (PARTITION BY file, b) AS date_text
  FROM blk WHERE b < (last_row + 1) // 100
),
readings AS (
  SELECT file, CAST(b AS INTEGER) AS block_no, CAST(pos - 2 AS INTEGER) AS slot, date_text,
         c0 AS time_text, c1 AS day_ahead_text, c2 AS same_day_text, c3 AS value_text
  FROM dated WHERE pos BETWEEN 2 AND 97
),
typed AS (
  SELECT regexp_extract(regexp_extract(file, '([^/]+)$', 1), '^(.*)_[0-9]{6}', 1) AS series_id, file, block_no, slot,
         make_timestamp(CAST(regexp_extract(trim(date_text), '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', 3) AS BIGINT),
                        CAST(regexp_extract(trim(date_text), '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', 2) AS BIGINT),
                        CAST(regexp_extract(trim(date_text), '^([0-9]{2})/([0-9]{2})/([0-9]{4})$', 1) AS BIGINT),
                        CAST(regexp_extract(trim(time_text), '^([0-9]{1,2}):([0-9]{2})$', 1) AS BIGINT),
                        CAST(regexp_extract(trim(time_text), '^([0-9]{1,2}):([0-9]{2})$', 2) AS BIGINT), 0) AS ts,
         CASE WHEN regexp_matches(trim(value_text), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(value_text) AS DOUBLE) END AS value,
         CASE WHEN regexp_matches(trim(day_ahead_text), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(day_ahead_text) AS DOUBLE) END AS forecast_day_ahead,
         CASE WHEN regexp_matches(trim(same_day_text), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(same_day_text) AS DOUBLE) END AS forecast_same_day
  FROM readings
),
ingested AS (
  SELECT series_id, file, ts,
         coalesce(value, lag(value, 672) OVER (PARTITION BY file ORDER BY block_no, slot)) AS value,
         forecast_day_ahead, forecast_same_day
  FROM typed
)"""

SCAN_DAY_BLOCKS_SQL = f"WITH {LINES_CTES} SELECT * FROM scan"

BLOCK_READINGS_SQL = f"WITH {LINES_CTES} SELECT * FROM readings"

INGEST_DAY_BLOCK_FILES_SQL = f"WITH {LINES_CTES} SELECT * FROM ingested"

UNION_HISTORY_SQL = f"""WITH {LINES_CTES}
SELECT series_id, CAST(row_number() OVER (PARTITION BY series_id ORDER BY ts, file) - 1 AS BIGINT) AS position,
       file, ts, value, forecast_day_ahead, forecast_same_day
FROM ingested
"""

DAY_BLOCK_VALIDATION_SQL = rf"""WITH {LINES_CTES},
counts AS (
  SELECT file, count(*) FILTER (WHERE text <> '') AS n_rows, count(*) FILTER (WHERE text = '') AS n_blank
  FROM kept GROUP BY file
),
seqs AS (
  SELECT k.file, coalesce(string_agg(k2.text, chr(10) ORDER BY k2.line_no), '') AS seq
  FROM counts k LEFT JOIN kept k2 ON k2.file = k.file AND k2.text <> '' GROUP BY k.file
),
cells AS (
  SELECT file,
    count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(value_text), '^[+-]?[0-9]+(\.[0-9]+)?$'), false)) AS n_bad_value,
    count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(day_ahead_text), '^[+-]?[0-9]+(\.[0-9]+)?$'), false)
                        OR NOT coalesce(regexp_matches(trim(same_day_text), '^[+-]?[0-9]+(\.[0-9]+)?$'), false)) AS n_bad_forecast
  FROM readings GROUP BY file
)
SELECT c.file, c.n_rows, c.n_blank, CAST(c.n_rows // 100 AS BIGINT) AS n_blocks,
       c.n_rows - 100 * (c.n_rows // 100) AS n_leftover,
       CAST(coalesce(x.n_bad_value, 0) AS BIGINT) AS n_bad_value, CAST(coalesce(x.n_bad_forecast, 0) AS BIGINT) AS n_bad_forecast,
       (SELECT count(*) FROM seqs s2 WHERE s2.seq = s.seq) > 1 AS is_copy
FROM counts c JOIN seqs s USING (file) LEFT JOIN cells x USING (file)
"""
