"""Reference SQL (DuckDB dialect) for the feed and grid jobs, used as an independent test.

Each constant computes the same table as the job of the same name in
:mod:`gridcast.plans.series_jobs`, written the plain way -- row numbers and
self-joins over one series at a time -- with tables registered as views under
their own names (``load_series``, ...).
"""

#: The current row of each delivered slot (latest loaded_at, then larger batch_id; NaN is null).
CURRENT_CTE = """
current AS (
  SELECT series_id, zone_id, ts,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         forecast_day_ahead, forecast_same_day, loaded_at, batch_id
  FROM load_series
  QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY loaded_at DESC, batch_id DESC) = 1
)"""

#: The complete grid of each series with a 0-based row number ``rn`` and row count ``nrows``.
GRID_CTE = """
spans AS (
  SELECT series_id, min(zone_id) AS zone_id, min(ts) AS first_ts, max(ts) AS last_ts
  FROM load_series GROUP BY series_id
),
slots AS (
  SELECT series_id, zone_id, first_ts, last_ts,
         unnest(generate_series(first_ts, last_ts, INTERVAL 15 MINUTE)) AS ts
  FROM spans
),
grid AS (
  SELECT s.series_id, s.zone_id, s.ts, c.value, c.ts IS NOT NULL AS delivered, s.first_ts, s.last_ts,
         row_number() OVER (PARTITION BY s.series_id ORDER BY s.ts) - 1 AS rn,
         count(*) OVER (PARTITION BY s.series_id) AS nrows
  FROM slots s LEFT JOIN current c ON c.series_id = s.series_id AND c.ts = s.ts
)"""

BASE = f"WITH {CURRENT_CTE},{GRID_CTE}"

CURRENT_READINGS_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current"

MERGED_DELIVERIES_SQL = CURRENT_READINGS_SQL

REGULARIZE_GRID_SQL = f"{BASE} SELECT series_id, zone_id, ts, value, delivered FROM grid"

GRID_COMPLETENESS_SQL = f"""{BASE},
per AS (
  SELECT series_id, min(first_ts) AS first_ts, min(last_ts) AS last_ts, count(*) AS n_slots,
         count(*) FILTER (WHERE delivered) AS n_delivered,
         count(*) FILTER (WHERE delivered AND value IS NULL) AS n_null
  FROM grid GROUP BY series_id
),
copies AS (
  SELECT series_id, sum(n - 1) AS n_repeat FROM (
    SELECT series_id, count(*) AS n FROM load_series
    GROUP BY series_id, zone_id, ts, value, forecast_day_ahead, forecast_same_day, loaded_at, batch_id
  ) GROUP BY series_id
),
revised AS (
  SELECT series_id, count(*) FILTER (WHERE nb >= 2) AS n_revised FROM (
    SELECT series_id, ts, count(DISTINCT batch_id) AS nb FROM load_series GROUP BY series_id, ts
  ) GROUP BY series_id
)
SELECT p.series_id, p.first_ts, p.last_ts, p.n_slots, p.n_delivered, p.n_slots - p.n_delivered AS n_missing,
       p.n_null, CAST(coalesce(c.n_repeat, 0) AS BIGINT) AS n_repeat, CAST(coalesce(r.n_revised, 0) AS BIGINT) AS n_revised
FROM per p LEFT JOIN copies c USING (series_id) LEFT JOIN revised r USING (series_id)
"""

MISSING_SLOT_RUNS_SQL = f"""{BASE},
gaps AS (
  SELECT series_id, ts, delivered, rn - row_number() OVER (PARTITION BY series_id ORDER BY ts) AS island
  FROM grid WHERE value IS NULL
)
SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_slots,
       count(*) FILTER (WHERE NOT delivered) AS n_undelivered
FROM gaps GROUP BY series_id, island
"""

SEASONAL_FILL_SQL = f"""{BASE}
SELECT g.series_id, g.ts, coalesce(g.value, p.value) AS value,
       g.value IS NULL AND p.value IS NOT NULL AS was_filled
FROM grid g LEFT JOIN grid p ON p.series_id = g.series_id AND p.rn = g.rn - 672
"""

SEASONAL_FILL_UNTIL_STABLE_SQL = f"""{BASE},
src AS (
  SELECT g.series_id, g.ts, max(p.rn) AS src_rn
  FROM grid g JOIN grid p
    ON p.series_id = g.series_id AND p.rn % 672 = g.rn % 672 AND p.rn <= g.rn AND p.value IS NOT NULL
  GROUP BY g.series_id, g.ts
)
SELECT g.series_id, g.ts, p.value, CAST((g.rn - p.rn) / 672 AS INTEGER) AS weeks_back
FROM grid g LEFT JOIN src s ON s.series_id = g.series_id AND s.ts = g.ts
LEFT JOIN grid p ON p.series_id = g.series_id AND p.rn = s.src_rn
"""

LAG_FEATURES_SQL = f"""{BASE}
SELECT g.series_id, g.ts, g.value,
       l1.value AS value_lag_1, l4.value AS value_lag_4, l96.value AS value_lag_96, l672.value AS value_lag_672
FROM grid g
LEFT JOIN grid l1 ON l1.series_id = g.series_id AND l1.rn = g.rn - 1
LEFT JOIN grid l4 ON l4.series_id = g.series_id AND l4.rn = g.rn - 4
LEFT JOIN grid l96 ON l96.series_id = g.series_id AND l96.rn = g.rn - 96
LEFT JOIN grid l672 ON l672.series_id = g.series_id AND l672.rn = g.rn - 672
"""

ROLLING_MEANS_SQL = f"""{BASE}
SELECT series_id, ts,
  CASE WHEN count(value) OVER w4 = 4 THEN avg(value) OVER w4 END AS value_rollmean_4,
  CASE WHEN count(value) OVER w96 = 96 THEN avg(value) OVER w96 END AS value_rollmean_96
FROM grid
WINDOW w4 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w96 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)
"""

HORIZON_TARGETS_SQL = f"""{BASE},
steps AS (SELECT unnest(range(1, 97)) AS h),
wanted AS (
  SELECT o.series_id, o.ts AS origin_ts, s.h, o.rn + s.h AS target_rn
  FROM grid o CROSS JOIN steps s WHERE o.rn + 96 <= o.nrows - 1
)
SELECT w.series_id, w.origin_ts, CAST(w.h AS INTEGER) AS h, t.value AS y_true
FROM wanted w JOIN grid t ON t.series_id = w.series_id AND t.rn = w.target_rn
"""

SEASONAL_NAIVE_SQL = f"""{BASE},
steps AS (SELECT unnest(range(1, 97)) AS h),
wanted AS (
  SELECT o.series_id, o.ts AS origin_ts, s.h, o.rn + s.h - 672 AS naive_rn
  FROM grid o CROSS JOIN steps s
  WHERE o.ts >= TIMESTAMP '2023-05-01 00:00:00' AND o.rn + 96 <= o.nrows - 1
)
SELECT w.series_id, w.origin_ts, CAST(w.h AS INTEGER) AS h, p.value AS y_naive
FROM wanted w LEFT JOIN grid p ON p.series_id = w.series_id AND p.rn = w.naive_rn
"""

NAIVE_HORIZON_ERROR_SQL = f"""{BASE},
steps AS (SELECT unnest(range(1, 97)) AS h),
wanted AS (
  SELECT o.series_id, s.h, o.rn + s.h AS target_rn, o.rn + s.h - 672 AS naive_rn
  FROM grid o CROSS JOIN steps s
  WHERE o.ts >= TIMESTAMP '2023-05-01 00:00:00' AND o.rn < o.nrows - 96
),
pairs AS (
  SELECT w.series_id, w.h, t.value AS target, p.value AS naive
  FROM wanted w
  JOIN grid t ON t.series_id = w.series_id AND t.rn = w.target_rn
  LEFT JOIN grid p ON p.series_id = w.series_id AND p.rn = w.naive_rn
)
SELECT series_id, CAST(h AS INTEGER) AS h, count(*) AS n, avg(abs(naive - target)) AS mae
FROM pairs WHERE naive IS NOT NULL AND target IS NOT NULL GROUP BY series_id, h
"""

#: Calendar parts and flags as plain expressions over ``ts``.
CALENDAR_EXPRS = """
  CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
  CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute, CAST(weekofyear(ts) AS INTEGER) AS week,
  CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week"""

FLAG_EXPRS = """
  CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend,
  (month(ts) = 12 AND day(ts) >= 20) OR (month(ts) = 1 AND day(ts) <= 5) AS is_winter_holiday,
  month(ts) = 8 AS is_summer_holiday,
  month(ts) = 8 AND day(ts) = 15 AS is_august_15,
  CAST(CASE WHEN month(ts) IN (12, 1, 2) THEN 1 WHEN month(ts) IN (3, 4, 5) THEN 2
            WHEN month(ts) IN (6, 7, 8) THEN 3 ELSE 4 END AS INTEGER) AS season,
  CAST(hour(ts) >= 18 OR hour(ts) <= 3 AS INTEGER) AS night_shift"""

CYCLIC_EXPRS = """
  sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
  sin(2 * pi() * day(ts) / 365) AS day_of_year_sin, cos(2 * pi() * day(ts) / 365) AS day_of_year_cos,
  sin(2 * pi() * minute(ts) / 60) AS minute_sin, cos(2 * pi() * minute(ts) / 60) AS minute_cos,
  sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos"""

CALENDAR_FEATURES_SQL = f"""{BASE}
SELECT series_id, ts, {CALENDAR_EXPRS}, dayname(ts) AS day_name, {FLAG_EXPRS},
  CAST((day(ts) - 1) // 7 + 1 AS INTEGER) AS week_in_month,
  hour(ts) + minute(ts) / 60.0 AS fractional_hour
FROM grid
"""

CYCLIC_ENCODING_SQL = f"{BASE} SELECT series_id, ts, {CYCLIC_EXPRS} FROM grid"

TEMPORAL_FEATURES_SQL = f"""{BASE},
lagged AS (
  SELECT g.*, lag(value, 1) OVER w AS value_lag_1, lag(value, 4) OVER w AS value_lag_4,
         lag(value, 96) OVER w AS value_lag_96, lag(value, 672) OVER w AS value_lag_672,
         CASE WHEN count(value) OVER w4 = 4 THEN avg(value) OVER w4 END AS value_rollmean_4,
         CASE WHEN count(value) OVER w96 = 96 THEN avg(value) OVER w96 END AS value_rollmean_96
  FROM grid g
  WINDOW w AS (PARTITION BY series_id ORDER BY ts),
         w4 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         w96 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)
)
SELECT series_id, ts, value, {CALENDAR_EXPRS}, {FLAG_EXPRS},
  value_lag_1, value_lag_4, value_lag_96, value_lag_672, value_rollmean_4, value_rollmean_96, {CYCLIC_EXPRS}
FROM lagged
"""

PERIOD_MEANS_SQL = f"""{BASE}
SELECT series_id, ts,
  avg(value) OVER (PARTITION BY series_id, year(ts)) AS value_year_avg,
  avg(value) OVER (PARTITION BY series_id, year(ts), month(ts)) AS value_month_avg,
  avg(value) OVER (PARTITION BY series_id, year(ts), month(ts), day(ts)) AS value_day_avg,
  avg(value) OVER (PARTITION BY series_id, year(ts), month(ts), day(ts), hour(ts)) AS value_hour_avg,
  avg(value) OVER (PARTITION BY series_id, year(ts), month(ts), day(ts), hour(ts), minute(ts)) AS value_minute_avg,
  avg(value) OVER (PARTITION BY series_id, year(ts), weekofyear(ts)) AS value_week_avg
FROM grid
"""

SPLIT_BY_TIME_SQL = f"""{BASE}
SELECT series_id, ts, CASE WHEN ts >= TIMESTAMP '2023-05-01 00:00:00' THEN 'test' ELSE 'train' END AS set FROM grid
"""

CALENDAR_SLICE_SQL = f"""{BASE}
SELECT series_id, ts, value FROM grid
WHERE year(ts) = 2022 AND month(ts) = 7 AND (day(ts) - 1) // 7 + 1 = 3
"""

MISSING_REPORT_SQL = f"""{BASE},
filled AS (
  SELECT g.series_id, g.ts, g.rn, g.nrows, coalesce(g.value, p.value) AS fv, coalesce(nx.value, np.value) AS next_value
  FROM grid g
  LEFT JOIN grid p ON p.series_id = g.series_id AND p.rn = g.rn - 672
  LEFT JOIN grid nx ON nx.series_id = g.series_id AND nx.rn = g.rn + 1
  LEFT JOIN grid np ON np.series_id = g.series_id AND np.rn = g.rn - 671
)
SELECT series_id, count(*) AS n_rows,
  count(*) FILTER (WHERE fv IS NULL) AS n_missing,
  count(*) FILTER (WHERE fv IS NULL AND ts < TIMESTAMP '2023-05-01 00:00:00') AS n_missing_train,
  count(*) FILTER (WHERE ts < TIMESTAMP '2023-05-01 00:00:00' AND (next_value IS NULL OR rn >= nrows - 96)) AS n_no_first_target
FROM filled GROUP BY series_id
"""

#: The 96 future values of a row, or 96 nulls when fewer than 96 rows follow.
TARGETS_EXPR = (
    "CASE WHEN lead(ts, 96) OVER w IS NOT NULL THEN ["
    + ", ".join(f"lead(value, {h}) OVER w" for h in range(1, 97))
    + "] ELSE list_resize(CAST([] AS DOUBLE[]), 96) END"
)

TRAINING_TABLE_SQL = f"""{BASE},
lagged AS (
  SELECT g.*, lag(value, 1) OVER w AS value_lag_1, lag(value, 4) OVER w AS value_lag_4,
         lag(value, 96) OVER w AS value_lag_96, lag(value, 672) OVER w AS value_lag_672,
         CASE WHEN count(value) OVER w4 = 4 THEN avg(value) OVER w4 END AS value_rollmean_4,
         CASE WHEN count(value) OVER w96 = 96 THEN avg(value) OVER w96 END AS value_rollmean_96,
         {TARGETS_EXPR} AS targets
  FROM grid g
  WINDOW w AS (PARTITION BY series_id ORDER BY ts),
         w4 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
         w96 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 96 PRECEDING AND 1 PRECEDING)
)
SELECT series_id, ts, CASE WHEN ts >= TIMESTAMP '2023-05-01 00:00:00' THEN 'test' ELSE 'train' END AS set,
  value, {CALENDAR_EXPRS}, {FLAG_EXPRS},
  value_lag_1, value_lag_4, value_lag_96, value_lag_672, value_rollmean_4, value_rollmean_96, {CYCLIC_EXPRS},
  targets
FROM lagged
"""

TRAINING_TABLE_PURGED_SQL = f"""SELECT * FROM ({TRAINING_TABLE_SQL})
WHERE ts < TIMESTAMP '2023-04-30 00:00:00' OR ts >= TIMESTAMP '2023-05-01 00:00:00'
"""

READING_ANOMALIES_SQL = f"""WITH {CURRENT_CTE},
usual AS (
  SELECT series_id, dayofweek(ts) AS d, CAST(ts AS TIME) AS t, median(value) AS usual
  FROM current WHERE value IS NOT NULL GROUP BY ALL
)
SELECT c.series_id, c.ts, CASE WHEN value = 0 THEN 'zero' ELSE 'spike' END AS kind, value, usual, value / usual AS ratio
FROM current c JOIN usual u ON u.series_id = c.series_id AND u.d = dayofweek(c.ts) AND u.t = CAST(c.ts AS TIME)
WHERE usual > 0 AND (value = 0 OR value > 5 * usual)
"""
