"""Reference SQL (DuckDB dialect) for the profile and zone jobs, used as an independent test.

The approximate jobs have no exact reference; their tests check the allowed
error against exact counts and ranks instead.
"""

from gridcast.plans.series_sql import BASE, CURRENT_CTE

#: Grid values after the single one-week fill.
FILLED = BASE + """,
filled AS (
  SELECT g.series_id, g.ts, coalesce(g.value, p.value) AS value
  FROM grid g LEFT JOIN grid p ON p.series_id = g.series_id AND p.rn = g.rn - 672
)"""

PROFILE_MONTHLY_SQL = FILLED + """
SELECT series_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       avg(value) AS mean_value, count(value) AS n_values
FROM filled GROUP BY series_id, year(ts), month(ts)
"""

PROFILE_WEEKLY_SQL = FILLED + """,
weeks AS (
  SELECT series_id, year(ts) AS y, weekofyear(ts) AS w, avg(value) AS mean_value
  FROM filled GROUP BY series_id, year(ts), weekofyear(ts)
),
touch AS (SELECT DISTINCT series_id, year(ts) AS y, month(ts) AS m, weekofyear(ts) AS w FROM filled)
SELECT t.series_id, CAST(t.y AS INTEGER) AS year, CAST(t.m AS INTEGER) AS month, CAST(t.w AS INTEGER) AS week,
       k.mean_value
FROM touch t JOIN weeks k ON k.series_id = t.series_id AND k.y = t.y AND k.w = t.w
"""

PROFILE_WEEKDAY_SQL = FILLED + """
SELECT series_id, CAST(year(ts) AS INTEGER) AS year, CAST((day(ts) - 1) // 7 + 1 AS INTEGER) AS week_in_month,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, dayname(ts) AS day_name, avg(value) AS mean_value
FROM filled WHERE month(ts) = 4 AND (day(ts) - 1) // 7 + 1 <= 4
GROUP BY ALL
"""

PROFILE_HOURLY_SQL = FILLED + """
SELECT series_id, CAST((day(ts) - 1) // 7 + 1 AS INTEGER) AS week_in_month,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, avg(value) AS mean_value
FROM filled WHERE year(ts) = 2022 AND month(ts) = 7 AND (day(ts) - 1) // 7 + 1 BETWEEN 1 AND 4
GROUP BY ALL
"""

PROFILE_INTRADAY_SQL = FILLED + """
SELECT series_id, ts, CAST(month(ts) AS INTEGER) AS month, hour(ts) + minute(ts) / 60.0 + second(ts) / 3600.0 AS fractional_hour,
       value
FROM filled WHERE year(ts) = 2022 AND day(ts) = 17
"""

ROLLUP_CTE = f"""WITH {CURRENT_CTE},
rollup AS (
  SELECT c.zone_id, z.zone_name, c.ts, sum(c.value) AS load, count(c.value) AS n_series,
         count(*) FILTER (WHERE c.value IS NULL) AS n_null
  FROM current c LEFT JOIN zones z ON z.zone_id = c.zone_id
  GROUP BY c.zone_id, z.zone_name, c.ts
)"""

ZONE_LOAD_ROLLUP_SQL = ROLLUP_CTE + " SELECT * FROM rollup"

ZONE_PROFILE_MONTHLY_SQL = ROLLUP_CTE + """
SELECT zone_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       avg(load) AS mean_load, max(load) AS peak_load, count(*) AS n_slots, avg(n_series) AS mean_series
FROM rollup GROUP BY zone_id, year(ts), month(ts)
"""

CATALOG_RECONCILIATION_SQL = """
WITH fed AS (SELECT series_id, min(zone_id) AS feed_zone FROM load_series GROUP BY series_id),
reg AS (SELECT series_id, min(upper(trim(zone_id))) AS catalog_zone FROM series_catalog GROUP BY series_id)
SELECT coalesce(f.series_id, r.series_id) AS series_id, f.series_id IS NOT NULL AS in_feed,
       r.series_id IS NOT NULL AS in_catalog, f.feed_zone, r.catalog_zone,
       CASE WHEN f.feed_zone IS NOT NULL AND r.catalog_zone IS NOT NULL THEN f.feed_zone = r.catalog_zone END AS zone_match
FROM fed f FULL OUTER JOIN reg r ON r.series_id = f.series_id
"""

#: Exact counterpart of the approximate distinct count, for checking the allowed error.
EXACT_SERIES_PER_ZONE_SQL = """
SELECT zone_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT series_id) AS n_series, count(*) AS n_rows
FROM load_series GROUP BY ALL
"""

#: Values per series and hour, for checking the ranks of the approximate percentiles.
HOURLY_VALUES_SQL = f"""WITH {CURRENT_CTE}
SELECT series_id, CAST(hour(ts) AS INTEGER) AS hour, value FROM current WHERE value IS NOT NULL
"""
