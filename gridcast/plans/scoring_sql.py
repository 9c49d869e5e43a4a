"""Reference SQL (DuckDB dialect) for the forecast-scoring jobs, used as an independent test.

Each constant computes the same table as the job of the same name in
:mod:`gridcast.plans.scoring_jobs`, with row numbers and self-joins.
"""

from gridcast.plans.series_sql import BASE, CURRENT_CTE

#: Current forecasts, origin numbering, aligned pairs (with last week's value) and trimmed pairs.
FORECAST_CTES = """,
cf AS (
  SELECT series_id, model, origin_ts, h, y_pred, run_id, created_at FROM forecasts
  QUALIFY row_number() OVER (PARTITION BY series_id, model, origin_ts, h ORDER BY created_at DESC, run_id DESC) = 1
),
origins AS (
  SELECT series_id, model, origin_ts,
         row_number() OVER (PARTITION BY series_id, model ORDER BY origin_ts) - 1 AS origin_no,
         row_number() OVER (PARTITION BY series_id, model ORDER BY origin_ts DESC) AS rank_desc
  FROM (SELECT DISTINCT series_id, model, origin_ts FROM cf)
),
aligned AS (
  SELECT c.series_id, c.model, c.origin_ts, c.h, c.y_pred, t.value AS y_true, p.value AS y_naive, t.zone_id
  FROM cf c
  JOIN grid t ON t.series_id = c.series_id AND t.ts = c.origin_ts + to_minutes(CAST(c.h * 15 AS BIGINT))
  LEFT JOIN grid p ON p.series_id = t.series_id AND p.rn = t.rn - 672
),
pairs AS (
  SELECT a.* FROM aligned a JOIN origins o USING (series_id, model, origin_ts) WHERE o.rank_desc > 96
),
stitched AS (
  SELECT c.series_id, c.model, CAST(o.origin_no + c.h - 1 AS BIGINT) AS pos, c.origin_ts, c.h,
         c.origin_ts + to_minutes(CAST((c.h - 1) * 15 AS BIGINT)) AS ts_origin,
         c.origin_ts + to_minutes(CAST(c.h * 15 AS BIGINT)) AS ts_target, c.y_pred
  FROM cf c JOIN origins o USING (series_id, model, origin_ts)
  WHERE o.origin_no % 4 = 0 AND c.h <= 4
),
backtest AS (
  SELECT s.series_id, s.model, a.align, a.ts, s.y_pred, t.value AS y_true, p.value AS y_naive
  FROM stitched s
  CROSS JOIN LATERAL (VALUES ('origin', s.ts_origin), ('target', s.ts_target)) AS a(align, ts)
  LEFT JOIN grid t ON t.series_id = s.series_id AND t.ts = a.ts
  LEFT JOIN grid p ON p.series_id = s.series_id AND p.rn = t.rn - 672
)"""

FC = BASE + FORECAST_CTES

LATEST_FORECAST_RUN_SQL = FC + " SELECT * FROM cf"

TRIM_TAIL_SQL = FC + """
SELECT c.series_id, c.model, c.origin_ts, c.h, c.y_pred
FROM cf c JOIN origins o USING (series_id, model, origin_ts) WHERE o.rank_desc > 96
"""

ALIGN_FORECASTS_SQL = FC + " SELECT series_id, model, origin_ts, h, y_pred, y_true FROM aligned"

MAE_OVERALL_SQL = FC + """
SELECT series_id, model, count(*) AS n, avg(abs(y_pred - y_true)) AS mae
FROM pairs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL GROUP BY series_id, model
"""

MAE_BY_HORIZON_SQL = FC + """
SELECT series_id, model, h, count(*) AS n, avg(abs(y_pred - y_true)) AS mae
FROM pairs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL GROUP BY series_id, model, h
"""

RELATIVE_MAE_SQL = FC + """
SELECT series_id, model, avg(abs(y_pred - y_true)) AS mae, avg(y_true) AS mean_true,
       CASE WHEN avg(y_true) <> 0 THEN 100 * avg(abs(y_pred - y_true)) / avg(y_true) END AS rel_mae
FROM pairs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL GROUP BY series_id, model
"""

ERROR_REDUCTION_SQL = FC + """
SELECT series_id, model, count(*) AS n, avg(abs(y_pred - y_true)) AS mae_model,
       avg(abs(y_naive - y_true)) AS mae_naive,
       CASE WHEN avg(abs(y_naive - y_true)) <> 0
            THEN 100 * (1 - avg(abs(y_pred - y_true)) / avg(abs(y_naive - y_true))) END AS reduction
FROM pairs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL AND y_naive IS NOT NULL GROUP BY series_id, model
"""

HORIZON_ERROR_CURVES_SQL = FC + """
SELECT model, h, count(*) AS n, avg(abs(y_pred - y_true)) AS mae_model, avg(abs(y_naive - y_true)) AS mae_naive
FROM pairs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL AND y_naive IS NOT NULL GROUP BY model, h
"""

ZONE_MAE_BY_HORIZON_SQL = FC + """
SELECT zone_id, model, h, count(*) AS n, avg(abs(y_pred - y_true)) AS mae,
       CASE WHEN avg(y_true) <> 0 THEN 100 * avg(abs(y_pred - y_true)) / avg(y_true) END AS rel_mae
FROM pairs WHERE y_pred IS NOT NULL AND y_true IS NOT NULL GROUP BY zone_id, model, h
"""

STITCH_FORECASTS_SQL = FC + " SELECT * FROM stitched"

BACKTEST_TABLE_SQL = FC + " SELECT * FROM backtest"

BACKTEST_MAE_SQL = FC + """
SELECT series_id, model, align, count(*) AS n, avg(abs(y_pred - y_true)) AS mae, avg(y_true) AS mean_true,
       CASE WHEN avg(y_true) <> 0 THEN 100 * avg(abs(y_pred - y_true)) / avg(y_true) END AS pct
FROM backtest WHERE y_pred IS NOT NULL AND y_true IS NOT NULL GROUP BY series_id, model, align
"""

TIME_SLICE_SQL = FC + """
SELECT * FROM backtest WHERE ts >= TIMESTAMP '2023-12-24 00:00:00' AND ts < TIMESTAMP '2023-12-31 00:00:00'
"""

COMPARE_BY_PERIOD_SQL = FC + """,
b AS (SELECT * FROM backtest WHERE align = 'origin')
SELECT series_id, model, 'week' AS grain, CAST(year(ts) AS INTEGER) AS year, CAST(weekofyear(ts) AS INTEGER) AS week,
       CAST(NULL AS DATE) AS day, CAST(NULL AS INTEGER) AS hour,
       avg(y_true) AS mean_true, avg(y_pred) AS mean_model, avg(y_naive) AS mean_naive
FROM b GROUP BY series_id, model, year(ts), weekofyear(ts)
UNION ALL
SELECT series_id, model, 'day', NULL, NULL, CAST(ts AS DATE), NULL, avg(y_true), avg(y_pred), avg(y_naive)
FROM b GROUP BY series_id, model, CAST(ts AS DATE)
UNION ALL
SELECT series_id, model, 'hour', NULL, NULL, CAST(ts AS DATE), CAST(hour(ts) AS INTEGER), avg(y_true), avg(y_pred), avg(y_naive)
FROM b GROUP BY series_id, model, CAST(ts AS DATE), hour(ts)
"""

VALIDATE_BACKTEST_SQL = FC + """
SELECT series_id, model, align, count(*) AS n, avg(abs(y_pred - y_true)) AS mae_model,
       avg(abs(y_naive - y_true)) AS mae_naive, avg(y_true) AS mean_actual,
       CASE WHEN avg(y_true) <> 0 THEN 100 * avg(abs(y_pred - y_true)) / avg(y_true) END AS rel_mae,
       CASE WHEN avg(abs(y_naive - y_true)) <> 0
            THEN 100 * (1 - avg(abs(y_pred - y_true)) / avg(abs(y_naive - y_true))) END AS reduction
FROM backtest WHERE y_pred IS NOT NULL AND y_true IS NOT NULL AND y_naive IS NOT NULL
GROUP BY series_id, model, align
"""

SAVE_FORECAST_BUNDLE_SQL = FC + """
SELECT c.series_id, c.model, c.origin_ts, c.h, c.origin_ts + to_minutes(CAST(c.h * 15 AS BIGINT)) AS target_ts,
       c.y_pred, r.value AS y_true
FROM cf c LEFT JOIN current r ON r.series_id = c.series_id AND r.ts = c.origin_ts + to_minutes(CAST(c.h * 15 AS BIGINT))
"""

PUBLISHER_FORECAST_ERROR_SQL = f"""WITH {CURRENT_CTE},
r AS (
  SELECT series_id, value,
         CASE WHEN isnan(forecast_day_ahead) THEN NULL ELSE forecast_day_ahead END AS da,
         CASE WHEN isnan(forecast_same_day) THEN NULL ELSE forecast_same_day END AS sd
  FROM current
),
a AS (
  SELECT series_id,
         count(abs(da - value)) AS n_day_ahead, avg(abs(da - value)) AS mae_day_ahead,
         count(abs(sd - value)) AS n_same_day, avg(abs(sd - value)) AS mae_same_day,
         avg(CASE WHEN da IS NOT NULL THEN value END) AS mean_day_ahead,
         avg(CASE WHEN sd IS NOT NULL THEN value END) AS mean_same_day
  FROM r GROUP BY series_id
)
SELECT *, CASE WHEN mean_day_ahead <> 0 THEN 100 * mae_day_ahead / mean_day_ahead END AS rel_mae_day_ahead,
          CASE WHEN mean_same_day <> 0 THEN 100 * mae_same_day / mean_same_day END AS rel_mae_same_day
FROM a
"""

ZONE_BACKTEST_SQL = FC.replace("FROM forecasts", "FROM refresh_forecasts") + """,
zone AS (SELECT DISTINCT series_id, zone_id FROM load_series)
SELECT zone_id, model, align, count(DISTINCT series_id) AS n_series, count(*) AS n, avg(abs(y_pred - y_true)) AS mae_model,
       avg(abs(y_naive - y_true)) AS mae_naive, avg(y_true) AS mean_actual,
       CASE WHEN avg(y_true) <> 0 THEN 100 * avg(abs(y_pred - y_true)) / avg(y_true) END AS rel_mae,
       CASE WHEN avg(abs(y_naive - y_true)) <> 0
            THEN 100 * (1 - avg(abs(y_pred - y_true)) / avg(abs(y_naive - y_true))) END AS reduction
FROM backtest JOIN zone USING (series_id) WHERE y_pred IS NOT NULL AND y_true IS NOT NULL AND y_naive IS NOT NULL
GROUP BY zone_id, model, align
"""
