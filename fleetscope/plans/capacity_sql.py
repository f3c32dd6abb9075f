"""DuckDB SQL of the disk forecast, which joins every day with every later one."""

from __future__ import annotations

from fleetscope.plans.preprocessing_sql import CHECKED_CTE

FORECAST_DISK_FULL_SQL = (
    "WITH "
    + CHECKED_CTE
    + """,
means AS (
  SELECT t15, instance, metric, avg(value) AS value FROM valid WHERE starts_with(lower(metric), 'disk_pct') GROUP BY ALL
),
levels AS (
  SELECT instance, metric, CAST(timezone('UTC', t15) AS DATE) AS day, median(value) AS level FROM means GROUP BY ALL
),
growth AS (
  SELECT instance, metric, median((b.level - a.level) / (b.day - a.day)) AS g
  FROM levels a JOIN levels b USING (instance, metric) WHERE b.day > a.day GROUP BY ALL
),
newest AS (SELECT instance, metric, max(day) AS last_day, arg_max(level, day) AS used_pct FROM levels GROUP BY ALL),
grown AS (
  SELECT n.*, CASE WHEN abs(g) < 0.0001 THEN 0.0 ELSE g END AS growth_per_day
  FROM newest n LEFT JOIN growth USING (instance, metric)
)
SELECT *, CASE WHEN used_pct >= 100 THEN 0.0 WHEN growth_per_day > 0 THEN (100 - used_pct) / growth_per_day END AS days_to_full
FROM grown"""
)
