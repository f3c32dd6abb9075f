"""DuckDB SQL of the drift report, from raw samples in one statement."""

from __future__ import annotations

from fleetscope.plans.model_sql import BASELINE_CTE, MODEL_COLUMNS

BASELINE_DRIFT_REPORT_SQL = (
    "WITH "
    + BASELINE_CTE
    + ",\nwhole AS (SELECT CAST(timezone('UTC', t15) AS DATE) AS day, "
    + ", ".join(MODEL_COLUMNS)
    + " FROM base WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in MODEL_COLUMNS)
    + "),\nlong AS (UNPIVOT whole ON "
    + ", ".join(MODEL_COLUMNS)
    + """ INTO NAME col VALUE x),
days AS (SELECT day, col, count(*) AS n_rows, avg(x) AS mean, stddev_pop(x) AS std FROM long GROUP BY day, col)
SELECT day, s.feature, n_rows, d.mean, d.std, CASE WHEN s.scale <> 0 THEN (d.mean - s.mean) / s.scale END AS mean_shift,
       CASE WHEN s.scale <> 0 THEN d.std / s.scale END AS spread_ratio
FROM days d JOIN scaler_stats s ON regexp_replace(lower(s.feature), '[^a-z0-9_]', '', 'g') = d.col"""
)
