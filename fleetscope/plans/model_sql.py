"""DuckDB SQL stating what the model-input jobs return. The model's feature list
comes from ``model_info.feature_names`` at run time; these statements take it as
the stored 16 names by rule (every statistic of cpu, both disks and memory)."""

from __future__ import annotations

import re

from fleetscope.plans.preprocessing_sql import FEATURE_NAMES, feature_cte

MODEL_METRICS = ("cpu_pct", "disk_pct_C:", "disk_pct_D:", "mem_pct")
MODEL_NAMES = tuple(f"{s}_{m}" for s in ("mean", "max", "std", "trend") for m in MODEL_METRICS)


def _col(name: str) -> str:
    return re.sub("[^a-z0-9_]", "", name.lower())


MODEL_COLUMNS = tuple(_col(n) for n in MODEL_NAMES)

BASELINE_CTE = (
    feature_cte(32, strict=False)
    + """,
hosts AS (SELECT DISTINCT regexp_replace(host, '^\\s+|\\s+$', '', 'g') AS h FROM baseline_hosts),
base AS (SELECT * FROM feats WHERE ip IN (SELECT h FROM hosts)),
eligible AS (SELECT instance, count(DISTINCT t15) AS n_buckets FROM base GROUP BY instance HAVING count(DISTINCT t15) >= 1),
train AS (SELECT * FROM base WHERE instance IN (SELECT instance FROM eligible) AND """
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_NAMES)
    + """)"""
)

SELECT_BASELINE_FEATURES_SQL = "WITH " + BASELINE_CTE + "\nSELECT * FROM base"
ELIGIBLE_INSTANCES_SQL = "WITH " + BASELINE_CTE + "\nSELECT * FROM eligible"
FIT_SCALER_SQL = (
    "WITH "
    + BASELINE_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS feature, avg({c}) AS mean, "
        f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM train"
        for i, c in enumerate(FEATURE_NAMES)
    )
)

ALIGNED_CTE = (
    feature_cte(32, strict=False)
    + ",\naligned AS (SELECT t15, instance, ip, "
    + ", ".join(f"coalesce({c}, 0.0) AS {c}" for c in MODEL_COLUMNS)
    + " FROM feats),\nscaler AS (SELECT regexp_replace(lower(feature), '[^a-z0-9_]', '', 'g') AS col, mean, scale FROM scaler_stats)"
)

ALIGN_FEATURES_SQL = "WITH " + ALIGNED_CTE + "\nSELECT * FROM aligned"
STANDARDIZE_FEATURES_SQL = (
    "WITH "
    + ALIGNED_CTE
    + "\nSELECT t15, instance, ip, "
    + ", ".join(
        f"({c} - (SELECT mean FROM scaler WHERE col = '{c}')) / (SELECT scale FROM scaler WHERE col = '{c}') AS {c}"
        for c in MODEL_COLUMNS
    )
    + " FROM aligned"
)
FEATURE_MEANS_SQL = (
    "WITH "
    + ALIGNED_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT CAST({i} AS INTEGER) AS position, '{n}' AS feature, avg({c}) AS mean FROM aligned"
        for i, (n, c) in enumerate(zip(MODEL_NAMES, MODEL_COLUMNS))
    )
)
DOMINANT_FEATURE_SQL = (
    "WITH "
    + ALIGNED_CTE
    + ",\nmeans AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}" for c in MODEL_COLUMNS)
    + " FROM aligned),\ncands AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT f.t15, f.instance, {i} AS pos, '{n}' AS name, abs(f.{c} - m.m_{c}) AS d FROM feats f, means m WHERE f.{c} IS NOT NULL"
        for i, (n, c) in enumerate(zip(MODEL_NAMES, MODEL_COLUMNS))
    )
    + """
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY instance, t15 ORDER BY d DESC, pos) AS rn FROM cands)
SELECT f.t15, f.instance, r.name AS dominant_metric
FROM feats f LEFT JOIN ranked r ON r.instance = f.instance AND r.t15 = f.t15 AND r.rn = 1"""
)
