"""DuckDB SQL stating what the preprocessing jobs return, over the same tables
registered as views under their names. Tests run these beside the Spark jobs.

Fragments are shared through ``WITH`` clauses; the feature queries are built from
the metric list and window length by rule.
"""

from __future__ import annotations



STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
TS_LAYOUT = "^(\\d{4}-\\d{2}-\\d{2})[ T](\\d{2}:\\d{2}:\\d{2})(\\.(\\d+))?(Z|\\+00:00)?$"
NUM_LAYOUT = "^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$"

_ts = STRIP.format(x="timestamp_utc")
_val = STRIP.format(x="value")
_inst = STRIP.format(x="instance")

CHECKED_CTE = f"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches({_ts}, '{TS_LAYOUT}') THEN
      timezone('UTC',
        try_strptime(regexp_extract({_ts}, '{TS_LAYOUT}', 1) || ' ' || regexp_extract({_ts}, '{TS_LAYOUT}', 2),
                     '%Y-%m-%d %H:%M:%S')
        + to_microseconds(CAST(rpad(substr(regexp_extract({_ts}, '{TS_LAYOUT}', 4), 1, 6), 6, '0') AS BIGINT)))
    END AS p_ts,
    CASE WHEN {_inst} <> '' THEN {_inst} END AS p_inst,
    CASE WHEN regexp_matches({_val}, '{NUM_LAYOUT}') AND isfinite(TRY_CAST({_val} AS DOUBLE))
         THEN TRY_CAST({_val} AS DOUBLE) END AS p_val
  FROM metric_samples
),
checked AS (
  SELECT *,
    CASE WHEN p_ts IS NULL THEN 'timestamp_utc'
         WHEN p_inst IS NULL THEN 'instance'
         WHEN metric IS NULL OR metric = '' THEN 'metric'
         WHEN p_val IS NULL THEN 'value' END AS reason
  FROM parsed
),
valid AS (
  SELECT p_ts AS timestamp_utc, p_inst AS instance, metric, p_val AS value, received_at,
         to_timestamp(900 * floor(epoch(p_ts) / 900)) AS t15
  FROM checked WHERE reason IS NULL
)"""

METRICS = ("cpu_pct", "disk_pct_C:", "disk_pct_D:", "mem_pct", "net_io")
COLUMNS = ("cpu_pct", "disk_pct_c", "disk_pct_d", "mem_pct", "net_io")

WIDE_CTE = (
    CHECKED_CTE
    + """,
wide AS (
  SELECT t15, instance, regexp_replace(split_part(instance, ':', 1), '^\\s+|\\s+$', '', 'g') AS ip, """
    + ", ".join(f"avg(CASE WHEN metric = '{m}' THEN value END) AS {c}" for m, c in zip(METRICS, COLUMNS))
    + """
  FROM valid WHERE metric IN ("""
    + ", ".join(f"'{m}'" for m in METRICS)
    + """)
  GROUP BY t15, instance
),
bounds AS (SELECT instance, min(t15) AS lo, max(t15) AS hi FROM wide GROUP BY instance),
slots AS (SELECT instance, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS t15 FROM bounds),
gapped AS (
  SELECT s.t15, s.instance, regexp_replace(split_part(s.instance, ':', 1), '^\\s+|\\s+$', '', 'g') AS ip, """
    + ", ".join(f"w.{c}" for c in COLUMNS)
    + """
  FROM slots s LEFT JOIN wide w ON w.instance = s.instance AND w.t15 = s.t15
),
stage1 AS (
  SELECT t15, instance, ip, cpu_pct, coalesce(disk_pct_c, 0.0) AS disk_pct_c,
         coalesce(disk_pct_d, 0.0) AS disk_pct_d, mem_pct, net_io FROM gapped
),
stage2 AS (
  SELECT t15, instance, ip,
    last_value(cpu_pct IGNORE NULLS) OVER (PARTITION BY instance ORDER BY t15
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cpu_pct,
    disk_pct_c, disk_pct_d,
    last_value(mem_pct IGNORE NULLS) OVER (PARTITION BY instance ORDER BY t15
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mem_pct,
    net_io FROM stage1
),
stage3 AS (
  SELECT t15, instance, ip,
    coalesce(cpu_pct, median(cpu_pct) OVER (PARTITION BY instance)) AS cpu_pct,
    disk_pct_c, disk_pct_d,
    coalesce(mem_pct, median(mem_pct) OVER (PARTITION BY instance)) AS mem_pct,
    net_io FROM stage2
),
grid AS (
  SELECT t15, instance, ip, """
    + ", ".join(f"coalesce({c}, (SELECT median({c}) FROM stage3)) AS {c}" for c in COLUMNS)
    + """
  FROM stage3
)"""
)

INGEST_METRIC_SAMPLES_SQL = (
    "WITH " + CHECKED_CTE + "\nSELECT timestamp_utc, instance, metric, value, received_at FROM valid"
)

COERCE_SAMPLE_TYPES_SQL = (
    "WITH " + CHECKED_CTE + "\nSELECT p_ts AS timestamp_utc, instance, metric, p_val AS value, received_at FROM parsed"
)

QUARANTINE_SUMMARY_SQL = (
    "WITH " + CHECKED_CTE + "\nSELECT reason, count(*) AS n_rows FROM checked WHERE reason IS NOT NULL GROUP BY reason"
)

NORMALIZE_INSTANCES_SQL = f"""
SELECT raw_instance, CASE WHEN {STRIP.format(x='raw_instance')} <> '' THEN {STRIP.format(x='raw_instance')} END AS instance
FROM (SELECT DISTINCT instance AS raw_instance FROM metric_samples WHERE instance IS NOT NULL)
"""

HOST_OF_INSTANCE_SQL = f"""
SELECT instance, regexp_replace(split_part(instance, ':', 1), '^\\s+|\\s+$', '', 'g') AS ip
FROM (SELECT DISTINCT {_inst} AS instance FROM metric_samples WHERE {_inst} <> '')
"""

FLOOR_TO_BUCKET_SQL = "WITH " + CHECKED_CTE + "\nSELECT DISTINCT timestamp_utc, t15 FROM valid"

BUCKET_MEANS_SQL = "WITH " + CHECKED_CTE + "\nSELECT t15, instance, metric, avg(value) AS value FROM valid GROUP BY t15, instance, metric"

METRIC_SERIES_SQL = (
    "WITH " + CHECKED_CTE + "\nSELECT t15, instance, avg(value) AS value FROM valid WHERE metric = 'cpu_pct' GROUP BY t15, instance"
)

PIVOT_METRICS_WIDE_SQL = "WITH " + WIDE_CTE + "\nSELECT t15, instance, " + ", ".join(COLUMNS) + " FROM wide"
PREPARE_WIDE_METRICS_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM wide"
FILL_TIME_GAPS_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM gapped"
FILL_ZERO_DISK_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM stage1"
FORWARD_FILL_CPU_MEM_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM stage2"
FILL_SERVER_MEDIAN_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM stage3"
FILL_GLOBAL_MEDIAN_SQL = "WITH " + WIDE_CTE + "\nSELECT * FROM grid"
PREPROCESS_METRIC_GRID_SQL = FILL_GLOBAL_MEDIAN_SQL

GAP_REPORT_SQL = (
    "WITH "
    + WIDE_CTE
    + """,
nexts AS (
  SELECT instance, CAST((epoch(lead(t15) OVER (PARTITION BY instance ORDER BY t15)) - epoch(t15)) / 900 - 1 AS BIGINT) AS missing
  FROM wide
)
SELECT instance, count(*) AS n_observed, CAST(coalesce(sum(missing), 0) AS BIGINT) AS n_gap_rows,
       CAST(coalesce(max(missing), 0) AS BIGINT) AS longest_gap
FROM nexts GROUP BY instance"""
)


def feature_cte(n: int, strict: bool) -> str:
    """``WITH`` body ending in a ``feats`` relation of rolling features over ``grid``."""
    w = f"(PARTITION BY instance ORDER BY t15 ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    diffs = ", ".join(f"{c} - lag({c}) OVER (PARTITION BY instance ORDER BY t15) AS d_{c}" for c in COLUMNS)
    parts = []
    for c in COLUMNS:
        parts.append(f"CASE WHEN count({c}) OVER {w} = {n} THEN avg({c}) OVER {w} END AS mean_{c}")
    for c in COLUMNS:
        parts.append(f"CASE WHEN count({c}) OVER {w} = {n} THEN max({c}) OVER {w} END AS max_{c}")
    for c in COLUMNS:
        if strict:
            parts.append(f"CASE WHEN count({c}) OVER {w} = {n} THEN stddev_samp({c}) OVER {w} END AS std_{c}")
        else:
            parts.append(f"CASE WHEN count({c}) OVER {w} = {n} THEN stddev_pop({c}) OVER {w} ELSE 0.0 END AS std_{c}")
    for c in COLUMNS:
        if strict:
            parts.append(f"CASE WHEN count(d_{c}) OVER {w} = {n} THEN avg(d_{c}) OVER {w} END AS trend_{c}")
        else:
            parts.append(f"coalesce(avg(d_{c}) OVER {w}, 0.0) AS trend_{c}")
    return (
        WIDE_CTE + f",\ndiffed AS (SELECT *, {diffs} FROM grid),\n"
        + "feats AS (SELECT t15, instance, ip, " + ",\n  ".join(parts) + " FROM diffed)"
    )


FEATURE_NAMES = tuple(f"{s}_{c}" for s in ("mean", "max", "std", "trend") for c in COLUMNS)

BUILD_WINDOW_FEATURES_SQL = "WITH " + feature_cte(32, strict=False) + "\nSELECT * FROM feats"
WINDOW_FEATURES_STRICT_SQL = (
    "WITH " + feature_cte(32, strict=True) + "\nSELECT * FROM feats WHERE "
    + " AND ".join(f"{x} IS NOT NULL" for x in FEATURE_NAMES)
)
