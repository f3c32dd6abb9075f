"""DuckDB SQL stating what the score-log jobs return, over the same tables
registered as views under their names."""

from __future__ import annotations

CURRENT_CTE = """
current AS (
  SELECT t15, server, CASE WHEN isnan(anomaly_score) THEN NULL ELSE anomaly_score END AS anomaly_score,
         threshold, dominant_metric, run_id, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY server, t15 ORDER BY exported_at DESC) AS rn FROM score_log)
  WHERE rn = 1
),
flagged AS (
  SELECT *, 'active' AS status, coalesce(anomaly_score >= threshold, false) AS is_anomaly FROM current
),
sustained AS (
  SELECT *, coalesce(sum(CAST(is_anomaly AS INTEGER)) OVER (PARTITION BY server ORDER BY t15
           ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) >= 8, false) AS is_sustained
  FROM flagged
),
started AS (
  SELECT *, coalesce(is_sustained AND NOT lag(is_sustained) OVER (PARTITION BY server ORDER BY t15), false) AS event_start
  FROM sustained
)"""

RESOURCE_CASE = """CASE WHEN lower({x}) LIKE '%cpu%' THEN 'CPU' WHEN lower({x}) LIKE '%disk%' THEN 'DISK'
  WHEN lower({x}) LIKE '%mem%' THEN 'MEMORY' ELSE 'OTHER' END"""
SEVERITY_CASE = """CASE WHEN {x} IS NULL OR isnan({x}) THEN 'LOW' WHEN {x} > 0.80 THEN 'CRITICAL' WHEN {x} > 0.65 THEN 'HIGH'
  WHEN {x} > 0.55 THEN 'MEDIUM' ELSE 'LOW' END"""
RANK_CASE = """CAST(CASE {x} WHEN 'NONE' THEN 0 WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3
  WHEN 'CRITICAL' THEN 4 ELSE 0 END AS INTEGER)"""

EVENTS_CTE = (
    CURRENT_CTE
    + """,
events AS (
  SELECT t15, server, anomaly_score, threshold, dominant_metric, """
    + RESOURCE_CASE.format(x="dominant_metric")
    + """ AS resource, """
    + SEVERITY_CASE.format(x="anomaly_score")
    + """ AS severity
  FROM sustained WHERE is_sustained
),
last_state AS (
  SELECT t15, server, status, anomaly_score, is_anomaly, is_sustained, threshold
  FROM (SELECT *, row_number() OVER (PARTITION BY server ORDER BY t15 DESC) AS rn FROM sustained) WHERE rn = 1
),
last_event AS (
  SELECT server, t15, dominant_metric, severity
  FROM (SELECT *, row_number() OVER (PARTITION BY server ORDER BY t15 DESC) AS rn FROM events) WHERE rn = 1
),
last_start AS (
  SELECT server, CAST(event_start AS INTEGER) AS event_start
  FROM (SELECT *, row_number() OVER (PARTITION BY server ORDER BY t15 DESC) AS rn FROM started) WHERE rn = 1
),
totals AS (
  SELECT coalesce(e.server, s.server) AS server,
         CAST(coalesce(e.event_start_total, 0) + coalesce(s.event_start, 0) AS BIGINT) AS event_start_total
  FROM event_totals e FULL OUTER JOIN last_start s ON e.server = s.server
),
snapshot AS (
  SELECT l.server, coalesce(l.anomaly_score, 0.0) AS score, CAST(l.is_sustained AS INTEGER) AS sustained,
    CASE WHEN NOT l.is_sustained THEN 'NONE' WHEN v.server IS NOT NULL THEN """
    + RESOURCE_CASE.format(x="v.dominant_metric")
    + """ ELSE 'NONE' END AS resource,
    CASE WHEN NOT l.is_sustained THEN 'NONE' WHEN v.server IS NOT NULL THEN v.severity ELSE """
    + SEVERITY_CASE.format(x="coalesce(l.anomaly_score, 0.0)")
    + """ END AS level,
    coalesce(st.event_start, 0) AS event_start,
    coalesce(t.event_start_total, 0) AS event_start_total
  FROM last_state l LEFT JOIN last_event v ON v.server = l.server
  LEFT JOIN last_start st ON st.server = l.server LEFT JOIN totals t ON t.server = l.server
)"""
)

MERGE_SCORE_EXPORTS_SQL = "WITH " + CURRENT_CTE + "\nSELECT * FROM current"
FLAG_ANOMALIES_SQL = "WITH " + CURRENT_CTE + "\nSELECT t15, server, status, anomaly_score, threshold, is_anomaly FROM flagged"
FLAG_SUSTAINED_SQL = "WITH " + CURRENT_CTE + "\nSELECT t15, server, anomaly_score, is_anomaly, is_sustained FROM sustained"
ANOMALOUS_ROWS_SQL = "WITH " + CURRENT_CTE + "\nSELECT t15, server, anomaly_score FROM flagged WHERE is_anomaly"
SUSTAINED_EVENTS_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM events"
LATEST_STATE_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM last_state"
LATEST_EVENT_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM last_event"
LATEST_EVENT_START_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM last_start"
UPDATE_EVENT_COUNTER_SQL = "WITH " + EVENTS_CTE + "\nSELECT * FROM totals"
ALERT_SNAPSHOT_EXPORT_SQL = (
    "WITH "
    + EVENTS_CTE
    + "\nSELECT server, score, sustained, resource, level, "
    + RANK_CASE.format(x="level")
    + " AS level_value, event_start, event_start_total FROM snapshot"
)
ANOMALY_COUNTS_SQL = "WITH " + CURRENT_CTE + "\nSELECT is_anomaly, count(*) AS n FROM flagged GROUP BY is_anomaly ORDER BY n DESC"
RUN_SUMMARY_SQL = (
    "WITH " + CURRENT_CTE + "\nSELECT count(*) AS rows_processed, count(*) FILTER (WHERE is_sustained) AS events_found FROM sustained"
)
SUSTAINED_EPISODES_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
begins AS (
  SELECT *, CASE WHEN is_sustained AND NOT coalesce(lag(is_sustained) OVER (PARTITION BY server ORDER BY t15), false)
                THEN 1 ELSE 0 END AS begins
  FROM sustained
),
runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY server ORDER BY t15 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id2
  FROM begins
)
SELECT server, min(t15) AS start_t15, max(t15) AS end_t15, count(*) AS n_rows, max(anomaly_score) AS peak_score
FROM runs WHERE is_sustained GROUP BY server, run_id2"""
)
SERVER_ALERT_SUMMARY_SQL = (
    "WITH "
    + CURRENT_CTE
    + """
SELECT server, count(*) AS n_rows, count(*) FILTER (WHERE is_anomaly) AS n_anomalous,
  count(*) FILTER (WHERE is_sustained) AS n_sustained, count(*) FILTER (WHERE event_start) AS n_event_starts,
  max(anomaly_score) AS max_score, max(t15) AS last_t15
FROM started GROUP BY server"""
)
RESOURCE_OF_METRIC_SQL = (
    "SELECT dominant_metric, " + RESOURCE_CASE.format(x="dominant_metric") + " AS resource FROM (SELECT DISTINCT dominant_metric FROM score_log)"
)
SEVERITY_OF_SCORE_SQL = (
    "SELECT anomaly_score, " + SEVERITY_CASE.format(x="anomaly_score") + " AS severity FROM (SELECT DISTINCT anomaly_score FROM score_log)"
)
SEVERITY_RANK_SQL = (
    """WITH labels AS (SELECT DISTINCT """
    + SEVERITY_CASE.format(x="anomaly_score")
    + """ AS level FROM score_log),
levels AS (SELECT level FROM labels UNION SELECT lower(level) FROM labels UNION SELECT 'NONE' UNION SELECT NULL)
SELECT level, """
    + RANK_CASE.format(x="level")
    + " AS level_value FROM levels"
)
SCORE_THRESHOLD_SQL = (
    "WITH " + CURRENT_CTE + "\nSELECT quantile_cont(anomaly_score, 0.97) AS threshold, count(anomaly_score) AS n_scores FROM current"
)

_EXPO = [
    ("ia_anomaly_score", "NULL", "NULL", "score"),
    ("ia_anomaly_sustained", "NULL", "NULL", "sustained"),
    ("ia_dominant_resource", "'resource'", "resource", "1"),
    ("ia_anomaly_severity", "'level'", "level", "1"),
    ("ia_anomaly_severity_value", "NULL", "NULL", RANK_CASE.format(x="level")),
    ("ia_event_start", "NULL", "NULL", "event_start"),
    ("ia_event_start_total", "NULL", "NULL", "event_start_total"),
]

PROMETHEUS_EXPOSITION_SQL = (
    "WITH "
    + EVENTS_CTE
    + ",\nsamples AS (\n"
    + "\nUNION ALL\n".join(
        f"  SELECT '{m}' AS metric, server AS exported_instance, CAST({ln} AS VARCHAR) AS label_name, "
        f"CAST({lv} AS VARCHAR) AS label_value, CAST({v} AS DOUBLE) AS value FROM snapshot"
        for m, ln, lv, v in _EXPO
    )
    + """
)
SELECT metric, exported_instance, label_name, label_value, value,
  metric || '{exported_instance="' || replace(replace(replace(exported_instance, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n') || '"'
    || CASE WHEN label_name IS NULL THEN '' ELSE ',' || label_name || '="'
       || replace(replace(replace(label_value, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n') || '"' END
    || '} ' || CASE WHEN value = floor(value) THEN CAST(CAST(value AS BIGINT) AS VARCHAR) ELSE CAST(value AS VARCHAR) END AS line
FROM samples"""
)

BACKFILL_ALERT_HISTORY_SQL = (
    "WITH "
    + CURRENT_CTE
    + """,
graded AS (
  SELECT *, CASE WHEN is_sustained THEN """
    + RESOURCE_CASE.format(x="dominant_metric")
    + """ ELSE 'NONE' END AS resource, CASE WHEN is_sustained THEN """
    + SEVERITY_CASE.format(x="anomaly_score")
    + """ ELSE 'NONE' END AS level
  FROM started
)
SELECT g.server, t15, coalesce(anomaly_score, 0.0) AS score, is_sustained::INT AS sustained, resource, level, """
    + RANK_CASE.format(x="level")
    + """ AS level_value, event_start::INT AS event_start,
  CAST(coalesce(e.event_start_total, 0) + sum(event_start::INT) OVER (PARTITION BY g.server ORDER BY t15) AS BIGINT) AS event_start_total
FROM graded g LEFT JOIN event_totals e ON e.server = g.server"""
)
