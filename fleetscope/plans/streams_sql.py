"""DuckDB SQL stating the final tables of the streaming jobs."""

from __future__ import annotations

from fleetscope.plans.alerting_sql import ALERT_SNAPSHOT_EXPORT_SQL, CURRENT_CTE, MERGE_SCORE_EXPORTS_SQL
from fleetscope.plans.preprocessing_sql import CHECKED_CTE, INGEST_METRIC_SAMPLES_SQL

INGEST_SAMPLES_STREAM_SQL = INGEST_METRIC_SAMPLES_SQL

STREAM_BUCKET_MEANS_SQL = (
    "WITH "
    + CHECKED_CTE
    + "\nSELECT t15, instance, metric, avg(value) AS value, count(*) AS n_samples FROM valid GROUP BY t15, instance, metric"
)

STREAM_MERGE_SCORE_EXPORTS_SQL = MERGE_SCORE_EXPORTS_SQL

ALERT_STREAM_STATE_SQL = """
WITH s AS (
  SELECT server, t15, exported_at,
         coalesce(NOT isnan(anomaly_score) AND anomaly_score >= threshold, false) AS a
  FROM score_log
),
o AS (
  SELECT *, max(t15) OVER (PARTITION BY server ORDER BY exported_at, t15
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM s
),
acc AS (SELECT * FROM o WHERE prev_max IS NULL OR t15 > prev_max),
g AS (
  SELECT *, sum(CASE WHEN a THEN 0 ELSE 1 END) OVER (PARTITION BY server ORDER BY t15 ROWS UNBOUNDED PRECEDING) AS grp
  FROM acc
),
r AS (
  SELECT *, sum(CASE WHEN a THEN 1 ELSE 0 END) OVER (PARTITION BY server, grp ORDER BY t15 ROWS UNBOUNDED PRECEDING) AS run
  FROM g
),
f AS (SELECT *, run >= 8 AS sus FROM r),
st AS (
  SELECT *, sus AND NOT coalesce(lag(sus) OVER (PARTITION BY server ORDER BY t15), false) AS start,
         row_number() OVER (PARTITION BY server ORDER BY t15 DESC) AS rn
  FROM f
)
SELECT server, max(CASE WHEN rn = 1 THEN t15 END) AS last_t15,
       CAST(max(CASE WHEN rn = 1 THEN run END) AS INTEGER) AS run_length,
       bool_or(CASE WHEN rn = 1 THEN sus END) AS is_sustained,
       CAST(count(*) FILTER (WHERE start) AS BIGINT) AS event_starts
FROM st GROUP BY server"""

ALERT_SNAPSHOT_STREAM_SQL = (
    "WITH "
    + CURRENT_CTE
    + ",\nbegun AS (SELECT server, count_if(event_start) AS n FROM started GROUP BY server),\nexported AS ("
    + ALERT_SNAPSHOT_EXPORT_SQL
    + """)
SELECT x.* REPLACE (CAST(coalesce(e.event_start_total, 0) + n AS BIGINT) AS event_start_total)
FROM exported x JOIN begun USING (server) LEFT JOIN event_totals e USING (server)"""
)
