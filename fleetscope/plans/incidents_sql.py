"""DuckDB SQL of the incident jobs, which pairs every incident with every alert and runs
every policy by itself."""

from __future__ import annotations

from fleetscope.plans.alerting_sql import CURRENT_CTE, RESOURCE_CASE, SUSTAINED_EPISODES_SQL
from fleetscope.plans.preprocessing_sql import CHECKED_CTE

INCIDENTS_CTE = """
labelled AS (SELECT server, t15, max(is_incident) = 1 AS positive FROM review_labels GROUP BY ALL),
begun AS (
  SELECT server, t15, coalesce(t15 - lag(t15) OVER (PARTITION BY server ORDER BY t15) > INTERVAL 15 MINUTE, true) AS begins
  FROM labelled WHERE positive
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY server ORDER BY t15) AS number FROM begun)"""

INCIDENT_DETECTION_REPORT_SQL = (
    "WITH "
    + CURRENT_CTE
    + ","
    + INCIDENTS_CTE
    + """,
incidents AS (
  SELECT server, min(t15) AS start_t15, max(t15) AS end_t15, count(*) AS n_buckets,
         count_if(coalesce(is_anomaly, false)) AS n_anomalous
  FROM numbered LEFT JOIN flagged USING (server, t15) GROUP BY server, number
),
alerts AS ("""
    + SUSTAINED_EPISODES_SQL
    + """),
caught AS (
  SELECT i.*, min(a.start_t15) AS alert_t15
  FROM incidents i LEFT JOIN alerts a ON a.server = i.server AND a.start_t15 <= i.end_t15 AND a.end_t15 >= i.start_t15
  GROUP BY ALL
)
SELECT server, start_t15, end_t15, n_buckets, CAST(n_anomalous AS BIGINT) AS n_anomalous,
       alert_t15 IS NOT NULL AS is_detected, alert_t15, (epoch(alert_t15) - epoch(start_t15)) / 60.0 AS delay_minutes
FROM caught"""
)

COMPARE_ALERT_POLICIES_SQL = (
    "WITH "
    + CURRENT_CTE
    + ","
    + INCIDENTS_CTE
    + """,
incidents AS (SELECT server, min(t15) AS s, max(t15) AS e FROM numbered GROUP BY server, number),
sorted AS (SELECT list(anomaly_score ORDER BY anomaly_score) AS v FROM current WHERE anomaly_score IS NOT NULL),
thresholds AS (
  SELECT p::INT AS percentile, v[lo + 1] + fraction * (v[hi + 1] - v[lo + 1]) AS threshold
  FROM (
    SELECT p, v, (p * (len(v) - 1)) // 100 AS lo, (p * (len(v) - 1) + 99) // 100 AS hi, (p * (len(v) - 1)) % 100 / 100.0::DOUBLE AS fraction
    FROM sorted, range(90, 100) AS r(p)
  )
),
policies AS (SELECT percentile, threshold, k::INT AS sustain_rows FROM thresholds, unnest([1, 2, 4, 8, 16]) AS u(k)),
marked AS (
  SELECT percentile, sustain_rows, server, t15, row_number() OVER w AS place,
         sum(CASE WHEN coalesce(anomaly_score >= policies.threshold, false) THEN 0 ELSE 1 END) OVER w AS breaks
  FROM current, policies WINDOW w AS (PARTITION BY percentile, sustain_rows, server ORDER BY t15 ROWS UNBOUNDED PRECEDING)
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY percentile, sustain_rows, server, breaks ORDER BY t15)
            - CASE WHEN breaks > 0 THEN 1 ELSE 0 END AS run
  FROM marked
),
alerts AS (
  SELECT percentile, sustain_rows, server, min(t15) AS s, max(t15) AS e FROM runs WHERE run >= sustain_rows
  GROUP BY percentile, sustain_rows, server, breaks
),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM labelled l WHERE l.server = a.server AND l.t15 BETWEEN a.s AND a.e) AS is_labelled,
         EXISTS (SELECT 1 FROM incidents i WHERE i.server = a.server AND a.s <= i.e AND a.e >= i.s) AS is_true
  FROM alerts a
),
counted AS (
  SELECT percentile, sustain_rows, count(*) AS n_alerts, count_if(NOT is_true) AS n_false FROM judged WHERE is_labelled GROUP BY ALL
),
caught AS (
  SELECT p.percentile, p.sustain_rows, i.server, i.s, min(a.s) AS alert
  FROM policies p CROSS JOIN incidents i LEFT JOIN alerts a
    ON a.percentile = p.percentile AND a.sustain_rows = p.sustain_rows AND a.server = i.server AND a.s <= i.e AND a.e >= i.s
  GROUP BY ALL
),
detected AS (
  SELECT percentile, sustain_rows, count(*) AS n_incidents, count(alert) AS n_detected,
         avg((epoch(alert) - epoch(s)) / 60.0) AS mean_delay
  FROM caught GROUP BY ALL
)
SELECT percentile, sustain_rows, threshold, coalesce(n_alerts, 0)::BIGINT AS n_alerts, coalesce(n_false, 0)::BIGINT AS n_false_alerts,
       coalesce(n_incidents, 0) AS n_incidents, coalesce(n_detected, 0) AS n_detected, mean_delay AS mean_delay_minutes
FROM policies LEFT JOIN counted USING (percentile, sustain_rows) LEFT JOIN detected USING (percentile, sustain_rows)"""
)

COMPARE_FIXED_LIMITS_SQL = (
    "WITH "
    + CURRENT_CTE
    + ","
    + INCIDENTS_CTE
    + ","
    + CHECKED_CTE
    + """,
incidents AS (SELECT server, min(t15) AS s, max(t15) AS e FROM numbered GROUP BY server, number),
means AS (
  SELECT instance AS server, t15, avg(value) AS v FROM valid WHERE """
    + RESOURCE_CASE.format(x="metric")
    + """ <> 'OTHER' GROUP BY instance, t15, metric
),
usage AS (SELECT server, t15, max(v) AS used FROM means GROUP BY ALL),
judged_rows AS (
  SELECT p::VARCHAR AS policy, server, t15, coalesce(used > p - 0.000001, false) AS hit
  FROM flagged LEFT JOIN usage USING (server, t15), range(1, 100) AS r(p)
  UNION ALL SELECT 'detector', server, t15, is_anomaly FROM flagged
),
lasting AS (
  SELECT *, sum(hit::INT) OVER (PARTITION BY policy, server ORDER BY t15 ROWS 7 PRECEDING) >= 8 AS on_alert FROM judged_rows
),
turned AS (
  SELECT *, sum((NOT on_alert)::INT) OVER (PARTITION BY policy, server ORDER BY t15 ROWS UNBOUNDED PRECEDING) AS run FROM lasting
),
alerts AS (SELECT policy, server, min(t15) AS s, max(t15) AS e FROM turned WHERE on_alert GROUP BY policy, server, run),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM labelled l WHERE l.server = a.server AND l.t15 BETWEEN a.s AND a.e) AS is_labelled,
         EXISTS (SELECT 1 FROM incidents i WHERE i.server = a.server AND a.s <= i.e AND a.e >= i.s) AS is_true
  FROM alerts a
),
counted AS (SELECT policy, count(*) AS n_alerts, count_if(NOT is_true) AS n_false FROM judged WHERE is_labelled GROUP BY policy),
wrong AS (
  SELECT policy, count(*) AS n_wrong FROM lasting JOIN labelled USING (server, t15) WHERE on_alert AND NOT positive GROUP BY policy
),
policies AS (SELECT p::VARCHAR AS policy FROM range(1, 100) AS r(p) UNION ALL SELECT 'detector'),
caught AS (
  SELECT p.policy, i.server, i.s, min(a.s) AS alert
  FROM policies p CROSS JOIN incidents i LEFT JOIN alerts a
    ON a.policy = p.policy AND a.server = i.server AND a.s <= i.e AND a.e >= i.s
  GROUP BY ALL
),
detected AS (
  SELECT policy, count(*) AS n_incidents, count(alert) AS n_detected, avg((epoch(alert) - epoch(s)) / 60.0) AS mean_delay
  FROM caught GROUP BY policy
)
SELECT policy, coalesce(n_alerts, 0)::BIGINT AS n_alerts, coalesce(n_false, 0)::BIGINT AS n_false_alerts,
       coalesce(n_wrong, 0)::BIGINT AS n_false_buckets, coalesce(n_incidents, 0) AS n_incidents,
       coalesce(n_detected, 0) AS n_detected, mean_delay AS mean_delay_minutes
FROM policies LEFT JOIN counted USING (policy) LEFT JOIN wrong USING (policy) LEFT JOIN detected USING (policy)"""
)
