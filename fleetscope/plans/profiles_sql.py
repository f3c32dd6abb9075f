"""DuckDB SQL stating what the profiling and evaluation jobs return. Approximate
jobs are stated by their exact counterparts; tests compare within the stated
error bound."""

from __future__ import annotations

from fleetscope.plans.alerting_sql import CURRENT_CTE
from fleetscope.plans.preprocessing_sql import CHECKED_CTE

HOST = "regexp_replace(split_part(instance, ':', 1), '^\\s+|\\s+$', '', 'g')"

DESCRIBE_VALUES_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM valid GROUP BY metric"""
)

COLUMN_PROFILE_SQL = """
SELECT 'timestamp_utc' AS "column", 'string' AS type, count(timestamp_utc) AS non_null, count(*) AS "rows" FROM metric_samples
UNION ALL SELECT 'instance', 'string', count(instance), count(*) FROM metric_samples
UNION ALL SELECT 'metric', 'string', count(metric), count(*) FROM metric_samples
UNION ALL SELECT 'value', 'string', count(value), count(*) FROM metric_samples
UNION ALL SELECT 'received_at', 'timestamp', count(received_at), count(*) FROM metric_samples"""

DISTINCT_METRICS_SQL = "WITH " + CHECKED_CTE + "\nSELECT metric, count(*) AS n_samples FROM valid GROUP BY metric"

DISTINCT_SERVERS_SQL = (
    "WITH "
    + CHECKED_CTE
    + f"\nSELECT instance, {HOST} AS ip, count(*) AS n_samples, min(timestamp_utc) AS first_ts, "
    + "max(timestamp_utc) AS last_ts FROM valid GROUP BY instance"
)

LATE_SAMPLE_REPORT_SQL = (
    "WITH "
    + CHECKED_CTE
    + """
SELECT instance, count(*) AS n_samples, count(*) FILTER (WHERE received_at > t15 + INTERVAL 30 MINUTE) AS n_late,
  max(CAST(floor((epoch_us(received_at) - epoch_us(timestamp_utc)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM valid GROUP BY instance"""
)

QUARANTINE_SUMMARY_SQL = (
    "WITH " + CHECKED_CTE + "\nSELECT reason, count(*) AS n_rows FROM checked WHERE reason IS NOT NULL GROUP BY reason"
)

APPROX_SCORE_THRESHOLD_SQL = (
    "WITH " + CURRENT_CTE + "\nSELECT quantile_cont(anomaly_score, 0.97) AS threshold, count(anomaly_score) AS n_scores FROM current"
)

APPROX_VALUE_MEDIANS_SQL = (
    "WITH " + CHECKED_CTE + "\nSELECT metric, count(*) AS n_samples, median(value) AS median FROM valid GROUP BY metric"
)

APPROX_DISTINCT_SERVERS_SQL = "WITH " + CHECKED_CTE + "\nSELECT count(DISTINCT instance) AS n_servers FROM valid"

PAIRS_CTE = (
    CURRENT_CTE
    + """,
labels AS (SELECT server, t15, max(is_incident) AS label FROM review_labels GROUP BY server, t15),
pairs AS (SELECT c.anomaly_score AS score, l.label FROM current c JOIN labels l ON l.server = c.server AND l.t15 = c.t15
          WHERE c.anomaly_score IS NOT NULL),
counts AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
           FROM pairs GROUP BY score),
prefixed AS (SELECT score, pos, neg,
  sum(pos) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_le,
  sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_le FROM counts),
totals AS (SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg FROM counts)"""
)

ROC_AUC_SQL = (
    "WITH "
    + PAIRS_CTE
    + """
SELECT t.n_pos, t.n_neg,
  CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN
    (SELECT sum(pos * ((neg_le - neg) + neg / 2.0)) FROM prefixed) / (t.n_pos * t.n_neg) END AS auc
FROM totals t"""
)
APPROX_ROC_AUC_SQL = ROC_AUC_SQL

KS_STATISTIC_SQL = (
    "WITH "
    + PAIRS_CTE
    + """,
gaps AS (SELECT p.score, abs(p.pos_le * t.n_neg - p.neg_le * t.n_pos) AS gap FROM prefixed p, totals t)
SELECT t.n_pos, t.n_neg,
  CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN (SELECT max(gap) FROM gaps) / (t.n_pos * t.n_neg) END AS ks,
  CASE WHEN t.n_pos > 0 AND t.n_neg > 0 THEN (SELECT min(score) FROM gaps WHERE gap = (SELECT max(gap) FROM gaps)) END AS at_score
FROM totals t"""
)
