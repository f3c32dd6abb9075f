"""Score-log jobs against DuckDB statements of the same results."""

import pytest

from fleetscope.plans import alerting as al
from fleetscope.plans import alerting_sql as sql
from tests.frames import assert_matches_sql

CASES = [
    ("merge_score_exports", sql.MERGE_SCORE_EXPORTS_SQL, ["server", "t15"]),
    ("flag_anomalies", sql.FLAG_ANOMALIES_SQL, ["server", "t15"]),
    ("flag_sustained", sql.FLAG_SUSTAINED_SQL, ["server", "t15"]),
    ("anomalous_rows", sql.ANOMALOUS_ROWS_SQL, ["server", "t15"]),
    ("sustained_events", sql.SUSTAINED_EVENTS_SQL, ["server", "t15"]),
    ("latest_state", sql.LATEST_STATE_SQL, ["server"]),
    ("latest_event", sql.LATEST_EVENT_SQL, ["server"]),
    ("latest_event_start", sql.LATEST_EVENT_START_SQL, ["server"]),
    ("update_event_counter", sql.UPDATE_EVENT_COUNTER_SQL, ["server"]),
    ("alert_snapshot_export", sql.ALERT_SNAPSHOT_EXPORT_SQL, ["server"]),
    ("anomaly_counts", sql.ANOMALY_COUNTS_SQL, ["is_anomaly"]),
    ("run_summary", sql.RUN_SUMMARY_SQL, []),
    ("sustained_episodes", sql.SUSTAINED_EPISODES_SQL, ["server", "start_t15"]),
    ("server_alert_summary", sql.SERVER_ALERT_SUMMARY_SQL, ["server"]),
    ("resource_of_metric", sql.RESOURCE_OF_METRIC_SQL, ["dominant_metric"]),
    ("severity_of_score", sql.SEVERITY_OF_SCORE_SQL, ["anomaly_score"]),
    ("severity_rank", sql.SEVERITY_RANK_SQL, ["level"]),
    ("score_threshold", sql.SCORE_THRESHOLD_SQL, []),
    ("prometheus_exposition", sql.PROMETHEUS_EXPOSITION_SQL, ["metric", "exported_instance"]),
]


@pytest.mark.parametrize("name,statement,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, statement, key, folder):
    from tests.conftest import data_root
    import os

    data_dir = os.path.join(data_root(), folder)
    df = getattr(al, name)(spark, data_dir)
    assert_matches_sql(df, data_dir, statement, key, rel=1e-9, abs_=1e-12)
