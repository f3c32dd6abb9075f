"""Preprocessing jobs against DuckDB statements of the same results."""

import pytest

from fleetscope.plans import preprocessing as prep
from fleetscope.plans import preprocessing_sql as sql
from tests.frames import assert_matches_sql

CASES = [
    ("ingest_metric_samples", sql.INGEST_METRIC_SAMPLES_SQL, []),
    ("coerce_sample_types", sql.COERCE_SAMPLE_TYPES_SQL, []),
    ("normalize_instances", sql.NORMALIZE_INSTANCES_SQL, ["raw_instance"]),
    ("host_of_instance", sql.HOST_OF_INSTANCE_SQL, ["instance"]),
    ("floor_to_bucket", sql.FLOOR_TO_BUCKET_SQL, ["timestamp_utc"]),
    ("bucket_means", sql.BUCKET_MEANS_SQL, ["t15", "instance", "metric"]),
    ("metric_series", sql.METRIC_SERIES_SQL, ["instance", "t15"]),
    ("pivot_metrics_wide", sql.PIVOT_METRICS_WIDE_SQL, ["instance", "t15"]),
    ("prepare_wide_metrics", sql.PREPARE_WIDE_METRICS_SQL, ["instance", "t15"]),
    ("fill_time_gaps", sql.FILL_TIME_GAPS_SQL, ["instance", "t15"]),
    ("gap_report", sql.GAP_REPORT_SQL, ["instance"]),
    ("fill_zero_disk", sql.FILL_ZERO_DISK_SQL, ["instance", "t15"]),
    ("forward_fill_cpu_mem", sql.FORWARD_FILL_CPU_MEM_SQL, ["instance", "t15"]),
    ("fill_server_median", sql.FILL_SERVER_MEDIAN_SQL, ["instance", "t15"]),
    ("fill_global_median", sql.FILL_GLOBAL_MEDIAN_SQL, ["instance", "t15"]),
    ("preprocess_metric_grid", sql.PREPROCESS_METRIC_GRID_SQL, ["instance", "t15"]),
    ("build_window_features", sql.BUILD_WINDOW_FEATURES_SQL, ["instance", "t15"]),
    ("window_features_strict", sql.WINDOW_FEATURES_STRICT_SQL, ["instance", "t15"]),
]


@pytest.mark.parametrize("name,statement,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, name, statement, key):
    df = getattr(prep, name)(spark, small_dir)
    assert_matches_sql(df, small_dir, statement, key, rel=1e-8, abs_=1e-8)
