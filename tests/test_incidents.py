"""Incident jobs against SQL that pairs everything, also with one very busy server."""

import os

import numpy as np
import pandas as pd
import pytest

from fleetscope.operators import incidents as operators
from fleetscope.plans import incidents as jobs
from fleetscope.plans import incidents_sql as sql
from tests.conftest import data_root
from tests.frames import assert_matches_sql

CASES = [
    ("incident_detection_report", sql.INCIDENT_DETECTION_REPORT_SQL, ["server", "start_t15"]),
    ("compare_alert_policies", sql.COMPARE_ALERT_POLICIES_SQL, ["percentile", "sustain_rows"]),
    ("compare_fixed_limits", sql.COMPARE_FIXED_LIMITS_SQL, ["policy"]),
]


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Made-up scores and labels: one server flips every few buckets, one is only labelled,
    one only scored, and half of the buckets have gaps around them."""
    rng = np.random.default_rng(9)
    start = pd.Timestamp("2026-02-02", tz="UTC")
    scores, labels, samples = [], [], []
    for server, many in (("busy:1", 3000), ("calm:1", 60), ("scored:1", 60), ("labelled:1", 60)):
        times = start + pd.to_timedelta(15 * np.cumsum(rng.choice([1, 1, 1, 2, 5], size=many)), unit="m")
        level = np.repeat(rng.random(many // 3 + 1), 3)[:many] * 0.9 + rng.random(many) * 0.05
        if server != "labelled:1":
            for at, score in zip(times, np.round(level, 2)):
                scores.append((at, server, None if rng.random() < 0.03 else score, 0.7, "max_cpu_pct", 1, start))
                if rng.random() > 0.02:
                    usage = str(np.round(100 * score + rng.integers(-3, 4)))
                    samples.append((str(at)[:19], server, "cpu_pct" if rng.random() > 0.1 else "mem_pct", usage, at))
        if server != "scored:1":
            shifted = times + pd.to_timedelta(15 * rng.integers(0, 2, size=many), unit="m")
            labels += [(server, at, int(x), None) for at, x in zip(shifted, np.repeat(rng.random(many // 4 + 1) > 0.6, 4))]
    folder = tmp_path_factory.mktemp("busy")
    columns = ["t15", "server", "anomaly_score", "threshold", "dominant_metric", "run_id", "exported_at"]
    own = {"coerce_timestamps": "us"}
    raw = pd.DataFrame(samples, columns=["timestamp_utc", "instance", "metric", "value", "received_at"])
    raw.to_parquet(folder / "metric_samples.parquet", **own)
    pd.DataFrame(scores, columns=columns).to_parquet(folder / "score_log.parquet", **own)
    table = pd.DataFrame(labels, columns=["server", "t15", "is_incident", "note"]).astype({"note": "string"})
    table.to_parquet(folder / "review_labels.parquet", **own)
    return str(folder)


@pytest.mark.parametrize("name,statement,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd", "busy"])
def test_job_matches_sql(spark, busy, name, statement, key, folder):
    data_dir = busy if folder == "busy" else os.path.join(data_root(), folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, statement, key)


def test_stricter_policies_catch_no_more(spark, busy):
    found = jobs.compare_alert_policies(spark, busy).toPandas().pivot(
        index="percentile", columns="sustain_rows", values="n_detected"
    )
    assert (found.diff().fillna(0) <= 0).all(axis=None) and (found.T.diff().fillna(0) <= 0).all(axis=None)
    assert found.to_numpy().max() > found.to_numpy().min()


def test_alerts_are_found_in_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    # Made-up scores of many servers, each with one alert over its last buckets.
    monkeypatch.setattr(operators, "ROWS_PER_TASK", 100)
    scores = spark.range(4000).selectExpr(
        "concat('host', id % 200) AS server", "timestamp_seconds(900 * (id div 200)) AS t15", "(id div 200) / 20.0D AS anomaly_score"
    )
    buckets = scores.selectExpr("server", "t15", "anomaly_score > 0.9 AS positive")
    alerts = operators.alerts_by_policy(scores, buckets, operators.find_incidents(buckets), [0.5, 0.8], [1, 2])
    assert alerts.rdd.getNumPartitions() == 40
    assert alerts.where("is_true").groupBy("level", "sustain_rows").count().where("count = 200").count() == 4
