"""Training and scoring in one run, on whatever metrics a fleet has."""

import datetime as dt
import os

import numpy as np
import pytest

from fleetscope.config import DetectorConfig
from fleetscope.plans.model import train_and_score, train_and_score_detector, validate_forest_model
from tests.conftest import data_root

SMALL = DetectorConfig(n_trees=60, max_samples=64, window_rows=8, sustain_rows=3)
# Made-up metrics: no usual name among them, two that differ in case alone, one with dots.
METRICS = ["Queue.Depth", "queue.depth", "fan rpm (left)", "GPU_mem%"]
START = dt.datetime(2026, 2, 2)


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Six servers over two days; the last one has an hour-long jump."""
    rng = np.random.default_rng(4)
    rows = []
    for server in range(6):
        for bucket in range(192):
            jump = 60.0 if server == 5 and 150 <= bucket < 158 else 0.0
            for i, metric in enumerate(METRICS):
                if rng.random() < 0.02 and not jump:
                    continue
                at = START + dt.timedelta(minutes=15 * bucket, seconds=i)
                rows.append((str(at), f"10.9.0.{server}:9182", metric, str(40 + i + jump + rng.normal()), at))
    folder = str(tmp_path_factory.mktemp("fleet"))
    schema = "timestamp_utc string, instance string, metric string, value string, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/metric_samples.parquet")
    hosts = spark.createDataFrame([(" 10.9.0.0",), ("10.9.0.1",), ("10.9.0.2",)], "host string")
    hosts.write.parquet(f"{folder}/baseline_hosts.parquet")
    return folder


def quantile(values, p):
    return float(np.quantile(np.array(values), p))


def test_order_and_partitions_do_not_matter(spark, fleet, tmp_path):
    copy = tmp_path / "copy"
    samples = spark.read.parquet(f"{fleet}/metric_samples.parquet")
    samples.repartition(7, "value").sortWithinPartitions("value").write.parquet(str(copy / "metric_samples.parquet"))
    spark.read.parquet(f"{fleet}/baseline_hosts.parquet").write.parquet(str(copy / "baseline_hosts.parquet"))
    one, two = (
        train_and_score(spark, folder, str(tmp_path / f"m{i}"), str(tmp_path / f"o{i}"), SMALL)["scores"]
        .toPandas().sort_values(["instance", "t15"])["anomaly_score"].to_numpy()
        for i, folder in enumerate([fleet, str(copy)])
    )
    assert np.abs(one - two).max() < 1e-6


def test_without_training_rows_it_fails(spark, fleet, tmp_path):
    with pytest.raises(ValueError, match="no training rows remain"):
        train_and_score(spark, fleet, str(tmp_path / "m"), str(tmp_path / "o"), SMALL.with_(window_rows=500))


def test_stored_model_scores_the_shared_tables(spark, tmp_path):
    """A model trained on the shared samples is valid and scores them again alike."""
    data_dir = os.path.join(data_root(), "sf0.001")
    config = DetectorConfig(n_trees=50)
    found = train_and_score(spark, data_dir, str(tmp_path / "model"), str(tmp_path / "out"), config)
    report = validate_forest_model(spark, str(tmp_path / "model"))
    assert report.count() == 50 and report.where("NOT is_valid").count() == 0
    assert found["scores"].columns == train_and_score_detector(spark, data_dir, config).columns
