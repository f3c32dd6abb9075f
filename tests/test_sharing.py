"""Shared tables say the same as the originals, under other names."""

import os
import re

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.parsing import host_of
from fleetscope.operators.anonymize import host_id, rename_host, rename_samples, renamed_servers
from fleetscope.plans import sharing
from fleetscope.plans.common import clean_samples
from fleetscope.plans.model import select_baseline_features
from fleetscope.plans.preprocessing import preprocess_metric_grid
from fleetscope.session import run_dir
from fleetscope.sources.tables import RAW_SAMPLE_SCHEMA
from tests.conftest import data_root
from tests.frames import assert_same_rows, spark_rows

KEY = "made up for this test"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shared(spark, request):
    data_dir = os.path.join(data_root(), request.param)
    folder = run_dir(spark, "shared_tables")
    sharing.share_tables(spark, data_dir, f"{folder}/shared", f"{folder}/private", KEY)
    return data_dir, folder


def renamed(df):
    ip = {"ip": host_id("ip", KEY)} if "ip" in df.columns else {}
    return df.withColumns({"instance": rename_host("instance", KEY), **ip})


def test_samples_and_jobs_only_change_names(spark, shared):
    data_dir, folder = shared
    for job in (clean_samples, preprocess_metric_grid, select_baseline_features):
        expected = renamed(job(spark, data_dir))
        assert_same_rows(spark_rows(job(spark, f"{folder}/shared").select(*expected.columns)), spark_rows(expected))


def test_nothing_shared_names_a_host(spark, shared):
    data_dir, folder = shared
    pairs = {r.host: r.identifier for r in spark.read.parquet(f"{folder}/private/hosts").where("host IS NOT NULL").collect()}
    assert len(set(pairs.values())) == len(pairs) and not set(pairs) & set(pairs.values())
    assert all(re.fullmatch(r"host-[0-9a-f]{32}", name) for name in pairs.values())
    keys = {"metric_samples": "instance", "baseline_hosts": "host", "review_labels": "server"}
    for table, key in keys.items():
        found = spark.read.parquet(f"{folder}/shared/{table}.parquet")
        assert not {"note", "reason"} & set(found.columns)
        hosts = {r[0] for r in found.select(host_of(key)).distinct().collect()} - {None}
        assert hosts <= set(pairs.values())


def test_ports_and_odd_keys_stay(spark):
    rows = [("a:1",), ("a:2",), ("a",), (":9",), (" a :1:2",), ("",), (None,)]
    found = [r[0] for r in spark.createDataFrame(rows, "server string").select(rename_host("server", "k")).collect()]
    a, none = [r[0] for r in spark.createDataFrame([("a",), ("",)], "h string").select(host_id("h", "k")).collect()]
    assert found == [f"{a}:1", f"{a}:2", a, f"{none}:9", f" {a} :1:2", none, None]


def test_each_run_draws_its_own_key(spark, tiny_dir):
    first, second = (sharing.anonymize_samples(spark, tiny_dir) for _ in range(2))
    assert first.columns == ["timestamp_utc", "instance", "metric", "value"]
    assert first.join(second, "instance", "left_semi").isEmpty() and first.count() == second.count()


def test_hosts_are_hashed_once_for_each_server(spark):
    rows = [(f" a{i % 3} :{i % 2}", i) for i in range(30)] + [("b", 30), ("b", 30)]
    samples = spark.createDataFrame(rows, "instance string, value int")
    servers = renamed_servers(samples, KEY).localCheckpoint()
    looked_up, hashed = (rename_samples(samples, servers, KEY, most) for most in (7, 6))
    assert looked_up.columns == samples.columns
    assert_same_rows(spark_rows(looked_up), spark_rows(hashed))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (looked_up, hashed)]
    assert ["sha2" in plan for plan in plans] == [False, True]


def test_only_hosts_with_valid_samples_are_listed(spark, tmp_path):
    rows = [("2026-02-02 00:00:00.25", "a:1", "cpu_pct", "1.50", None), ("never", "b:1", "cpu_pct", "1", None)]
    spark.createDataFrame(rows, RAW_SAMPLE_SCHEMA).write.parquet(f"{tmp_path}/metric_samples.parquet")
    spark.createDataFrame([("c", "", None)], "host string, reason string, added_at timestamp").write.parquet(
        f"{tmp_path}/baseline_hosts.parquet"
    )
    spark.createDataFrame([("d:9", "")], "server string, note string").write.parquet(f"{tmp_path}/review_labels.parquet")
    found = sharing.share_tables(spark, str(tmp_path), f"{tmp_path}/shared", f"{tmp_path}/private", KEY)
    assert_same_rows(spark_rows(found), spark_rows(renamed(clean_samples(spark, str(tmp_path)).drop("received_at"))))
    assert sorted(r.host for r in spark.read.parquet(f"{tmp_path}/private/hosts").collect()) == ["a", "c", "d"]
