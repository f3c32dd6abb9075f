"""A copy of the monitoring data that can leave the house."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.parsing import host_of, strip_ws
from fleetscope.operators.anonymize import host_id, rename_host, rename_samples, renamed_servers
from fleetscope.operators.cleaning import instance_keys
from fleetscope.plans.common import clean_samples
from fleetscope.session import materialize, run_dir
from fleetscope.sources.tables import read_metric_samples, read_table, table_path


def share_tables(spark: SparkSession, data_dir: str, shared: str, private: str, key: str | None = None) -> DataFrame:
    """Write samples, baseline hosts and review labels to ``shared`` with an identifier for
    every host, and the table of hosts and identifiers to ``private``.

    Free texts are left out. A new ``key`` is drawn for each run; pass an earlier one (32
    random characters or more) to give hosts the identifiers they had. Returns the shared samples.
    """
    key = key or secrets.token_hex(32)
    samples = clean_samples(spark, data_dir)
    hosts = read_table(spark, data_dir, "baseline_hosts").withColumn("host", strip_ws("host"))
    labels = read_table(spark, data_dir, "review_labels")

    servers = materialize(renamed_servers(instance_keys(read_metric_samples(spark, data_dir, spread=False)), key), "servers")
    # Times and values go out as the text that a reader of raw samples takes.
    as_text = [F.col(c).cast("string").alias(c) for c in ("timestamp_utc", "value")]
    renamed = rename_samples(samples, servers, key)
    renamed.select(as_text[0], "instance", "metric", as_text[1], "received_at").write.parquet(
        table_path(shared, "metric_samples")
    )
    hosts.withColumn("host", host_id("host", key)).drop("reason").write.parquet(table_path(shared, "baseline_hosts"))
    labels.withColumn("server", rename_host("server", key)).drop("note").write.parquet(table_path(shared, "review_labels"))

    # Servers without a valid sample are not in the shared table.
    present = read_table(spark, shared, "metric_samples").select(F.col("instance").alias("renamed")).distinct()
    sampled = servers.join(present, "renamed", "left_semi").select(host_of("instance").alias("host"))
    named = sampled.union(hosts.select("host")).union(labels.select(host_of("server")))
    named.distinct().select("host", host_id("host", key).alias("identifier")).write.parquet(f"{private}/hosts")
    return clean_samples(spark, shared).drop("received_at")


def anonymize_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share the tables in a folder of this run; returns the shared samples."""
    folder = run_dir(spark, "sharing")
    return share_tables(spark, data_dir, f"{folder}/shared", f"{folder}/private")
