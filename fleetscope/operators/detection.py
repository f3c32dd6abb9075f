"""Flags, sustained anomalies and per-server summaries of scored buckets.

Every per-server step is a window partitioned by the server key and ordered by
``t15``, or a ``groupBy`` of the server key with partial aggregation; none
collects a server's rows. A server's scored rows are bounded by its time span
(one per bucket), so a hot server stays a bounded window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.labels import resource_of, severity_of


def flag_anomalies(scores: DataFrame, score: str = "anomaly_score", threshold: str = "threshold") -> DataFrame:
    """``is_anomaly = score >= threshold`` (false for a null score), status 'active'."""
    flag = F.coalesce(F.col(score) >= F.col(threshold), F.lit(False))
    return scores.withColumns({"status": F.lit("active"), "is_anomaly": flag})


def _ordered(key: str) -> Window:
    return Window.partitionBy(key).orderBy("t15")


def flag_sustained(flagged: DataFrame, k: int = 8, key: str = "server") -> DataFrame:
    """True when this row and the ``k - 1`` rows before it are all anomalous."""
    frame = _ordered(key).rowsBetween(-(k - 1), Window.currentRow)
    run = F.sum(F.col("is_anomaly").cast("int")).over(frame)
    return flagged.withColumn("is_sustained", F.coalesce(run >= k, F.lit(False)))


def with_event_start(sustained: DataFrame, key: str = "server") -> DataFrame:
    """``event_start``: sustained while the previous row is not (a first row never starts)."""
    prev = F.lag("is_sustained").over(_ordered(key))
    start = F.coalesce(F.col("is_sustained") & ~prev, F.lit(False))
    return sustained.withColumn("event_start", start)


def anomalous_rows(flagged: DataFrame, key: str = "server") -> DataFrame:
    return flagged.where("is_anomaly").select("t15", key, "anomaly_score")


def sustained_events(sustained: DataFrame, key: str = "server") -> DataFrame:
    """Every sustained row (not one per episode), with resource and severity."""
    return sustained.where("is_sustained").select(
        "t15",
        key,
        "anomaly_score",
        "threshold",
        "dominant_metric",
        resource_of("dominant_metric").alias("resource"),
        severity_of("anomaly_score").alias("severity"),
    )


def latest_state(sustained: DataFrame, key: str = "server") -> DataFrame:
    """Each server's newest row: t15, server, status, score, flags, threshold."""
    cols = ("t15", "status", "anomaly_score", "is_anomaly", "is_sustained", "threshold")
    latest = sustained.groupBy(key).agg(F.max_by(F.struct(*cols), "t15").alias("_r"))
    return latest.select(
        F.col("_r.t15").alias("t15"),
        key,
        *[F.col(f"_r.{c}").alias(c) for c in cols[1:]],
    )


def latest_event(events: DataFrame, key: str = "server") -> DataFrame:
    """Each server's newest sustained event: t15, dominant metric and severity."""
    latest = events.groupBy(key).agg(
        F.max_by(F.struct("t15", "dominant_metric", "severity"), "t15").alias("_r")
    )
    return latest.select(key, "_r.t15", "_r.dominant_metric", "_r.severity")


def latest_event_start(sustained: DataFrame, key: str = "server") -> DataFrame:
    """1 when a server's newest row starts a sustained anomaly, else 0."""
    started = with_event_start(sustained, key)
    return started.groupBy(key).agg(
        F.max_by(F.col("event_start"), "t15").cast("int").alias("event_start")
    )


def anomaly_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy("is_anomaly").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"))


def run_summary(sustained: DataFrame) -> DataFrame:
    return sustained.agg(
        F.count(F.lit(1)).alias("rows_processed"),
        F.count_if(F.col("is_sustained")).alias("events_found"),
    )


def sustained_episodes(sustained: DataFrame, key: str = "server") -> DataFrame:
    """Maximal runs of consecutive sustained rows, one row per run.

    A running count of run starts numbers the runs (gaps and islands), so each
    run is one group of a partial aggregation.
    """
    w = _ordered(key)
    prev = F.coalesce(F.lag("is_sustained").over(w), F.lit(False))
    begins = (F.col("is_sustained") & ~prev).cast("int")
    numbered = sustained.withColumn("_begins", begins).withColumn(
        "_run", F.sum("_begins").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.where("is_sustained")
        .groupBy(key, "_run")
        .agg(
            F.min("t15").alias("start_t15"),
            F.max("t15").alias("end_t15"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max("anomaly_score").alias("peak_score"),
        )
        .select(key, "start_t15", "end_t15", "n_rows", "peak_score")
    )


def server_alert_summary(sustained: DataFrame, key: str = "server") -> DataFrame:
    started = with_event_start(sustained, key)
    return started.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_anomaly")).alias("n_anomalous"),
        F.count_if(F.col("is_sustained")).alias("n_sustained"),
        F.count_if(F.col("event_start")).alias("n_event_starts"),
        F.max("anomaly_score").alias("max_score"),
        F.max("t15").alias("last_t15"),
    )
