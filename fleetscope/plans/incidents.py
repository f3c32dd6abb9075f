"""Jobs that hold reviewed incidents against sustained alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import DetectorConfig
from fleetscope.functions.labels import RESOURCE_OTHER, resource_of
from fleetscope.operators import detection, incidents
from fleetscope.operators.cleaning import valid_samples
from fleetscope.operators.quantiles import percentile_table
from fleetscope.operators.timeseries import bucket_means
from fleetscope.plans.alerting import current_scores
from fleetscope.plans.common import DEFAULT
from fleetscope.session import materialize
from fleetscope.sources.tables import read_metric_samples, read_table

PERCENTILES = tuple(range(90, 100))
SUSTAIN_ROWS = (1, 2, 4, 8, 16)
LIMITS = tuple(range(1, 100))
# Means of samples carry rounding errors; a usage this close below a limit has reached it.
USAGE_TOLERANCE = 1e-6


def incident_detection_report(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """For every reviewed incident: whether a sustained alert caught it, and how early."""
    flagged = materialize(detection.flag_anomalies(current_scores(spark, data_dir)), "flagged")
    buckets = incidents.labelled_buckets(read_table(spark, data_dir, "review_labels")).where("positive")
    scored = buckets.join(flagged.select("server", "t15", "is_anomaly"), ["server", "t15"], "left")
    alerts = detection.sustained_episodes(detection.flag_sustained(flagged, config.sustain_rows))
    found = incidents.first_alerts(incidents.find_incidents(scored, config.bucket_seconds), alerts)
    return found.select(
        "server", "start_t15", "end_t15", "n_buckets", "n_anomalous",
        F.col("alert_t15").isNotNull().alias("is_detected"), "alert_t15", "delay_minutes",
    )


def compare_alert_policies(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = PERCENTILES,
    sustain_rows: Sequence[int] = SUSTAIN_ROWS,
) -> DataFrame:
    """Replay the score history under every pair of a threshold percentile (ascending) and a
    number of rows to sustain: alerts, false ones, incidents caught and how late."""
    current = materialize(current_scores(spark, data_dir).select("server", "t15", "anomaly_score"), "current")
    found = percentile_table(current, "anomaly_score", [p / 100 for p in percentiles]).first()
    thresholds = [found[f"p{i}"] if found else None for i in range(len(percentiles))]
    policies = spark.createDataFrame(
        [(i + 1, p, k, thresholds[i]) for i, p in enumerate(percentiles) for k in sustain_rows],
        "level int, percentile int, sustain_rows int, threshold double",
    )
    buckets = materialize(incidents.labelled_buckets(read_table(spark, data_dir, "review_labels")), "labelled")
    reviewed = materialize(incidents.find_incidents(buckets), "incidents")
    alerts = materialize(incidents.alerts_by_policy(current, buckets, reviewed, thresholds, sustain_rows), "policy_alerts")

    judged = incidents.judge_policies(policies, alerts, reviewed, ["level", "sustain_rows"])
    return judged.select(
        "percentile", "sustain_rows", "threshold", "n_alerts", "n_false_alerts", "n_incidents", "n_detected", "mean_delay_minutes"
    )


def compare_fixed_limits(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = LIMITS, config: DetectorConfig = DEFAULT
) -> DataFrame:
    """Hold the detector against plain limits on how busy a server is, on the same incidents.

    A server's usage is its busiest cpu, memory or disk in a bucket. There is one row for each
    of the ascending ``limits``, in percent, and one for the detector.
    """
    flagged = detection.flag_anomalies(current_scores(spark, data_dir)).select("server", "t15", "is_anomaly")
    measured = read_metric_samples(spark, data_dir).where(resource_of("metric") != RESOURCE_OTHER)
    usage = (
        bucket_means(valid_samples(measured), config.bucket_seconds)
        .groupBy(F.col("instance").alias("server"), "t15")
        .agg(F.max("value").alias("usage"))
    )
    rows = materialize(flagged.join(usage, ["server", "t15"], "left"), "usage")
    buckets = materialize(incidents.labelled_buckets(read_table(spark, data_dir, "review_labels")), "labelled")
    reviewed = materialize(incidents.find_incidents(buckets, config.bucket_seconds), "incidents")

    def alerts_of(measure: Column, levels: Sequence[float], first: int) -> tuple[DataFrame, DataFrame]:
        """Alerts and false buckets at each level, numbered from ``first``."""
        scored = rows.select("server", "t15", measure.cast("double").alias("anomaly_score"))
        alerts = incidents.alerts_by_policy(scored, buckets, reviewed, levels, [config.sustain_rows])
        wrong = incidents.false_buckets(scored, buckets, levels, config.sustain_rows)
        number = (F.col("level") + first - 1).cast("int")
        return alerts.withColumn("level", number), wrong.withColumn("level", number)

    by_limit, wrong_by_limit = alerts_of(F.col("usage"), [limit - USAGE_TOLERANCE for limit in limits], 1)
    by_detector, wrong_by_detector = alerts_of(F.col("is_anomaly").cast("int"), [1.0], len(limits) + 1)
    names = [*map(str, limits), "detector"]
    policies = spark.createDataFrame([(i + 1, name) for i, name in enumerate(names)], "level int, policy string")
    alerts = materialize(by_limit.unionByName(by_detector), "limit_alerts")
    judged = incidents.judge_policies(policies, alerts, reviewed, ["level"])
    return judged.join(wrong_by_limit.unionByName(wrong_by_detector), "level", "left").select(
        "policy", "n_alerts", "n_false_alerts", F.coalesce("n_false_buckets", F.lit(0)).alias("n_false_buckets"),
        "n_incidents", "n_detected", "mean_delay_minutes",
    )
