"""Profiling jobs over raw and clean samples, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import materialize
from fleetscope.config import DetectorConfig
from fleetscope.operators import cleaning, profiling
from fleetscope.plans.alerting import current_scores
from fleetscope.plans.common import DEFAULT, clean_samples
from fleetscope.sources.tables import read_metric_samples


def describe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = materialize(clean_samples(spark, data_dir), "clean")
    return profiling.describe_values(clean)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(read_metric_samples(spark, data_dir))


def distinct_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_metrics(clean_samples(spark, data_dir))


def distinct_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_servers(clean_samples(spark, data_dir))


def late_sample_report(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return profiling.late_sample_report(clean_samples(spark, data_dir), config.bucket_seconds, 900)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quarantine_summary(cleaning.quarantined_samples(read_metric_samples(spark, data_dir)))


def approx_score_threshold(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Greenwald-Khanna percentile with rank error at most N / 10000."""
    scores = current_scores(spark, data_dir).where(F.col("anomaly_score").isNotNull())
    return scores.agg(
        F.percentile_approx("anomaly_score", config.percentile / 100.0, 10_000).alias("threshold"),
        F.count(F.lit(1)).alias("n_scores"),
    )


def approx_value_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-metric medians with rank error at most n / 1000."""
    return clean_samples(spark, data_dir).groupBy("metric").agg(
        F.count(F.lit(1)).alias("n_samples"), F.percentile_approx("value", 0.5, 1_000).alias("median")
    )


def approx_distinct_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate with 1% relative standard deviation."""
    return clean_samples(spark, data_dir).agg(F.approx_count_distinct("instance", 0.01).alias("n_servers"))
