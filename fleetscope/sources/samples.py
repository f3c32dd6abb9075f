"""The checked-sample store: clean and quarantined rows written in one pass.

One validation pass writes a single table partitioned by ``quality`` (``clean`` or
``quarantine``). Readers of either side get partition pruning and column pruning,
so the raw text of clean rows and the typed fields of bad rows (both null) cost
nothing to skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.cleaning import CLEAN_COLUMNS, check_samples, clean_or_quarantine


def write_checked_samples(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Validate ``raw`` once and store both sides under ``path``."""
    checked = check_samples(raw)
    bad = F.col("reason").isNotNull()
    stored = checked.select(
        F.when(~bad, F.col("timestamp_utc")).alias("timestamp_utc"),
        F.when(~bad, F.col("instance")).alias("instance"),
        F.col("metric"),
        F.when(~bad, F.col("value")).alias("value"),
        F.col("received_at"),
        F.when(bad, F.col("raw_timestamp_utc")).alias("raw_timestamp_utc"),
        F.when(bad, F.col("raw_instance")).alias("raw_instance"),
        F.when(bad, F.col("raw_value")).alias("raw_value"),
        F.col("reason"),
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")).alias("quality"),
    )
    stored.write.mode(mode).partitionBy("quality").parquet(path)


def read_checked(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_clean_samples(spark: SparkSession, path: str) -> DataFrame:
    """Clean long samples: timestamp_utc, instance, metric, value, received_at."""
    return read_checked(spark, path).where(F.col("quality") == "clean").select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected rows as received, with ``reason``."""
    return clean_or_quarantine(
        read_checked(spark, path).where(F.col("quality") == "quarantine"), "quarantine"
    )
