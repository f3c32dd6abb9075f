"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.config import DetectorConfig
from fleetscope.operators.cleaning import valid_samples
from fleetscope.session import run_dir
from fleetscope.sources.samples import read_clean_samples, write_checked_samples
from fleetscope.sources.tables import read_metric_samples

DEFAULT = DetectorConfig()


def clean_samples(spark: SparkSession, data_dir: str, store: bool = False) -> DataFrame:
    """Valid samples of ``metric_samples``.

    With ``store`` the checked samples (clean and quarantine) are written first and
    the clean side is read back, which also cuts the lineage for later stages.
    """
    raw = read_metric_samples(spark, data_dir)
    if not store:
        return valid_samples(raw)
    path = f"{run_dir(spark, 'checked_samples')}/samples"
    write_checked_samples(raw, path)
    return read_clean_samples(spark, path)


def write_table(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh run folder and return it read back."""
    path = f"{run_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
