"""Jobs that look ahead at what servers will run out of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import DetectorConfig
from fleetscope.operators import forecast
from fleetscope.operators.cleaning import valid_samples
from fleetscope.operators.timeseries import bucket_means
from fleetscope.plans.common import DEFAULT
from fleetscope.sources.tables import read_metric_samples


def forecast_disk_full(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """When each disk of each server will be full if it goes on growing as it has."""
    # Other metrics are left out before their text is parsed.
    disks = read_metric_samples(spark, data_dir).where(F.lower("metric").startswith("disk_pct"))
    return forecast.days_until(forecast.daily_levels(bucket_means(valid_samples(disks), config.bucket_seconds)))
