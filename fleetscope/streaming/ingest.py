"""Continuous ingestion of raw samples into the checked-sample store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.operators.cleaning import CLEAN_COLUMNS
from fleetscope.sources.samples import write_checked_samples
from fleetscope.sources.tables import spread_for_parallelism
from fleetscope.streaming.common import batch_path, run_until_caught_up, table_stream


def ingest_stream(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    max_bytes_per_trigger: int = 1 << 30,
) -> StreamingQuery:
    """Validate each micro-batch; clean and quarantined rows land in ``store``
    under the batch's own folder. Late samples are kept: validity never depends on
    arrival time."""
    raw = table_stream(spark, source, "metric_samples", max_bytes_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_checked_samples(spread_for_parallelism(batch), batch_path(store, batch_id), mode="overwrite")

    return run_until_caught_up(raw, handle, checkpoint)


def stored_clean(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).where(F.col("quality") == "clean").select(*CLEAN_COLUMNS)


def stored_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return (
        spark.read.parquet(store)
        .where(F.col("quality") == "quarantine")
        .select(
            F.col("raw_timestamp_utc").alias("timestamp_utc"),
            F.col("raw_instance").alias("instance"),
            "metric",
            F.col("raw_value").alias("value"),
            "received_at",
            "reason",
        )
    )
