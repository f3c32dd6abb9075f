"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SAMPLE_FIELDS = ("timestamp_utc", "instance", "metric", "value")

RAW_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_utc", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_for_parallelism(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the source arrives in too
    few partitions (one large row group is read by one task). Inputs that already
    split into enough partitions are left as they are, with no shuffle."""
    from pyspark.sql import functions as F

    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        # Hash of every field: deterministic on retry without the local sort that
        # round-robin needs, and spread evenly even when one server dominates.
        return df.repartition(cores, F.xxhash64(*df.columns))
    return df


def read_metric_samples(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Raw samples with every field as received (text, plus ``received_at``).

    Validation is per-row work, so with ``spread`` a source with few partitions is
    spread over all cores first.
    """
    raw = read_table(spark, data_dir, "metric_samples")
    return spread_for_parallelism(raw) if spread else raw
