"""Jobs from raw samples to the imputed grid and rolling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import DetectorConfig
from fleetscope.functions.parsing import host_of
from fleetscope.functions.timebuckets import floor_time
from fleetscope.operators import cleaning, features, impute, timeseries
from fleetscope.plans.common import DEFAULT, clean_samples, write_table
from fleetscope.sources.delimited import read_delimited_samples
from fleetscope.sources.samples import read_clean_samples, write_checked_samples
from fleetscope.sources.tables import read_metric_samples, spread_for_parallelism, table_path


def ingest_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw sample; store clean and quarantined rows; return the clean table."""
    return clean_samples(spark, data_dir, store=True)


def ingest_delimited(spark: SparkSession, files: str, target: str, sep: str = ";") -> DataFrame:
    """Validate every record of a folder of delimited metric exports.

    Clean and quarantined rows are stored under ``target``; returns the clean ones.
    """
    write_checked_samples(spread_for_parallelism(read_delimited_samples(spark, files, sep)), target)
    return read_clean_samples(spark, target).drop("received_at")


def import_delimited(spark: SparkSession, files: str, data_dir: str, sep: str = ";") -> None:
    """Make a folder of delimited metric exports the ``metric_samples`` of a data folder, so
    that every job can run on them."""
    read_delimited_samples(spark, files, sep).write.parquet(table_path(data_dir, "metric_samples"))


def coerce_sample_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed timestamp and value for every raw row, unparseable text as null."""
    return cleaning.coerce_sample_types(read_metric_samples(spark, data_dir))


def normalize_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw instance text with its trimmed server key."""
    return cleaning.instance_keys(read_metric_samples(spark, data_dir))


def host_of_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host part of each distinct trimmed server key."""
    keys = cleaning.instance_keys(read_metric_samples(spark, data_dir))
    return (
        keys.where(F.col("instance").isNotNull())
        .select("instance")
        .distinct()
        .select("instance", host_of("instance").alias("ip"))
    )


def floor_to_bucket(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Bucket start of every distinct valid sample time."""
    return (
        clean_samples(spark, data_dir)
        .select("timestamp_utc")
        .distinct()
        .select("timestamp_utc", floor_time("timestamp_utc", config.bucket_seconds).alias("t15"))
    )


def bucket_means(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Mean of every server's metric values per 15-minute bucket."""
    return timeseries.bucket_means(clean_samples(spark, data_dir), config.bucket_seconds)


def metric_series(spark: SparkSession, data_dir: str, metric: str = "cpu_pct") -> DataFrame:
    """One metric's bucket means per server (the data behind per-metric charts)."""
    # Other metrics are left out in the scan, before their text is parsed.
    samples = cleaning.valid_samples(read_metric_samples(spark, data_dir).where(F.col("metric") == metric))
    return timeseries.metric_series(timeseries.bucket_means(samples), metric)


def pivot_metrics_wide(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Bucket means pivoted to one column per listed metric."""
    bucketed = timeseries.bucket_means(clean_samples(spark, data_dir), config.bucket_seconds)
    return timeseries.pivot_metrics(bucketed, config.metrics)


def wide_metrics(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT, store: bool = False) -> DataFrame:
    clean = clean_samples(spark, data_dir, store=store)
    return timeseries.wide_from_samples(clean, config.metrics, config.bucket_seconds)


def prepare_wide_metrics(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Clean (storing the quarantine), bucket, average, pivot and add the host."""
    return wide_metrics(spark, data_dir, config, store=True)


def fill_time_gaps(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Regular per-server series: empty rows for missing buckets."""
    return timeseries.fill_time_gaps(wide_metrics(spark, data_dir, config), config.bucket_seconds)


def gap_report(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Per server: observed buckets, buckets the gap fill adds, longest gap."""
    return timeseries.gap_report(wide_metrics(spark, data_dir, config), config.bucket_seconds)


def _gap_filled(spark, data_dir, config):
    return timeseries.fill_time_gaps(wide_metrics(spark, data_dir, config), config.bucket_seconds)


def fill_zero_disk(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Imputation stage 1 on the gap-filled grid."""
    return impute.fill_zero(_gap_filled(spark, data_dir, config))


def forward_fill_cpu_mem(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Imputation stages 1 and 2."""
    return impute.forward_fill(impute.fill_zero(_gap_filled(spark, data_dir, config)))


def fill_server_median(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Imputation stages 1 to 3."""
    grid = _gap_filled(spark, data_dir, config)
    return impute.fill_group_median(impute.forward_fill(impute.fill_zero(grid)))


def fill_global_median(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Imputation stages 1 to 4."""
    return impute.impute(_gap_filled(spark, data_dir, config))


def metric_grid(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT, store_samples: bool = True) -> DataFrame:
    """The imputed grid, computed (not stored)."""
    wide = wide_metrics(spark, data_dir, config, store=store_samples)
    return impute.impute(timeseries.fill_time_gaps(wide, config.bucket_seconds))


def preprocess_metric_grid(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Validate (storing the quarantine), build and store the imputed grid."""
    return write_table(spark, metric_grid(spark, data_dir, config), "grid", "grid")


def save_grid(
    spark: SparkSession,
    data_dir: str,
    table: str,
    config: DetectorConfig = DEFAULT,
    path: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Save the imputed grid as the catalog table ``table``, for the jobs that follow.

    All rows of a server lie in one bucket, so windows by server read the table without a
    shuffle. ``buckets`` is the number of tasks of these jobs, at first that of shuffle
    partitions; ``path`` is a folder outside the warehouse. Fails if the table exists.
    """
    many = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    grid = metric_grid(spark, data_dir, config).repartition(many, "instance")
    writer = grid.write.format("parquet").bucketBy(many, "instance").sortBy("instance", "t15")
    (writer.option("path", path) if path else writer).saveAsTable(table)
    return spark.table(table)


def build_window_features(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Lenient rolling features over the stored grid; the feature table is stored."""
    grid = preprocess_metric_grid(spark, data_dir, config)
    feats = features.window_features(grid, config.window_rows, "lenient")
    return write_table(spark, feats, "features", "features")


def window_features_strict(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Strict rolling features without warm-up rows."""
    grid = metric_grid(spark, data_dir, config, store_samples=False)
    return features.window_features(grid, config.window_rows, "strict")
