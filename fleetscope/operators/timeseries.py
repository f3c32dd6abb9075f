"""Resampling and reshaping: 15-minute buckets, long-to-wide, regular grid.

Shuffle plan: bucket means are one partial aggregation on (t15, instance, metric);
the wide table fuses averaging and pivoting into one partial aggregation on
(instance, t15) with a conditional mean per metric. The gap fill runs in a window
partitioned by ``instance`` and ordered by ``t15``; the later imputation and
rolling windows use the same partitioning, so Spark adds no further exchange for
them. After bucketing, one server holds at most one row per bucket of the span,
however often it is scraped, so a hot server cannot make a window partition grow
beyond its time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.names import column_names_for
from fleetscope.functions.parsing import host_of
from fleetscope.functions.timebuckets import bucket_interval, floor_time

ID_COLUMNS = ("t15", "instance", "ip")


def with_bucket(samples: DataFrame, every_seconds: int = 900) -> DataFrame:
    """Add ``t15``, the bucket start of ``timestamp_utc``."""
    return samples.withColumn("t15", floor_time("timestamp_utc", every_seconds))


def bucket_means(samples: DataFrame, every_seconds: int = 900) -> DataFrame:
    """Mean value per (t15, instance, metric); repeats count each time."""
    return (
        with_bucket(samples, every_seconds)
        .groupBy("t15", "instance", "metric")
        .agg(F.avg("value").alias("value"))
    )


def metric_series(bucketed: DataFrame, metric: str) -> DataFrame:
    """One metric's bucket means per server, exact name match."""
    return bucketed.where(F.col("metric") == F.lit(metric)).select("t15", "instance", "value")


def _pivot(df: DataFrame, mapping: dict[str, str], value_agg) -> DataFrame:
    ordered = sorted(mapping.items(), key=lambda kv: kv[1])
    aggs = [value_agg(F.when(F.col("metric") == F.lit(m), F.col("value"))).alias(c) for m, c in ordered]
    return (
        df.where(F.col("metric").isin(list(mapping)))
        .groupBy("instance", "t15")
        .agg(*aggs)
        .select("t15", "instance", *[c for _, c in ordered])
    )


def pivot_metrics(bucketed: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Bucket means (long) to one row per (instance, t15), one column per metric."""
    return _pivot(bucketed, column_names_for(metrics), F.max)


def wide_from_samples(
    samples: DataFrame, metrics: Sequence[str] | dict[str, str], every_seconds: int = 900
) -> DataFrame:
    """Bucket, average and pivot clean samples in one aggregation, and add ``ip``.

    ``metrics`` may map each metric to a column name of the caller's.
    Equal to ``pivot_metrics(bucket_means(samples))``, with one shuffle instead of two.
    """
    mapping = metrics if isinstance(metrics, dict) else column_names_for(metrics)
    wide = _pivot(with_bucket(samples, every_seconds), mapping, F.avg)
    return wide.select("t15", "instance", host_of("instance").alias("ip"), *wide.columns[2:])


def metric_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ID_COLUMNS]


def fill_time_gaps(
    wide: DataFrame,
    every_seconds: int = 900,
    max_gap_buckets: int | None = None,
) -> DataFrame:
    """Add a row with null metrics for each missing bucket between a server's own
    first and last bucket.

    Each row emits itself and the empty buckets up to the server's next row
    (``lead`` plus ``sequence``), so no grid join is needed. ``max_gap_buckets``
    fails the job on a larger gap, guarding against a bad timestamp that would
    explode the grid.
    """
    metrics = metric_columns(wide)
    step = bucket_interval(every_seconds)
    w = Window.partitionBy("instance").orderBy("t15")
    nxt = F.lead("t15").over(w)
    last_of_run = F.coalesce(nxt - step, F.col("t15"))
    stepped = wide.withColumn("_last", last_of_run)
    if max_gap_buckets is not None:
        gap = (F.unix_seconds("_last") - F.unix_seconds("t15")) / F.lit(every_seconds)
        stepped = stepped.withColumn(
            "_last",
            F.when(gap > max_gap_buckets, F.raise_error(F.lit("gap larger than max_gap_buckets"))).otherwise(
                F.col("_last")
            ),
        )
    exploded = stepped.select(
        "*", F.explode(F.sequence(F.col("t15"), F.col("_last"), step)).alias("_t")
    )
    observed = F.col("_t") == F.col("t15")
    return exploded.select(
        F.col("_t").alias("t15"),
        "instance",
        "ip",
        *[F.when(observed, F.col(m)).alias(m) for m in metrics],
    )


def gap_report(wide: DataFrame, every_seconds: int = 900) -> DataFrame:
    """Per server: observed rows, rows the gap fill adds, and the longest gap.

    Derived from the distance to the next observed bucket, without materializing
    the grid.
    """
    w = Window.partitionBy("instance").orderBy("t15")
    missing = F.coalesce(
        (F.unix_seconds(F.lead("t15").over(w)) - F.unix_seconds("t15")) / F.lit(every_seconds) - 1,
        F.lit(0),
    ).cast("long")
    return (
        wide.select("instance", missing.alias("_missing"))
        .groupBy("instance")
        .agg(
            F.count(F.lit(1)).alias("n_observed"),
            F.sum("_missing").cast("long").alias("n_gap_rows"),
            F.max("_missing").cast("long").alias("longest_gap"),
        )
    )
