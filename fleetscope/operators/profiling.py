"""Profiles of raw and clean samples: distributions, column presence, distinct
metrics and servers, arrival delays and rejection reasons. All are partial
aggregations; the exact quartiles use the distributed selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parsing import host_of
from fleetscope.functions.timebuckets import floor_time
from fleetscope.operators.quantiles import percentile_table


def describe_values(clean: DataFrame, by: str = "metric", value: str = "value") -> DataFrame:
    """Per metric: count, mean, sample std, min, quartiles (linear interpolation), max."""
    moments = clean.groupBy(by).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quartiles = percentile_table(clean, value, [0.25, 0.5, 0.75], by=[by]).select(
        F.col(by).alias("of"), F.col("p0").alias("q25"), F.col("p1").alias("q50"), F.col("p2").alias("q75")
    )
    joined = moments.join(quartiles, F.col(by).eqNullSafe(F.col("of")), "left")
    return joined.select(by, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type name as stored, non-null count, total rows."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    )
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(df.schema[c].dataType.simpleString()).alias("type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def distinct_metrics(clean: DataFrame) -> DataFrame:
    return clean.groupBy("metric").agg(F.count(F.lit(1)).alias("n_samples"))


def distinct_servers(clean: DataFrame) -> DataFrame:
    return clean.groupBy("instance").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("timestamp_utc").alias("first_ts"),
        F.max("timestamp_utc").alias("last_ts"),
    ).select("instance", host_of("instance").alias("ip"), "n_samples", "first_ts", "last_ts")


def late_sample_report(clean: DataFrame, every_seconds: int = 900, grace_seconds: int = 900) -> DataFrame:
    """Per server: samples, samples received after bucket end plus grace, and the
    largest delay in whole seconds (rounded down)."""
    deadline = floor_time("timestamp_utc", every_seconds) + F.expr(f"INTERVAL {every_seconds + grace_seconds} SECONDS")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("timestamp_utc")
    delay_seconds = F.floor(delay_micros / F.lit(1_000_000)).cast("long")
    return clean.groupBy("instance").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("received_at") > deadline).alias("n_late"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
