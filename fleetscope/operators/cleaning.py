"""Validation and typing of raw samples.

Every raw row ends in exactly one place: the clean long table (typed, trimmed key)
or the quarantine (raw text plus the first failing field, in column order). All
checks are built-in expressions evaluated in one pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parsing import parse_timestamp, parse_value, strip_ws

CLEAN_COLUMNS = ("timestamp_utc", "instance", "metric", "value", "received_at")
QUARANTINE_COLUMNS = ("timestamp_utc", "instance", "metric", "value", "received_at", "reason")


def normalize_instance(c) -> F.Column:
    """Trimmed server key; null when nothing remains."""
    trimmed = strip_ws(c)
    return F.when(trimmed != "", trimmed)


def coerce_sample_types(raw: DataFrame) -> DataFrame:
    """Typed timestamp and value, unparseable text as null; no row dropped."""
    return raw.select(
        parse_timestamp("timestamp_utc").alias("timestamp_utc"),
        F.col("instance"),
        F.col("metric"),
        parse_value("value").alias("value"),
        F.col("received_at"),
    )


def check_samples(raw: DataFrame) -> DataFrame:
    """Typed fields plus ``reason``: null for a valid row, else the first failing field.

    The raw text columns are kept (prefixed ``raw_``) so quarantined rows can be
    stored as received.

    The typed fields pass through a one-row generator (``inline`` of a one-element
    array). Without it Catalyst substitutes the parsing expressions into every later
    filter and projection, parsing each field several times and pushing the
    validity filter below any spread of the input, into the scan's few tasks. They are
    parsed in the projection before it, which evaluates repeated parts once; a generator
    evaluates them wherever they stand.
    """
    typed = raw.select(
        parse_timestamp("timestamp_utc").alias("timestamp_utc"),
        normalize_instance("instance").alias("instance"),
        F.col("metric"),
        parse_value("value").alias("value"),
        F.col("received_at"),
        F.col("timestamp_utc").alias("raw_timestamp_utc"),
        F.col("instance").alias("raw_instance"),
        F.col("value").alias("raw_value"),
    )
    metric_ok = F.col("metric").isNotNull() & (F.col("metric") != "")
    reason = (
        F.when(F.col("timestamp_utc").isNull(), "timestamp_utc")
        .when(F.col("instance").isNull(), "instance")
        .when(~metric_ok, "metric")
        .when(F.col("value").isNull(), "value")
    )
    return typed.select(F.inline(F.array(F.struct(*typed.columns)))).withColumn("reason", reason)


def valid_samples(raw: DataFrame) -> DataFrame:
    """The clean long table: one row per valid raw row, repeats kept."""
    return check_samples(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def quarantined_samples(raw: DataFrame) -> DataFrame:
    """Invalid raw rows as received, with the reason."""
    return clean_or_quarantine(check_samples(raw), "quarantine")


def clean_or_quarantine(checked: DataFrame, side: str) -> DataFrame:
    """Select one side of a checked table (see :func:`check_samples`)."""
    if side == "clean":
        return checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    return checked.where(F.col("reason").isNotNull()).select(
        F.col("raw_timestamp_utc").alias("timestamp_utc"),
        F.col("raw_instance").alias("instance"),
        F.col("metric"),
        F.col("raw_value").alias("value"),
        F.col("received_at"),
        F.col("reason"),
    )


def instance_keys(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw instance text with its trimmed key."""
    return (
        raw.select(F.col("instance").alias("raw_instance"))
        .where(F.col("raw_instance").isNotNull())
        .distinct()
        .select("raw_instance", normalize_instance("raw_instance").alias("instance"))
    )
