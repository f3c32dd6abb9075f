"""Epoch-aligned time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_time(c: Column | str, every_seconds: int = 900) -> Column:
    """Start of the epoch-aligned bucket containing the timestamp.

    Works on microseconds, so a fraction of a second never moves a sample to
    another bucket, and uses a non-negative remainder so instants before 1970
    floor correctly too.
    """
    micros = F.unix_micros(F.col(c) if isinstance(c, str) else c)
    step = F.lit(every_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def bucket_interval(every_seconds: int = 900) -> Column:
    """The bucket step as a day-time interval literal."""
    return F.expr(f"INTERVAL {int(every_seconds)} SECONDS")
