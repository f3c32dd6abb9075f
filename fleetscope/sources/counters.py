"""Versioned per-server counter state.

State lives under a root folder as ``version=<k>`` Parquet tables. An update reads
the highest complete version k and writes k + 1 to a staging folder that is
renamed into place only when complete, so a failed run leaves version k intact.
A version that cannot be read fails the job; state is never silently reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources import storage

COUNTER_SCHEMA = "server string, event_start_total bigint"


def load_counts(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """(version, counts); version 0 and an empty table when no state exists yet."""
    found = storage.versions(spark, root)
    if not found:
        return 0, spark.createDataFrame([], COUNTER_SCHEMA)
    k = found[-1]
    try:
        df = spark.read.parquet(f"{root}/version={k}")
        missing = {"server", "event_start_total"} - set(df.columns)
        if missing:
            raise ValueError(f"counter state version {k} lacks {sorted(missing)}")
    except Exception as exc:
        raise RuntimeError(f"counter state at {root} version {k} is unreadable") from exc
    return k, df.select("server", "event_start_total")


def save_counts(spark: SparkSession, counts: DataFrame, root: str, version: int) -> DataFrame:
    """Write ``counts`` as ``version`` and return it read back. Of two updates that write the
    same version the second fails, and no start is lost unseen."""
    state = counts.select("server", "event_start_total")
    return spark.read.parquet(storage.write_version(state, root, version))
