"""Per-server sustained-anomaly state over a stream of exported scores.

A server's rows count in order of ``exported_at``, then ``t15``; a row is accepted only
when its bucket is later than the last accepted one. Exports may arrive in any order. A
row that is passed over stays so whatever arrives later, so the state holds the accepted
rows alone, at most one for each bucket, and they are folded anew with every micro-batch.
Their times mostly grow by equal steps; stored as differences they take little room.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetscope.session import ship_with_tasks
from fleetscope.streaming.common import latest_per_key, run_until_caught_up, table_stream, write_batch

ship_with_tasks(sys.modules[__name__])

# ``accepted`` holds exported_us, t15_us and the anomaly flag of each row, see ``packed``.
STATE_SCHEMA = "accepted binary"
OUTPUT_SCHEMA = "server string, last_us long, run_length int, is_sustained boolean, event_starts long"


def packed(rows: np.ndarray) -> bytes:
    return zlib.compress(np.diff(rows, axis=0, prepend=0).T.tobytes())


def unpacked(held: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(held), dtype=np.int64).reshape(3, -1).T.cumsum(axis=0)


def accepted_rows(rows: np.ndarray) -> np.ndarray:
    """Rows later than every one before them, in processing order."""
    # Delivered twice, a row counts once; of two scores in one export the anomalous one is first.
    rows = np.unique(rows, axis=0)
    rows = rows[np.lexsort((-rows[:, 2], rows[:, 1], rows[:, 0]))]
    before = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min], rows[:-1, 1]]))
    return rows[rows[:, 1] > before]


def run_state(flags: np.ndarray, k: int) -> tuple[int, bool, int]:
    """Anomalous rows at the end, whether these are ``k`` or more, and how often a run
    reached ``k``."""
    at = np.arange(1, len(flags) + 1)
    runs = at - np.maximum.accumulate(np.where(flags, 0, at))
    return int(runs[-1]), bool(runs[-1] >= k), int(np.count_nonzero(runs == k))


def state_function(k: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        score = rows["anomaly_score"].to_numpy(dtype=float, na_value=np.nan)
        threshold = rows["threshold"].to_numpy(dtype=float, na_value=np.nan)
        with np.errstate(invalid="ignore"):
            anomalous = np.nan_to_num(score, nan=-np.inf) >= threshold
        anomalous &= ~np.isnan(score)
        new = np.column_stack([rows["exported_us"], rows["t15_us"], anomalous]).astype(np.int64)
        if state.exists:
            new = np.concatenate([unpacked(state.get[0]), new])
        rows = accepted_rows(new)
        state.update((packed(rows),))
        run, sustained, starts = run_state(rows[:, 2] > 0, k)
        yield pd.DataFrame(
            {"server": [key[0]], "last_us": [rows[-1, 1]], "run_length": [run], "is_sustained": [sustained], "event_starts": [starts]}
        )

    return update


def alert_state_stream(
    spark: SparkSession,
    source: str,
    log_root: str,
    checkpoint: str,
    k: int = 8,
    max_bytes_per_trigger: int = 1 << 30,
) -> StreamingQuery:
    scores = table_stream(spark, source, "score_log", max_bytes_per_trigger).select(
        "server",
        F.unix_micros("t15").alias("t15_us"),
        F.unix_micros("exported_at").alias("exported_us"),
        "anomaly_score",
        "threshold",
    )
    states = scores.groupBy("server").applyInPandasWithState(
        state_function(k), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_root, batch_id)

    return run_until_caught_up(states, handle, checkpoint, output_mode="update")


def current_alert_state(spark: SparkSession, log_root: str) -> DataFrame:
    latest = latest_per_key(spark.read.parquet(log_root), ["server"])
    return latest.select(
        "server",
        F.timestamp_micros("last_us").alias("last_t15"),
        F.col("run_length").cast("int"),
        "is_sustained",
        F.col("event_starts").cast("long"),
    )
