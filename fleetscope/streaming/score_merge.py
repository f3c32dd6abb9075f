"""Score exports merged into the current-score table as they arrive.

Each micro-batch rewrites only the partitions that it has buckets of. The merge takes the
latest export of a bucket, so replays and any batching give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetscope.sources.score_table import merge_into
from fleetscope.streaming.common import run_until_caught_up, table_stream


def merge_exports_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_bytes_per_trigger: int = 1 << 30,
) -> StreamingQuery:
    exports = table_stream(spark, source, "score_log", max_bytes_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, root)

    return run_until_caught_up(exports, handle, checkpoint)
