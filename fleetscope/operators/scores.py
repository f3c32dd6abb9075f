"""Current scores from an export log with reruns, late rows and repeated deliveries.

The current row of a (server, t15) is the one with the greatest ``exported_at``;
rows equal in (server, t15, exported_at) are copies. ``max_by`` is a declarative
aggregate, so the merge is a partial aggregation: each map task keeps one row per
key before the shuffle. Merging is idempotent and order-free: applying the same
exports again, in any batching, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORE_COLUMNS = ("t15", "server", "anomaly_score", "threshold", "dominant_metric", "run_id", "exported_at")


def nan_to_null(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def merge_exports(exports: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per (server, t15): the latest export, NaN scores stored as null."""
    rows = exports.select(*SCORE_COLUMNS)
    if current is not None:
        rows = rows.unionByName(current.select(*SCORE_COLUMNS))
    payload = F.struct(*[F.col(c) for c in SCORE_COLUMNS if c not in ("server", "t15")])
    latest = rows.groupBy("server", "t15").agg(F.max_by(payload, "exported_at").alias("_r"))
    return latest.select(
        "t15",
        "server",
        F.when(~F.isnan("_r.anomaly_score"), F.col("_r.anomaly_score")).alias("anomaly_score"),
        F.col("_r.threshold").alias("threshold"),
        F.col("_r.dominant_metric").alias("dominant_metric"),
        F.col("_r.run_id").alias("run_id"),
        F.col("_r.exported_at").alias("exported_at"),
    )
