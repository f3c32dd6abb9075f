"""The alert snapshot, kept current while score exports arrive.

Every micro-batch is merged into the table of current scores; the weeks it touches are
summed up anew, and the snapshot of their servers follows from the summaries of all their
weeks. So a late or corrected export takes back the effect of the one before it, and every
start of a sustained anomaly counts once. A batch that is run again, after a stop or a lost
driver, rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.labels import severity_of
from fleetscope.operators.alerting import alert_snapshot
from fleetscope.operators.detection import flag_anomalies
from fleetscope.operators.runs import join_parts, summarize_parts
from fleetscope.session import materialize
from fleetscope.sources.places import folders, read_places, replace_places
from fleetscope.sources.score_table import PLACES, merge_into, server_share, with_places
from fleetscope.streaming.common import run_until_caught_up, table_stream

SNAPSHOT_SCHEMA = (
    "server string, score double, sustained int, resource string, level string, level_value int, "
    "event_start int, event_start_total bigint"
)


def snapshot_of(parts: DataFrame, prior: DataFrame, k: int) -> DataFrame:
    """Alert rows of all servers in ``parts``; ``prior`` holds the starts counted before."""
    state = materialize(join_parts(parts, k, "week"), "server_state")
    # A server in a sustained anomaly has its newest row as the latest event.
    events = state.where("is_sustained").withColumn("severity", severity_of("anomaly_score"))
    counted = state.select("server", "n_event_starts").join(prior.select("server", "event_start_total"), "server", "left")
    total = F.col("n_event_starts") + F.coalesce("event_start_total", F.lit(0))
    return alert_snapshot(state, events, state, counted.select("server", total.alias("event_start_total")))


def update_snapshot(exports: DataFrame, prior: DataFrame, root: str, k: int = 8) -> None:
    """Merge exports and renew the snapshot of the servers that share a partition with them."""
    spark = exports.sparkSession
    touched = merge_into(exports, f"{root}/scores")
    if not touched:
        return
    flagged = flag_anomalies(with_places(read_places(spark, f"{root}/scores", touched)))
    parts = summarize_parts(flagged, k, ["server", *PLACES]).withColumn("of_week", F.col("week"))
    replace_places(parts, f"{root}/weeks", PLACES)
    shares = {place.split("/")[0] for place in touched}
    _, weeks = folders(spark, f"{root}/weeks")
    held = read_places(spark, f"{root}/weeks", [place for place in weeks if place.split("/")[0] in shares])
    renewed = snapshot_of(held.withColumnRenamed("of_week", "week"), prior, k)
    replace_places(renewed.withColumn("server_share", server_share()), f"{root}/snapshot", PLACES[:1])


def alert_snapshot_stream(
    spark: SparkSession,
    source: str,
    prior: DataFrame,
    root: str,
    checkpoint: str,
    k: int = 8,
    max_bytes_per_trigger: int = 1 << 30,
) -> StreamingQuery:
    """Keep the snapshot under ``root`` up to date with the exports in ``source``."""
    exports = table_stream(spark, source, "score_log", max_bytes_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_snapshot(batch, prior, root, k)

    return run_until_caught_up(exports, handle, checkpoint)


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The stored snapshot; empty before the first export."""
    found = read_places(spark, f"{root}/snapshot")
    return spark.createDataFrame([], SNAPSHOT_SCHEMA) if found is None else found
