"""Jobs over exported scores: current scores, flags, sustained anomalies, alert
snapshot, event counter and Prometheus exposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import DetectorConfig
from fleetscope.functions.labels import resource_of, severity_of, severity_rank as rank_of
from fleetscope.operators import alerting, detection, scores
from fleetscope.operators.quantiles import exact_percentile
from fleetscope.plans.common import DEFAULT
from fleetscope.session import materialize, run_dir
from fleetscope.sources import counters, score_table, storage
from fleetscope.sources.tables import read_table
from fleetscope.sources.text_sink import publish_lines


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest export per (server, t15), computed from ``score_log``."""
    return scores.merge_exports(read_table(spark, data_dir, "score_log"))


def merge_score_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export log into a keyed current-score table, stored and read back."""
    root = run_dir(spark, "current_scores")
    score_table.merge_into(read_table(spark, data_dir, "score_log"), root)
    return score_table.current_scores(spark, root)


def _flagged(spark, data_dir):
    return detection.flag_anomalies(current_scores(spark, data_dir))


def _sustained(spark, data_dir, config: DetectorConfig = DEFAULT):
    return detection.flag_sustained(_flagged(spark, data_dir), config.sustain_rows)


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir).select("t15", "server", "status", "anomaly_score", "threshold", "is_anomaly")


def flag_sustained(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return _sustained(spark, data_dir, config).select("t15", "server", "anomaly_score", "is_anomaly", "is_sustained")


def anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.anomalous_rows(_flagged(spark, data_dir))


def sustained_events(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return detection.sustained_events(_sustained(spark, data_dir, config))


def latest_state(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return detection.latest_state(_sustained(spark, data_dir, config))


def latest_event(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return detection.latest_event(detection.sustained_events(_sustained(spark, data_dir, config)))


def latest_event_start(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return detection.latest_event_start(_sustained(spark, data_dir, config))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection.anomaly_counts(_flagged(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return detection.run_summary(_sustained(spark, data_dir, config))


def sustained_episodes(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return detection.sustained_episodes(_sustained(spark, data_dir, config))


def server_alert_summary(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    return detection.server_alert_summary(_sustained(spark, data_dir, config))


def resource_of_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_table(spark, data_dir, "score_log").select("dominant_metric").distinct()
    return names.select("dominant_metric", resource_of("dominant_metric").alias("resource"))


def severity_of_score(spark: SparkSession, data_dir: str) -> DataFrame:
    values = read_table(spark, data_dir, "score_log").select("anomaly_score").distinct()
    return values.select("anomaly_score", severity_of("anomaly_score").alias("severity"))


def severity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the severity labels the scores produce, their lower-case spellings,
    NONE and a missing label."""
    labels = severity_of_score(spark, data_dir).select(F.col("severity").alias("level"))
    spellings = labels.unionByName(labels.select(F.lower("level").alias("level")))
    extra = spark.createDataFrame([("NONE",), (None,)], "level string")
    levels = spellings.unionByName(extra).distinct()
    return levels.select("level", rank_of("level").alias("level_value"))


def score_threshold(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Exact linear-interpolated percentile of the current scores."""
    current = current_scores(spark, data_dir)
    threshold, n = exact_percentile(current, "anomaly_score", config.percentile / 100.0)
    return spark.createDataFrame([(threshold, n)], "threshold double, n_scores bigint")


def event_counts_update(
    spark: SparkSession,
    starts: DataFrame,
    state_root: str,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Read counter version k under ``state_root`` (seeding it from ``initial`` when
    there is none), write k + 1 advanced by ``starts`` and return it."""
    k, prior = counters.load_counts(spark, state_root)
    if k == 0 and initial is not None:
        prior = counters.save_counts(spark, initial.select("server", "event_start_total"), state_root, 1)
        k = 1
    return counters.save_counts(spark, alerting.accumulate_starts(prior, starts), state_root, k + 1)


def update_event_counter(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Advance the stored totals (``event_totals``) by the latest starts, as a new version."""
    starts = detection.latest_event_start(_sustained(spark, data_dir, config))
    root = f"{run_dir(spark, 'event_counter')}/state"
    return event_counts_update(spark, starts, root, read_table(spark, data_dir, "event_totals"))


def build_snapshot(
    spark: SparkSession,
    current: DataFrame,
    state_root: str,
    initial_totals: DataFrame | None,
    config: DetectorConfig = DEFAULT,
) -> DataFrame:
    """Alert snapshot from current scores; the counter is advanced (and stored) first."""
    sustained = detection.flag_sustained(detection.flag_anomalies(current), config.sustain_rows)
    sustained = materialize(sustained, "sustained")
    last = detection.latest_state(sustained)
    events = detection.latest_event(detection.sustained_events(sustained))
    starts = detection.latest_event_start(sustained)
    totals = event_counts_update(spark, starts, state_root, initial_totals)
    return alerting.alert_snapshot(last, events, starts, totals)


def publish_alerts(spark: SparkSession, snapshot: DataFrame, target: str) -> None:
    """Replace the exposition file at ``target`` by that of ``snapshot``."""
    publish_lines(spark, alerting.exposition_lines(alerting.exposition_samples(snapshot)), target)


def alert_on_results(
    spark: SparkSession, results_dir: str, state_root: str, target: str, initial_totals: DataFrame | None = None
) -> DataFrame:
    """Alert on exactly what a scoring run wrote to ``results_dir``.

    The counter under ``state_root`` is continued, or begun from ``initial_totals``, and
    the exposition file at ``target`` replaced. Missing scores or last states fail; a
    missing events table means that there were none.
    """
    scores = spark.read.parquet(f"{results_dir}/scores")
    last = spark.read.parquet(f"{results_dir}/last_state")
    events_path = f"{results_dir}/events"
    events = spark.read.parquet(events_path) if storage.exists(spark, events_path) else scores.limit(0)
    starts = materialize(detection.latest_event_start(scores), "event_starts")
    totals = event_counts_update(spark, starts, state_root, initial_totals)
    snapshot = materialize(alerting.alert_snapshot(last, detection.latest_event(events), starts, totals), "snapshot")
    publish_alerts(spark, snapshot, target)
    return snapshot


def alert_snapshot_export(
    spark: SparkSession,
    data_dir: str,
    config: DetectorConfig = DEFAULT,
    state_root: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Snapshot per server; stores the advanced counter, then publishes the exposition file.

    A run continues the counter under ``state_root``, or begins one from the stored
    ``event_totals``. Without paths both outputs go to a folder of this run.
    """
    folder = run_dir(spark, "alerts")
    totals = read_table(spark, data_dir, "event_totals")
    built = build_snapshot(spark, current_scores(spark, data_dir), state_root or f"{folder}/counter", totals, config)
    stored = materialize(built, "snapshot")
    publish_alerts(spark, stored, target or f"{folder}/alerts.prom")
    return stored


def prometheus_exposition(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Exposition samples of the alert snapshot (the published file holds their lines)."""
    snapshot = alert_snapshot_export(spark, data_dir, config)
    return alerting.exposition_samples(snapshot).drop("_order")


def backfill_alert_history(
    spark: SparkSession,
    data_dir: str,
    config: DetectorConfig = DEFAULT,
    target: str | None = None,
    rows_per_file: int = 500_000,
) -> DataFrame:
    """The alert metrics of every past bucket, also written as OpenMetrics text to load into
    a monitoring server.

    Files lie under ``target`` by day; a busy day has several, of about ``rows_per_file``
    buckets. The stored event counter is read and left as it is.
    """
    totals = read_table(spark, data_dir, "event_totals")
    folder = run_dir(spark, "alert_history")
    alerting.alert_history(_sustained(spark, data_dir, config), totals).write.parquet(f"{folder}/history")
    history = spark.read.parquet(f"{folder}/history")
    busiest = history.groupBy(F.to_date("t15").alias("day")).count().agg(F.max("count")).first()[0] or 0
    lines = alerting.history_files(history, slices=busiest // rows_per_file + 1)
    files = ("counters", "day", "slice")
    in_order = lines.repartition(*files).sortWithinPartitions(*files, "place").select(*files, "line")
    in_order.write.partitionBy(*files).text(target or f"{folder}/openmetrics")
    return history
