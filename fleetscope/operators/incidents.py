"""Reviewed incidents held against sustained alerts, under one policy or many.

Incidents of a server do not overlap each other, and neither do its alerts. So of all
alerts that end no earlier than an incident starts only the first can be the one that
caught it, and one pass over both in order of time finds it; no incident is paired with
all alerts of its server.

For many policies at once the history is also read once. A row is part of a sustained
anomaly at every threshold up to the least of its last ``k`` scores, so its level among
the thresholds tells for all of them where alerts begin and end, and only these turns are
passed on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 900
# Scored rows that one task sorts, about.
ROWS_PER_TASK = 100_000


def labelled_buckets(labels: DataFrame) -> DataFrame:
    """Each labelled (server, t15) once; ``positive`` if any label marks an incident."""
    return labels.groupBy("server", "t15").agg(F.bool_or(F.col("is_incident") == 1).alias("positive"))


def find_incidents(buckets: DataFrame, every_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Runs of positive buckets, each at most one bucket after the one before.

    Returns ``server``, ``start_t15``, ``end_t15`` and ``n_buckets``; where ``buckets`` have
    ``is_anomaly``, also ``n_anomalous``, the number of those flagged.
    """
    in_order = Window.partitionBy("server").orderBy("t15")
    gap = F.unix_seconds("t15") - F.unix_seconds(F.lag("t15").over(in_order))
    begun = buckets.where("positive").withColumn("begins", F.coalesce(gap > every_seconds, F.lit(True)).cast("long"))
    measures = [F.min("t15").alias("start_t15"), F.max("t15").alias("end_t15"), F.count("*").alias("n_buckets")]
    if "is_anomaly" in buckets.columns:
        measures.append(F.count_if("is_anomaly").alias("n_anomalous"))
    numbered = begun.withColumn("number", F.sum("begins").over(in_order))
    return numbered.groupBy("server", "number").agg(*measures).drop("number")


def next_of(column: str, by: Sequence[str]) -> Column:
    """The nearest non-null value at the same time or later; values come before what asks
    at one time. Seen from the end this is a running last value, so it takes one pass."""
    backwards = Window.partitionBy(*by).orderBy(F.col("at").desc(), F.col("asks"))
    return F.last(column, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def first_alerts(incidents: DataFrame, alerts: DataFrame, by: Sequence[str] = ("server",)) -> DataFrame:
    """Add ``alert_t15``, the start of the earliest alert that overlaps each incident, and
    ``delay_minutes`` from the incident's start to it; both null if there is none."""
    asking = incidents.select(*by, F.col("start_t15").alias("at"), F.lit(True).alias("asks"), F.struct(*incidents.columns).alias("row"))
    ending = alerts.select(*by, F.col("end_t15").alias("at"), F.lit(False).alias("asks"), F.col("start_t15").alias("alert"))
    timeline = asking.unionByName(ending, allowMissingColumns=True)
    met = timeline.withColumn("alert", next_of("alert", by)).where("asks")
    caught = F.when(F.col("alert") <= F.col("row.end_t15"), F.col("alert"))
    minutes = (F.unix_seconds(caught) - F.unix_seconds("row.start_t15")) / 60.0
    return met.select("row.*", caught.alias("alert_t15"), minutes.alias("delay_minutes"))


def in_even_tasks(df: DataFrame, n_rows: int) -> DataFrame:
    """Bring the rows of each server together, in more tasks the more rows there are.

    Spark sizes tasks by their compressed input, which is far smaller than what sorting and
    windows hold of it, so the number of tasks is set here.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    return df.repartition(tasks, "server")


def sustained_level(thresholds: Sequence[float], k: int) -> Column:
    """How many of the ascending ``thresholds`` this row's score and the ``k - 1`` before it
    all reach; 0 where one of them is missing."""
    frame = Window.partitionBy("server").orderBy("t15").rowsBetween(-(k - 1), Window.currentRow)
    least = F.when(F.count("anomaly_score").over(frame) == k, F.min("anomaly_score").over(frame))
    reached = F.filter(F.array(*[F.lit(t).cast("double") for t in thresholds]), lambda t: t <= least)
    return F.when(least.isNull(), 0).otherwise(F.size(reached))


def alerts_by_policy(
    current: DataFrame, buckets: DataFrame, incidents: DataFrame, thresholds: Sequence[float], sustain_rows: Sequence[int]
) -> DataFrame:
    """Alerts under every pair of a threshold and a number of rows to sustain.

    ``level`` numbers the thresholds, ascending, from 1. ``is_labelled`` tells whether the
    alert spans a labelled bucket of its server, ``is_true`` whether it meets an incident.
    """
    scored = current.select("server", F.col("t15").alias("at"), F.lit(True).alias("asks"), "anomaly_score")
    labels = buckets.select("server", F.col("t15").alias("at"), F.lit(False).alias("asks"), F.col("t15").alias("next_label"))
    reviewed = incidents.select(
        "server", F.col("end_t15").alias("at"), F.lit(False).alias("asks"), F.col("start_t15").alias("next_incident")
    )
    timeline = scored.unionByName(labels, allowMissingColumns=True).unionByName(reviewed, allowMissingColumns=True)
    timeline = in_even_tasks(timeline, current.count())
    rows = timeline.withColumns({c: next_of(c, ["server"]) for c in ("next_label", "next_incident")}).where("asks")
    rows = rows.withColumnRenamed("at", "t15")

    levels = rows.withColumns({f"level_{k}": sustained_level(thresholds, k) for k in sustain_rows})
    in_order = Window.partitionBy("server").orderBy("t15")
    beside = {"before": F.lag, "after": F.lead}
    near = levels.withColumns(
        {f"{side}_{k}": F.coalesce(to(f"level_{k}").over(in_order), F.lit(0)) for k in sustain_rows for side, to in beside.items()}
    )

    def turns(k: int, side: str) -> Column:
        """Levels at which an alert begins or ends with a row."""
        level, other = F.col(f"level_{k}"), F.col(f"{side}_{k}")
        passed = F.when(level > other, F.sequence(other + 1, level)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            passed, lambda at: F.struct(F.lit(k).alias("sustain_rows"), at.alias("level"), F.lit(side == "after").alias("ends"))
        )

    all_turns = F.concat(*[turns(k, side) for k in sustain_rows for side in beside])
    turned = near.select("server", "t15", "next_label", "next_incident", F.inline(all_turns))
    one_alert = Window.partitionBy("server", "sustain_rows", "level").orderBy("t15", "ends")
    paired = turned.withColumn("end_t15", F.lead("t15").over(one_alert))
    return paired.where("NOT ends").select(
        "server", "sustain_rows", "level", F.col("t15").alias("start_t15"), "end_t15",
        F.coalesce(F.col("next_label") <= F.col("end_t15"), F.lit(False)).alias("is_labelled"),
        F.coalesce(F.col("next_incident") <= F.col("end_t15"), F.lit(False)).alias("is_true"),
    )


def judge_policies(policies: DataFrame, alerts: DataFrame, incidents: DataFrame, policy: Sequence[str]) -> DataFrame:
    """Add to each policy, named by its columns ``policy``: alerts that could be judged, false
    ones, incidents, those caught and the mean delay of these."""
    counted = alerts.where("is_labelled").groupBy(*policy).agg(
        F.count("*").alias("n_alerts"), F.count_if(~F.col("is_true")).alias("n_false_alerts")
    )
    # There are few policies, and far fewer incidents than scored buckets.
    asked = incidents.crossJoin(F.broadcast(policies.select(*policy)))
    caught = first_alerts(asked, alerts, ["server", *policy]).groupBy(*policy).agg(
        F.count("*").alias("n_incidents"),
        F.count("alert_t15").alias("n_detected"),
        F.avg("delay_minutes").alias("mean_delay_minutes"),
    )
    judged = policies.join(counted, list(policy), "left").join(caught, list(policy), "left")
    return judged.fillna(0, ["n_alerts", "n_false_alerts", "n_incidents", "n_detected"])


def false_buckets(scored: DataFrame, buckets: DataFrame, thresholds: Sequence[float], k: int) -> DataFrame:
    """``level`` and ``n_false_buckets``: sustained rows at each threshold that are labelled
    but no incident. Levels without any are left out."""
    levels = in_even_tasks(scored, scored.count()).select("server", "t15", sustained_level(thresholds, k).alias("level")).where("level > 0")
    wrong = levels.join(buckets.where("NOT positive"), ["server", "t15"], "left_semi").groupBy("level").count()
    # A row sustained at one level is so at all below; there is one row for each threshold.
    below = wrong.select("count", F.explode(F.sequence(F.lit(1), F.col("level"))).alias("level"))
    return below.groupBy("level").agg(F.sum("count").alias("n_false_buckets"))
