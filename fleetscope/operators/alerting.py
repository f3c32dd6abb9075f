"""Alert snapshot per server, the running count of event starts, and Prometheus
exposition samples.

All inputs are keyed by server (outputs of per-server aggregations), so the joins
are equi-joins on one key that Spark can plan on the existing hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.labels import resource_of, severity_of, severity_rank
from fleetscope.operators.detection import with_event_start

# Exposition metrics in publication order: (name, type, help text, extra label, value column).
EXPOSITION_METRICS = (
    ("ia_anomaly_score", "gauge", "Latest anomaly score of the server.", None, "score"),
    ("ia_anomaly_sustained", "gauge", "1 when the server is in a sustained anomaly.", None, "sustained"),
    ("ia_dominant_resource", "gauge", "Resource behind the current anomaly (label resource).", "resource", None),
    ("ia_anomaly_severity", "gauge", "Severity of the current anomaly (label level).", "level", None),
    ("ia_anomaly_severity_value", "gauge", "Severity rank: NONE 0, LOW 1, MEDIUM 2, HIGH 3, CRITICAL 4.", None, "level_value"),
    ("ia_event_start", "gauge", "1 when a sustained anomaly started at the newest bucket.", None, "event_start"),
    ("ia_event_start_total", "counter", "Sustained-anomaly starts counted so far.", None, "event_start_total"),
)


def accumulate_starts(totals: DataFrame, starts: DataFrame, key: str = "server") -> DataFrame:
    """Prior totals plus the latest starts; unseen servers keep theirs, new ones start at 0."""
    joined = totals.select(key, "event_start_total").join(starts.select(key, "event_start"), key, "full_outer")
    total = F.coalesce(F.col("event_start_total"), F.lit(0)) + F.coalesce(F.col("event_start"), F.lit(0))
    return joined.select(key, total.cast("long").alias("event_start_total"))


def alert_snapshot(
    last: DataFrame,
    events: DataFrame,
    starts: DataFrame,
    totals: DataFrame,
    key: str = "server",
) -> DataFrame:
    """One alert row per server of ``last`` (the latest state)."""
    ev = events.select(key, F.col("dominant_metric").alias("_ev_metric"), F.col("severity").alias("_ev_level"))
    joined = (
        last.select(key, "anomaly_score", "is_sustained")
        .join(ev, key, "left")
        .join(starts.select(key, "event_start"), key, "left")
        .join(totals.select(key, "event_start_total"), key, "left")
    )
    sustained = F.coalesce(F.col("is_sustained"), F.lit(False))
    has_event = F.col("_ev_level").isNotNull() | F.col("_ev_metric").isNotNull()
    score = F.coalesce(F.when(~F.isnan("anomaly_score"), F.col("anomaly_score")), F.lit(0.0))
    resource = F.when(~sustained, F.lit("NONE")).when(has_event, resource_of("_ev_metric")).otherwise(F.lit("NONE"))
    level = (
        F.when(~sustained, F.lit("NONE"))
        .when(has_event, F.col("_ev_level"))
        .otherwise(severity_of(score))
    )
    return joined.select(
        key,
        score.alias("score"),
        sustained.cast("int").alias("sustained"),
        resource.alias("resource"),
        level.alias("level"),
        severity_rank(level).alias("level_value"),
        F.coalesce(F.col("event_start"), F.lit(0)).cast("int").alias("event_start"),
        F.coalesce(F.col("event_start_total"), F.lit(0)).cast("long").alias("event_start_total"),
    )


def escape_label(c: F.Column) -> F.Column:
    """Escape a label value: backslash, double quote and line break."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    return F.replace(out, F.lit("\n"), F.lit("\\n"))


def format_value(c: F.Column) -> F.Column:
    """Integral values print as integers, others as Spark prints doubles."""
    integral = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(integral, F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))


def exposition_samples(snapshot: DataFrame, key: str = "server", at: str | None = None) -> DataFrame:
    """Seven samples per row: metric, exported_instance, label_name, label_value, value, line.

    With ``at``, a timestamp column, lines carry its time in seconds and the column is kept.
    """
    items = []
    for order, (name, _, _, label, value_col) in enumerate(EXPOSITION_METRICS):
        items.append(
            F.struct(
                F.lit(order).alias("order"),
                F.lit(name).alias("metric"),
                F.lit(label).cast("string").alias("label_name"),
                (F.col(label) if label else F.lit(None).cast("string")).alias("label_value"),
                (F.lit(1.0) if label else F.col(value_col).cast("double")).alias("value"),
            )
        )
    timed = [at] if at else []
    exploded = snapshot.select(F.col(key).alias("exported_instance"), *timed, F.explode(F.array(*items)).alias("s"))
    labels = F.concat(
        F.lit('exported_instance="'),
        escape_label(F.col("exported_instance")),
        F.lit('"'),
        F.when(
            F.col("s.label_name").isNotNull(),
            F.concat(F.lit(","), F.col("s.label_name"), F.lit('="'), escape_label(F.coalesce(F.col("s.label_value"), F.lit(""))), F.lit('"')),
        ).otherwise(F.lit("")),
    )
    time = [F.lit(" "), F.unix_seconds(at).cast("string")] if at else []
    line = F.concat(F.col("s.metric"), F.lit("{"), labels, F.lit("} "), format_value(F.col("s.value")), *time)
    return exploded.select(
        F.col("s.metric").alias("metric"),
        "exported_instance",
        F.col("s.label_name").alias("label_name"),
        F.col("s.label_value").alias("label_value"),
        F.col("s.value").alias("value"),
        line.alias("line"),
        F.col("s.order").alias("_order"),
        *timed,
    )


def exposition_lines(samples: DataFrame) -> DataFrame:
    """Text lines with their publication order: per metric its HELP and TYPE lines, then
    its samples by server."""
    spark = samples.sparkSession
    header_rows = []
    for order, (name, kind, help_text, _, _) in enumerate(EXPOSITION_METRICS):
        header_rows.append((order, 0, "", f"# HELP {name} {help_text}"))
        header_rows.append((order, 1, "", f"# TYPE {name} {kind}"))
    headers = spark.createDataFrame(header_rows, "_order int, _kind int, _server string, line string")
    body = samples.select("_order", F.lit(2).alias("_kind"), F.col("exported_instance").alias("_server"), "line")
    return headers.unionByName(body)


def alert_history(sustained: DataFrame, totals: DataFrame, key: str = "server") -> DataFrame:
    """The alert row of every scored bucket, as a snapshot at its time would have shown it.

    ``totals`` are the event starts counted before the first bucket.
    """
    upto = Window.partitionBy(key).orderBy("t15").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = totals.select(key, F.col("event_start_total").alias("prior"))
    started = with_event_start(sustained, key).join(prior, key, "left")
    lasting, start = F.col("is_sustained"), F.col("event_start").cast("int")
    level = F.when(lasting, severity_of("anomaly_score")).otherwise("NONE")
    return started.select(
        key,
        "t15",
        F.coalesce("anomaly_score", F.lit(0.0)).alias("score"),
        lasting.cast("int").alias("sustained"),
        F.when(lasting, resource_of("dominant_metric")).otherwise("NONE").alias("resource"),
        level.alias("level"),
        severity_rank(level).alias("level_value"),
        start.alias("event_start"),
        (F.coalesce("prior", F.lit(0)) + F.sum(start).over(upto)).alias("event_start_total"),
    )


def history_files(history: DataFrame, slices: int, key: str = "server") -> DataFrame:
    """Timed samples as the lines of OpenMetrics files, each complete by itself.

    A file is named by ``counters``, ``day`` and ``slice``, one of ``slices`` groups of
    servers. Counters have files of their own: the format names a counter's family without
    ``_total``, which is the name of a gauge here. Within a file ``place`` orders the lines.
    """
    counters = [kind == "counter" for _, kind, _, _, _ in EXPOSITION_METRICS]

    def place(order, kind: int, server, label, at):
        fields = (order, F.lit(kind), server, label, at)
        return F.struct(*[f.alias(n) for n, f in zip(("order", "kind", "server", "label", "at"), fields)]).alias("place")

    samples = exposition_samples(history, key, at="t15").select(
        F.get(F.array(*[F.lit(c) for c in counters]), F.col("_order")).alias("counters"),
        F.to_date("t15").alias("day"),
        F.pmod(F.xxhash64("exported_instance"), F.lit(slices)).cast("int").alias("slice"),
        place(F.col("_order"), 1, F.col("exported_instance"), F.coalesce("label_value", F.lit("")), F.unix_seconds("t15")),
        "line",
    )
    heads = []
    for order, (name, kind, text, _, _) in enumerate(EXPOSITION_METRICS):
        family = name.removesuffix("_total") if kind == "counter" else name
        heads.append((counters[order], order, 0, f"# TYPE {family} {kind}\n# HELP {family} {text}"))
    heads += [(is_counter, len(counters), 2, "# EOF") for is_counter in (False, True)]
    nothing, start = F.lit(""), F.lit(0).cast("long")
    marks = [
        F.struct(
            F.lit(is_counter).alias("counters"), place(F.lit(order), kind, nothing, nothing, start), F.lit(line).alias("line")
        )
        for is_counter, order, kind, line in heads
    ]
    written = samples.select("day", "slice").distinct()
    marked = written.select("day", "slice", F.inline(F.array(*marks)))
    return samples.unionByName(marked)
