"""Sustained anomalies of a long history from short summaries of its parts.

A part of a server's history, such as a week, is summed up by how many anomalous rows it
begins and ends with, and how many sustained anomalies start between. The summaries of
adjoining parts add up to that of the whole, so when a past bucket changes only its own
part is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def summarize_parts(flagged: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    """One row for each group of ``by``, a server and a part of its history.

    ``n_rows``; ``lead`` and ``tail``, the anomalous rows at its beginning and end;
    ``starts``, the runs of at least ``k`` anomalous rows that begin within it after another
    row; ``newest``, its last row.
    """
    upto = Window.partitionBy(*by).orderBy("t15").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.struct("t15", "anomaly_score", "dominant_metric")
    runs = (
        flagged.withColumn("breaks", F.sum((~F.col("is_anomaly")).cast("long")).over(upto))
        .groupBy(*by, "breaks")
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_anomaly").alias("length"),
            F.max(newest).alias("newest"),
        )
    )
    return runs.groupBy(*by).agg(
        F.sum("rows").alias("n_rows"),
        F.coalesce(F.max(F.when(F.col("breaks") == 0, F.col("length"))), F.lit(0)).alias("lead"),
        F.max_by("length", "breaks").alias("tail"),
        F.count_if((F.col("breaks") > 0) & (F.col("length") >= k)).alias("starts"),
        F.max("newest").alias("newest"),
    )


def join_parts(parts: DataFrame, k: int, part: str, key: str = "server") -> DataFrame:
    """Each server's whole history from its parts in order.

    Returns the newest row's ``t15``, ``anomaly_score`` and ``dominant_metric``,
    ``is_sustained``, ``event_start`` (1 if a sustained anomaly starts there, else 0) and
    ``n_event_starts``. A server's first row never starts one.
    """

    def step(state: Column, p: Column) -> Column:
        reached = (state["open"] < k) & (state["open"] + p["lead"] >= k)
        return F.struct(
            F.when(p["lead"] == p["n_rows"], state["open"] + p["lead"]).otherwise(p["tail"]).alias("open"),
            (state["starts"] + reached.cast("long") + p["starts"]).alias("starts"),
        )

    fields = F.struct(part, "n_rows", "lead", "tail", "starts")
    held = parts.groupBy(key).agg(
        F.sort_array(F.collect_list(fields)).alias("parts"), F.sum("n_rows").alias("n_rows"), F.max("newest").alias("newest")
    )
    zero = F.lit(0).cast("long")
    begun = F.aggregate("parts", F.struct(zero.alias("open"), zero.alias("starts")), step)
    # With k = 1 a run that begins with the server's first row would count.
    first = F.lit(k == 1) & (F.col("parts")[0]["lead"] > 0)
    return held.withColumn("whole", begun).select(
        key,
        "newest.t15",
        "newest.anomaly_score",
        "newest.dominant_metric",
        (F.col("whole.open") >= k).alias("is_sustained"),
        ((F.col("whole.open") == k) & (F.col("n_rows") > 1)).cast("int").alias("event_start"),
        (F.col("whole.starts") - first.cast("long")).alias("n_event_starts"),
    )
