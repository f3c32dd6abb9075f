"""Separation of anomaly scores between reviewed incident and normal buckets.

Exact ROC AUC and KS need, for every distinct score, the class counts at or below
it: a global prefix sum. Scores are first reduced to one row per distinct score
(partial aggregation), then summed range by range. No window spans the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.ranks import with_running_totals


def labelled_pairs(current: DataFrame, labels: DataFrame) -> DataFrame:
    """(score, label) per (server, t15) with a non-null score and a label row;
    label 1 when any label row of the pair says 1."""
    lab = labels.groupBy("server", "t15").agg(F.max(F.col("is_incident")).cast("int").alias("label"))
    scored = current.where(F.col("anomaly_score").isNotNull() & ~F.isnan("anomaly_score"))
    return scored.join(lab, ["server", "t15"]).select(F.col("anomaly_score").alias("score"), "label")


def score_counts(pairs: DataFrame) -> DataFrame:
    """One row per distinct score: positives and negatives at it."""
    return pairs.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )


def prefix_counts(counts: DataFrame) -> DataFrame:
    """Add ``pos_le`` and ``neg_le``: class counts at or below each distinct score,
    and ``neg_lt``: negatives strictly below."""
    summed = with_running_totals(counts, [F.col("score")], {"pos": "pos_le", "neg": "neg_le"})
    return summed.withColumn("neg_lt", F.col("neg_le") - F.col("neg"))


def roc_auc(pairs: DataFrame) -> DataFrame:
    """n_pos, n_neg and the share of (positive, negative) pairs ranked correctly, ties half."""
    sums = prefix_counts(score_counts(pairs)).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_lt").cast("double") + F.col("neg") / 2.0)).alias("_w"),
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0)).cast("long")
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0)).cast("long")
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("_w") / (n_pos.cast("double") * n_neg.cast("double")))
    return sums.select(n_pos.alias("n_pos"), n_neg.alias("n_neg"), auc.alias("auc"))


def ks_statistic(pairs: DataFrame) -> DataFrame:
    """Largest gap between the class CDFs and the smallest score attaining it.

    The gap ``|pos_le n_neg - neg_le n_pos|`` is compared as an exact integer
    (decimal) before dividing, so ties between scores are found exactly.
    """
    prefixed = prefix_counts(score_counts(pairs))
    totals = prefixed.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")).first()
    spark = pairs.sparkSession
    n_pos, n_neg = int(totals["n_pos"] or 0), int(totals["n_neg"] or 0)
    if n_pos == 0 or n_neg == 0:
        return spark.createDataFrame([(n_pos, n_neg, None, None)], "n_pos bigint, n_neg bigint, ks double, at_score double")
    gap = F.abs(
        F.col("pos_le").cast("decimal(38,0)") * F.lit(n_neg).cast("decimal(38,0)")
        - F.col("neg_le").cast("decimal(38,0)") * F.lit(n_pos).cast("decimal(38,0)")
    )
    best = prefixed.select("score", gap.alias("_gap")).agg(
        F.max("_gap").alias("_g"), F.min_by("score", F.struct(-F.col("_gap"), F.col("score"))).alias("_s")
    )
    return best.select(
        F.lit(n_pos).cast("long").alias("n_pos"),
        F.lit(n_neg).cast("long").alias("n_neg"),
        (F.col("_g").cast("double") / F.lit(float(n_pos) * float(n_neg))).alias("ks"),
        F.col("_s").alias("at_score"),
    )


def approx_roc_auc(pairs: DataFrame, points: int = 1000, accuracy: int = 20_000) -> DataFrame:
    """AUC from ``points`` approximate quantiles of each class, found in one aggregation.

    The quantiles stand for their class: every pair of them is compared, ties counting
    half. They follow the scores wherever these lie, so narrow bands are told apart.
    """
    shares = [(i + 0.5) / points for i in range(points)]
    positive = F.col("label") == 1

    def quantiles(of_class: F.Column) -> F.Column:
        return F.percentile_approx(F.when(of_class, F.col("score")), shares, accuracy)

    found = pairs.agg(
        F.count_if(positive).alias("n_pos"),
        F.count_if(~positive).alias("n_neg"),
        quantiles(positive).alias("pos"),
        quantiles(~positive).alias("neg"),
    )
    # Both lists are short and of fixed length.
    below = F.aggregate("pos", F.lit(0.0), lambda total, p: total + F.size(F.filter("neg", lambda n: n < p)))
    equal = F.aggregate("pos", F.lit(0.0), lambda total, p: total + F.size(F.filter("neg", lambda n: n == p)))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), (below + equal / 2) / float(points * points))
    return found.select("n_pos", "n_neg", auc.alias("auc"))
