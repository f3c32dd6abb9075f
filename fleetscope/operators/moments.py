"""Means and spreads of features by period, kept so that they can be merged.

A period's number of rows, mean and standard deviation are enough to get those of any
longer time, so a week or a month follows from its stored days without reading rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.names import column_name_expr


def daily_moments(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``day``, ``feature``, ``n_rows``, ``mean`` and population ``std`` of each column by
    UTC day of ``t15``, over the rows that have a value in every column."""
    whole = rows.dropna(subset=list(cols)) if cols else rows.limit(0)
    measures = [m for c in cols for m in (F.avg(c).alias(f"mean_of_{c}"), F.stddev_pop(c).alias(f"std_of_{c}"))]
    days = whole.groupBy(F.to_date("t15").alias("day")).agg(F.count("*").alias("n_rows"), *measures)
    if not cols:
        return days.selectExpr("day", "'' AS feature", "n_rows", "0D AS mean", "0D AS std")
    features = [
        F.struct(F.lit(c).alias("feature"), F.col(f"mean_of_{c}").alias("mean"), F.col(f"std_of_{c}").alias("std"))
        for c in cols
    ]
    return days.select("day", "n_rows", F.inline(F.array(*features))).select("day", "feature", "n_rows", "mean", "std")


def merge_moments(moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Moments of all rows that the groups of ``by`` stand for. Deviations are taken from
    the merged mean, so large values with a small spread keep their digits."""
    group = Window.partitionBy(*by)
    middle = F.sum(F.col("n_rows") * F.col("mean")).over(group) / F.sum("n_rows").over(group)
    spread = F.col("n_rows") * (F.col("std") ** 2 + (F.col("mean") - F.col("middle")) ** 2)
    return moments.withColumn("middle", middle).groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.first("middle").alias("mean"),
        F.sqrt(F.sum(spread) / F.sum("n_rows")).alias("std"),
    )


def shift_from(moments: DataFrame, trained: DataFrame) -> DataFrame:
    """Hold moments against training statistics (``feature``, ``mean``, ``scale``).

    ``mean_shift`` counts trained scales between the means, ``spread_ratio`` is the spread
    in trained scales; both are null where that scale is 0. Features carry the names they
    have in ``trained``; those of only one side are left out.
    """
    named = trained.select(
        column_name_expr("feature").alias("column"), F.col("feature").alias("trained_name"),
        F.col("mean").alias("trained_mean"), F.col("scale").alias("trained_scale"),
    )

    def in_scales(x: Column) -> Column:
        return F.when(F.col("trained_scale") != 0, x / F.col("trained_scale"))

    # The statistics have one row for each feature of a model.
    met = moments.join(F.broadcast(named), moments["feature"] == named["column"])
    kept = [c for c in moments.columns if c not in ("feature", "n_rows", "mean", "std")]
    return met.select(
        *kept, F.col("trained_name").alias("feature"), "n_rows", "mean", "std",
        in_scales(F.col("mean") - F.col("trained_mean")).alias("mean_shift"), in_scales(F.col("std")).alias("spread_ratio"),
    )
