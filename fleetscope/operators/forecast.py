"""Growth of a measure that a few odd days cannot bend, and when it reaches a limit.

The growth a day is the median slope between all pairs of days. Half of the days would
have to be wrong to move it far. A series has one level for each day of history, so its
slopes fit one row: 28 days have 378, three years about 600,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALLEST_GROWTH = 0.0001


def daily_levels(bucketed: DataFrame) -> DataFrame:
    """Median of each UTC day's bucket means, at most one for each bucket of the day."""
    day = F.to_date("t15").alias("day")
    return bucketed.groupBy("instance", "metric", day).agg(F.median("value").alias("level"))


def middle_of(values: Column) -> Column:
    """Median of an array; the mean of the middle two if their number is even; null if empty."""
    in_order = F.sort_array(values)
    low = F.get(in_order, F.floor((F.size(in_order) - 1) / 2).cast("int"))
    high = F.get(in_order, F.floor(F.size(in_order) / 2).cast("int"))
    return F.when(F.size(in_order) > 0, (low + high) / 2)


def days_until(levels: DataFrame, limit: float = 100.0) -> DataFrame:
    """One row for each series: its newest level, its growth and the days until ``limit``.

    ``days_to_full`` is 0 once the limit is reached and null if the series does not grow.
    """
    point = F.struct(F.unix_date("day").alias("day"), F.col("level"))
    series = levels.groupBy("instance", "metric").agg(F.sort_array(F.collect_list(point)).alias("points"))

    def slopes_from(earlier: Column, place: Column) -> Column:
        later = F.slice("points", place + 2, F.size("points"))
        return F.transform(later, lambda p: (p["level"] - earlier["level"]) / (p["day"] - earlier["day"]))

    measured = series.select(
        "instance", "metric", F.element_at("points", -1).alias("newest"),
        middle_of(F.flatten(F.transform("points", slopes_from))).alias("growth"),
    )
    grown = measured.withColumn("growth", F.when(F.abs("growth") < SMALLEST_GROWTH, 0.0).otherwise(F.col("growth")))
    used = F.col("newest.level")
    left = F.when(used >= limit, 0.0).when(F.col("growth") > 0, (limit - used) / F.col("growth"))
    return grown.select(
        "instance", "metric", F.date_from_unix_date("newest.day").alias("last_day"), used.alias("used_pct"),
        F.col("growth").alias("growth_per_day"), left.alias("days_to_full"),
    )
