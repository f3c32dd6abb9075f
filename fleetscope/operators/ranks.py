"""Running totals and places in a global order, without sorting in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import materialize


def with_running_totals(df: DataFrame, order: Sequence[Column], totals: dict[str, str]) -> DataFrame:
    """For each ``column: name`` of ``totals``, append as ``name`` the column's sum over
    all rows up to this one in ``order``.

    Rows are dealt to tasks by ranges of the order; a range adds what the ranges before
    it hold, which is one row for each range. Rows that tie share one task and count in
    any order, so equal rows should be grouped first.
    """
    ranged = materialize(
        materialize(df, "unranged").repartitionByRange(*order).withColumn("range_no", F.spark_partition_id()),
        "ranges",
    )
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy("range_no").agg(*[F.sum(c).alias(f"held_{c}") for c in totals])
    offsets = held.select(
        "range_no", *[F.coalesce(F.sum(f"held_{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in totals]
    )
    upto = Window.partitionBy("range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({name: F.sum(c).over(upto) for c, name in totals.items()}).join(offsets, "range_no")
    return summed.select(
        *df.columns, *[(F.col(name) + F.col(f"before_{c}")).alias(name) for c, name in totals.items()]
    )


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Append each row's place (from 0) in ``order``."""
    counted = with_running_totals(df.withColumn("one_row", F.lit(1)), order, {"one_row": name})
    return counted.withColumn(name, F.col(name) - 1).drop("one_row")
