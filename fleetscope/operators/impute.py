"""Imputation of the gap-filled grid, in four ordered stages.

1. disk columns: missing -> 0.0 (gap rows included, no carry);
2. cpu and memory columns: carry the last known value forward per server;
3. cpu and memory columns: leading gaps -> the server's own median after stage 2;
4. every column: what is left -> the column's median over all servers after stage 3.

Columns are chosen by name (``disk`` tested first), so names are never hard-coded.
Stages 2 and 3 run in windows partitioned by ``instance``, sharing the grid's
partitioning. Stage 4 needs only a handful of numbers, found with the exact
distributed selection in :mod:`fleetscope.operators.quantiles` and applied as
literals, so there is no join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.quantiles import percentile_table
from fleetscope.session import materialize
from fleetscope.operators.timeseries import metric_columns


def disk_columns(cols: Sequence[str]) -> list[str]:
    return [c for c in cols if "disk" in c.lower()]


def carried_columns(cols: Sequence[str]) -> list[str]:
    return [c for c in cols if "disk" not in c.lower() and ("cpu" in c.lower() or "mem" in c.lower())]


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select(*[exprs.get(c, F.col(c)).alias(c) if c in exprs else F.col(c) for c in df.columns])


def fill_zero(grid: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = disk_columns(metric_columns(grid)) if cols is None else list(cols)
    return _replace(grid, {c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols})


def forward_fill(grid: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = carried_columns(metric_columns(grid)) if cols is None else list(cols)
    w = (
        Window.partitionBy("instance")
        .orderBy("t15")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _replace(grid, {c: F.last(c, ignorenulls=True).over(w) for c in cols})


def fill_group_median(grid: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remaining nulls -> exact median of the server's column (future rows included).

    A server's rows are bounded by its time span, so the per-server median window
    holds at most one value per bucket of the span.
    """
    cols = carried_columns(metric_columns(grid)) if cols is None else list(cols)
    w = Window.partitionBy("instance")
    return _replace(grid, {c: F.coalesce(F.col(c), F.median(c).over(w)) for c in cols})


def column_medians(grid: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over all rows; None for an all-null column."""
    if not cols:
        return {}
    long = grid.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_x")) for c in cols])
        ).alias("_s")
    ).select("_s._column", "_s._x")
    found = {r["_column"]: r["p0"] for r in percentile_table(long, "_x", [0.5], by=["_column"]).collect()}
    return {c: found.get(c) for c in cols}


def fill_global_median(
    grid: DataFrame,
    cols: Sequence[str] | None = None,
    medians: dict[str, float | None] | None = None,
) -> DataFrame:
    cols = metric_columns(grid) if cols is None else list(cols)
    medians = column_medians(grid, cols) if medians is None else medians
    exprs = {c: F.coalesce(F.col(c), F.lit(medians[c]).cast("double")) for c in cols if medians.get(c) is not None}
    return _replace(grid, exprs)


def impute(grid: DataFrame, store_stage: bool = True, names: Mapping[str, str] | None = None) -> DataFrame:
    """Stages 1 to 4 in order.

    ``names`` gives the metric of each column where columns are not named after metrics.
    With ``store_stage`` the stage-3 grid is written to the shared checkpoint
    folder before the median passes, so they and the final projection read it
    instead of recomputing the windows.
    """
    names = {c: c for c in metric_columns(grid)} if names is None else names
    disk = [c for c, name in names.items() if disk_columns([name])]
    carried = [c for c, name in names.items() if carried_columns([name])]
    staged = fill_group_median(forward_fill(fill_zero(grid, disk), carried), carried)
    if store_stage:
        staged = materialize(staged, "imputed_stage3")
    return fill_global_median(staged)
