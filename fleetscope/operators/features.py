"""Rolling features per server: mean, peak, spread and trend of every metric.

A frame is the current grid row and up to ``n - 1`` preceding rows of the same
server (rows, not time; they equal time spans on the regular grid).

* lenient (default): mean and max need ``n`` non-null values in the frame, else
  null; std is the population std when the frame is full, else 0.0; trend is the
  mean of the first differences available in the frame, 0.0 when none.
* strict: std is the sample std, trend needs all ``n`` differences, and rows
  with any null feature are dropped (each server loses its first ``n`` rows).

One exchange and one sort serve every statistic. A window takes the differences; then
the frame slides over a server's whole series at once: step ``k`` adds the ``k``-th row of every frame, so a row costs a few
vector operations instead of an aggregation over its frame. A task holds one server's
series at a time, which has one row per bucket of its time span.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions.names import column_name_of
from fleetscope.operators.timeseries import metric_columns
from fleetscope.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

STATISTICS = ("mean", "max", "std", "trend")


def feature_names(metrics: Sequence[str]) -> list[str]:
    """Features ordered by statistic, then metric column name."""
    cols = sorted(column_name_of(m) for m in metrics)
    return [f"{stat}_{c}" for stat in STATISTICS for c in cols]


def rolling_statistics(
    x: np.ma.MaskedArray, steps: np.ma.MaskedArray, n: int, mode: str
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Each statistic's values, and where it is missing, for the frames that end at each
    column of ``x``: a series per row, oldest value first. ``steps`` are the differences
    to the value before."""
    known, paired = ~np.ma.getmaskarray(x), ~np.ma.getmaskarray(steps)
    x, steps = x.filled(0.0), steps.filled(0.0)

    def frames(rows: np.ndarray) -> list[np.ndarray]:
        """The first, second, ... value of every frame; zero before the series begins."""
        padded = np.pad(rows, ((0, 0), (n - 1, 0)))
        return [padded[:, k : k + rows.shape[1]] for k in range(n)]

    full = sum(frames(known.astype(np.int64))) == n
    n_steps = sum(frames(paired.astype(np.int64)))
    total, change, mean, squares = (np.zeros_like(x) for _ in range(4))
    peak = np.full_like(x, -np.inf)
    for k, (value, step) in enumerate(zip(frames(x), frames(steps)), start=1):
        total += value
        change += step
        np.maximum(peak, value, out=peak)
        # Welford's update, exact for a constant series.
        delta = value - mean
        part = delta / k
        mean += part
        squares += delta * (delta - part)
    trend = change / np.maximum(n_steps, 1)
    if mode == "lenient":
        spread, no_spread, no_trend = np.where(full, np.sqrt(squares / n), 0.0), np.zeros_like(full), np.zeros_like(full)
    else:
        spread, no_spread, no_trend = np.sqrt(squares / max(n - 1, 1)), ~full | (n == 1), n_steps < n
    return {"mean": (total / n, ~full), "max": (peak, ~full), "std": (spread, no_spread), "trend": (trend, no_trend)}


def window_features(
    grid: DataFrame,
    n: int = 32,
    mode: str = "lenient",
    metrics: Sequence[str] | None = None,
    ids: Sequence[str] = ("t15", "instance", "ip"),
) -> DataFrame:
    if mode not in ("lenient", "strict"):
        raise ValueError("mode must be 'lenient' or 'strict'")
    if n < 1:
        raise ValueError("window must hold at least one row")
    metrics = sorted(metric_columns(grid) if metrics is None else metrics)
    names = [f"{stat}_{m}" for stat in STATISTICS for m in metrics]
    schema = T.StructType([*[grid.schema[c] for c in ids], *[T.StructField(c, T.DoubleType()) for c in names]])

    ordered = Window.partitionBy("instance").orderBy("t15")
    steps = [f"_d_{m}" for m in metrics]

    def stacked(series: pa.Table, columns: list[str]) -> np.ma.MaskedArray:
        shape = (len(columns), series.num_rows)
        found = [series[c].combine_chunks().cast(pa.float64()) for c in columns]
        values = np.array([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in found]).reshape(shape)
        missing = np.array([c.is_null().to_numpy(zero_copy_only=False) for c in found], dtype=bool).reshape(shape)
        return np.ma.MaskedArray(values, missing)

    def roll(series: pa.Table) -> pa.Table:
        series = series.take(pc.sort_indices(series["t15"]))
        found = rolling_statistics(stacked(series, metrics), stacked(series, steps), n, mode)
        rolled = [
            pa.array(found[stat][0][i], mask=found[stat][1][i]) for stat in STATISTICS for i in range(len(metrics))
        ]
        return pa.table([*[series[c] for c in ids], *rolled], names=[*ids, *names])

    columns = list(dict.fromkeys(["instance", "t15", *ids, *metrics]))
    stepped = grid.select(*columns, *[(F.col(m) - F.lag(m).over(ordered)).alias(d) for m, d in zip(metrics, steps)])
    feats = stepped.groupBy("instance").applyInArrow(roll, schema)
    if mode == "strict":
        feats = feats.dropna(subset=names)
    return feats


def drop_warmup(features: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Rows whose features are all defined."""
    names = [c for c in features.columns if c.split("_", 1)[0] in STATISTICS] if names is None else names
    return features.dropna(subset=list(names))
