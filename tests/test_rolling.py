"""Rolling features against a plain calculation for each frame."""

import numpy as np
import pytest

from fleetscope.operators.features import rolling_statistics, window_features


def _plain(values, n, mode):
    """mean, max, std and trend of the frame ending at each value, None where missing."""
    out = []
    for end in range(len(values)):
        frame = values[max(0, end - n + 1) : end + 1]
        steps = [
            values[i] - values[i - 1]
            for i in range(max(1, end - n + 1), end + 1)
            if values[i] is not None and values[i - 1] is not None
        ]
        full = len(frame) == n and None not in frame
        trend = float(np.mean(steps)) if steps else 0.0
        if mode == "lenient":
            std = float(np.std(frame)) if full else 0.0
        else:
            std = float(np.std(frame, ddof=1)) if full else None
            trend = trend if len(steps) == n else None
        out.append((float(np.mean(frame)) if full else None, max(frame) if full else None, std, trend))
    return out


SERIES = [3.0, 3.0, 3.0, 4.5, None, 1.0, 2.0, 8.0, 0.5, 0.25]


@pytest.mark.parametrize("mode", ["lenient", "strict"])
def test_statistics_equal_a_calculation_by_frame(mode):
    series = np.ma.MaskedArray([[v or 0.0 for v in SERIES]], [[v is None for v in SERIES]])
    steps = np.ma.concatenate([np.ma.masked_all((1, 1)), series[:, 1:] - series[:, :-1]], axis=1)
    found = rolling_statistics(series, steps, 3, mode)
    for i, want in enumerate(_plain(SERIES, 3, mode)):
        for (values, missing), expected in zip(found.values(), want):
            assert bool(missing[0, i]) == (expected is None)
            assert expected is None or values[0, i] == pytest.approx(expected, abs=1e-12)


def test_frames_are_not_aggregated_row_by_row(spark):
    """Each server's rows are put in order of time, and no window goes over every frame again."""
    rows = [(i, "a:1", "a", v) for i, v in enumerate(SERIES)] + [(1, "b:1", "b", 7.0), (0, "b:1", "b", 5.0)]
    grid = spark.createDataFrame(rows[::-1], "t15 int, instance string, ip string, cpu double")
    feats = window_features(grid, 3)
    plan = feats._jdf.queryExecution().executedPlan().toString()
    assert "stddev" not in plan and "avg(" not in plan
    found = {(r.instance, r.t15): (r.mean_cpu, r.max_cpu, r.std_cpu, r.trend_cpu) for r in feats.collect()}
    want = {("a:1", i): row for i, row in enumerate(_plain(SERIES, 3, "lenient"))}
    want |= {("b:1", i): row for i, row in enumerate(_plain([5.0, 7.0], 3, "lenient"))}
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == pytest.approx(row, abs=1e-12)
