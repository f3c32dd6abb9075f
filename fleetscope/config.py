"""Detector parameters, frozen so one object describes one model run."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DetectorConfig:
    """Parameters of preprocessing, training and scoring.

    ``bucket_seconds`` is the resampling step; ``window_rows`` the rolling frame in
    grid rows (32 buckets = 8 hours); ``sustain_rows`` how many consecutive
    anomalous rows make a sustained anomaly (8 = 2 hours). ``contamination`` is
    recorded with the model but has no effect on scores or the threshold, which is
    the ``percentile`` of training scores.
    """

    bucket_seconds: int = 900
    window_rows: int = 32
    sustain_rows: int = 8
    percentile: int = 97
    n_trees: int = 500
    max_samples: int = 256
    random_seed: int = 42
    contamination: float = 0.01
    min_points: int = 1
    metrics: tuple[str, ...] = field(
        default=("cpu_pct", "disk_pct_C:", "disk_pct_D:", "mem_pct", "net_io")
    )
    instance_col: str = "instance"
    time_col: str = "t15"

    def with_(self, **changes) -> "DetectorConfig":
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return DetectorConfig(**values)
