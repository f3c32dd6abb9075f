"""fleetscope: fleet-scale server-metric anomaly detection on Apache Spark.

Raw ``(timestamp, instance, metric, value)`` samples become a regular, imputed
15-minute grid per server; rolling features feed an isolation forest trained on
known-normal hosts; scored buckets are flagged, tracked for sustained anomalies
and published as alert snapshots and Prometheus text.

Layout:

* ``functions``  column expressions (parsing, names, severity, resources, time)
* ``operators``  DataFrame -> DataFrame steps (cleaning, grid, imputation,
  features, model, detection, alerting, profiling, evaluation, quantiles)
* ``sources``    table reading and writing (samples, model, counters, text)
* ``plans``      table-level jobs: each takes ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs
"""

from fleetscope.config import DetectorConfig

__all__ = ["DetectorConfig"]
