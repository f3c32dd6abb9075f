"""How far the baseline hosts have moved from what the detector was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import DetectorConfig
from fleetscope.functions.names import column_name_of
from fleetscope.operators import moments
from fleetscope.plans.common import DEFAULT
from fleetscope.plans.model import select_baseline_features
from fleetscope.session import run_dir
from fleetscope.sources import places
from fleetscope.sources.tables import read_table


def record_days(features: DataFrame, trained: DataFrame, store: str) -> None:
    """Store the moments of every day in ``features``, for the features that ``trained``
    has statistics of. Days recorded before are replaced, all others are left unread."""
    names = {column_name_of(r["feature"]) for r in trained.select("feature").collect()}
    cols = [c for c in features.columns if c in names]
    days = moments.daily_moments(features, cols)
    places.replace_places(days.withColumn("recorded_day", F.col("day")), store, ["recorded_day"])


def recorded_drift(spark: SparkSession, store: str, trained: DataFrame, period: str = "day") -> DataFrame:
    """Drift by ``period`` (day, week, month, quarter or year; named by its first day) from
    the days stored under ``store``."""
    found = places.read_places(spark, store)
    if found is None:
        found = spark.createDataFrame([], "day date, feature string, n_rows long, mean double, std double")
    if period != "day":
        begun = found.withColumn("day", F.trunc("day", period))
        found = moments.merge_moments(begun, ["day", "feature"])
    return moments.shift_from(found, trained)


def baseline_drift_report(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """Day by day, the mean and spread of every feature over the baseline hosts, held
    against the stored training statistics. Without ``store`` the days go to a folder of this run."""
    trained = read_table(spark, data_dir, "scaler_stats")
    store = store or run_dir(spark, "drift")
    record_days(select_baseline_features(spark, data_dir, config), trained, store)
    return recorded_drift(spark, store, trained)
