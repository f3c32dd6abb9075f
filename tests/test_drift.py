"""Drift of the baseline hosts against SQL, and merged days against a full computation."""

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import moments
from fleetscope.plans import drift
from fleetscope.plans.drift_sql import BASELINE_DRIFT_REPORT_SQL
from fleetscope.session import run_dir
from tests.frames import assert_matches_sql, assert_same_rows, spark_rows

# Made-up rows: big values with a small spread, one day of a single row, one without values.
ROWS = [("2026-01-31 10:00:00", 1e6 + 1, 2.0), ("2026-01-31 11:00:00", 1e6 + 2, 4.0), ("2026-02-01 00:00:00", 1e6 + 4, 6.0),
        ("2026-02-02 00:00:00", 1e6 + 8, 7.0), ("2026-02-02 09:00:00", 1e6, 9.5), ("2026-02-03 09:00:00", None, 1.0)]
TRAINED = [(0, "A:", 1e6, 2.0), (1, "b", 5.0, 0.0), (2, "gone", 1.0, 1.0)]


@pytest.fixture
def small(spark):
    rows = spark.createDataFrame(ROWS, "at string, a double, b double").select(F.to_timestamp("at").alias("t15"), "a", "b")
    return rows, spark.createDataFrame(TRAINED, "position int, feature string, mean double, scale double")


def test_report_matches_sql(spark, small_dir):
    assert_matches_sql(
        drift.baseline_drift_report(spark, small_dir), small_dir, BASELINE_DRIFT_REPORT_SQL, ["day", "feature"], rel=1e-7, abs_=1e-7
    )


def test_merged_days_equal_all_rows(small):
    rows, _ = small
    merged = moments.merge_moments(moments.daily_moments(rows, ["a", "b"]), ["feature"])
    whole = rows.dropna().agg(F.count("*"), F.avg("a"), F.stddev_pop("a"), F.avg("b"), F.stddev_pop("b")).first()
    assert_same_rows(spark_rows(merged), [("a", *whole[:3]), ("b", whole[0], *whole[3:])], [0])


def test_new_days_join_those_recorded(spark, small):
    rows, trained = small
    store = run_dir(spark, "recorded_drift")
    assert drift.recorded_drift(spark, store, trained).count() == 0
    early, late = rows.where("t15 < '2026-02-02'"), rows.where("t15 >= '2026-02-01'")
    drift.record_days(early, trained, store)
    drift.record_days(late, trained, store)
    drift.record_days(late, trained, store)
    found = {(str(r.day), r.feature): r for r in drift.recorded_drift(spark, store, trained).collect()}
    assert sorted(found) == [(day, f) for day in ("2026-01-31", "2026-02-01", "2026-02-02") for f in ("A:", "b")]
    first = found["2026-01-31", "A:"]
    assert (first.n_rows, first["mean"], first["std"], first.mean_shift, first.spread_ratio) == (2, 1e6 + 1.5, 0.5, 0.75, 0.25)
    assert found["2026-01-31", "b"].mean_shift is None and found["2026-01-31", "b"].spread_ratio is None
    months = drift.recorded_drift(spark, store, trained, "month").where("feature = 'b'").orderBy("day").collect()
    assert [(str(r.day), r.n_rows, r["mean"]) for r in months] == [("2026-01-01", 2, 3.0), ("2026-02-01", 3, 7.5)]
