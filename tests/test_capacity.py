"""Disk forecasts against SQL that joins all days, and on small made-up series."""

import os

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import forecast
from fleetscope.plans.capacity import forecast_disk_full
from fleetscope.plans.capacity_sql import FORECAST_DISK_FULL_SQL
from tests.conftest import data_root
from tests.frames import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(forecast_disk_full(spark, data_dir), data_dir, FORECAST_DISK_FULL_SQL, ["instance", "metric"])


def days_of(spark, series):
    rows = [(name, "disk_pct_C:", day, float(level)) for name, levels in series.items() for day, level in levels]
    levels = spark.createDataFrame(rows, "instance string, metric string, number int, level double")
    dated = levels.withColumn("day", F.date_from_unix_date("number"))
    found = forecast.days_until(dated).collect()
    return {r.instance: (r.used_pct, r.growth_per_day, r.days_to_full) for r in found}


def test_few_odd_days_change_nothing(spark):
    grows = [(day, 40 + day) for day in range(21)]
    odd = [(day, 100 if day in (3, 4, 11) else level) for day, level in grows]
    found = days_of(spark, {"plain": grows, "odd": odd})
    assert found["plain"] == (60.0, 1.0, 40.0)
    assert found["odd"] == pytest.approx((60.0, 1.0, 40.0), rel=0.02)


def test_series_that_never_fill(spark):
    found = days_of(
        spark,
        {"new": [(5, 50)], "new and full": [(5, 100)], "still": [(1, 50), (9, 50.0005)], "shrinks": [(1, 50), (2, 40)], "full": [(1, 99), (3, 101)]},
    )
    assert found == {
        "new": (50.0, None, None), "new and full": (100.0, None, 0.0), "still": (50.0005, 0.0, None),
        "shrinks": (40.0, -10.0, None), "full": (101.0, 1.0, 0.0),
    }
