"""Model-input jobs against DuckDB statements of the same results."""

import pytest

from fleetscope.plans import model as mp
from fleetscope.plans import model_sql as sql
from tests.frames import assert_matches_sql

CASES = [
    ("select_baseline_features", sql.SELECT_BASELINE_FEATURES_SQL, ["instance", "t15"]),
    ("eligible_instances", sql.ELIGIBLE_INSTANCES_SQL, ["instance"]),
    ("fit_scaler", sql.FIT_SCALER_SQL, ["feature"]),
    ("align_features", sql.ALIGN_FEATURES_SQL, ["instance", "t15"]),
    ("standardize_features", sql.STANDARDIZE_FEATURES_SQL, ["instance", "t15"]),
    ("feature_means", sql.FEATURE_MEANS_SQL, ["feature"]),
    ("dominant_feature", sql.DOMINANT_FEATURE_SQL, ["instance", "t15"]),
]


@pytest.mark.parametrize("name,statement,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, name, statement, key):
    df = getattr(mp, name)(spark, small_dir)
    assert_matches_sql(df, small_dir, statement, key, rel=1e-8, abs_=1e-8)
