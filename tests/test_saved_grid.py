"""A saved grid gives the same features, without shuffling it again."""

import contextlib
import io
import uuid

from fleetscope.config import DetectorConfig
from fleetscope.operators.features import window_features
from fleetscope.plans import model, preprocessing
from fleetscope.session import run_dir
from tests.frames import assert_same_rows, spark_rows


def test_features_need_no_shuffle(spark, tiny_dir):
    name = f"grid_{uuid.uuid4().hex}"
    grid = preprocessing.save_grid(spark, tiny_dir, name, path=run_dir(spark, "saved_grid"), buckets=4)
    found = window_features(spark.table(name), 32, "lenient")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain()
    assert "Window" in plan.getvalue() and "Exchange" not in plan.getvalue()
    assert_same_rows(spark_rows(found), spark_rows(preprocessing.build_window_features(spark, tiny_dir)), [0, 1])

    folder = run_dir(spark, "model_of_grid")
    config = DetectorConfig(n_trees=20)
    trained = model.train(spark, tiny_dir, f"{folder}/model", config, grid=grid)
    scores = model.score(spark, tiny_dir, f"{folder}/model", f"{folder}/results", config, grid=grid)["scores"]
    assert trained["training_rows"] > 0 and scores.count() == grid.count()
    spark.sql(f"DROP TABLE {name}")
