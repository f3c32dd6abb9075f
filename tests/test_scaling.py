"""Results that must not depend on how rows are stored or how many there are."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fleetscope.functions.parsing import parse_timestamp
from fleetscope.operators.cleaning import valid_samples
from fleetscope.operators.evaluation import approx_roc_auc, roc_auc
from fleetscope.operators.quantiles import percentile_table
from fleetscope.operators.ranks import with_position
from fleetscope.sources.tables import RAW_SAMPLE_SCHEMA


def test_positions_follow_the_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("x"))
    placed = with_position(rows, F.col("x")).toPandas().sort_values("x")
    assert placed["position"].tolist() == list(range(5000))


def test_percentiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": ["a"] * 300 + ["b"] + ["c"] * 50, "v": rng.integers(0, 40, 351) / 7})
    df = spark.createDataFrame(pdf).union(spark.createDataFrame([("a", float("nan")), ("d", None)], "g string, v double"))
    found = {r["g"]: r for r in percentile_table(df, "v", [0.25, 0.97], ["g"]).collect()}
    assert set(found) == {"a", "b", "c"}
    for g, values in pdf.groupby("g")["v"]:
        assert found[g]["n"] == len(values)
        np.testing.assert_allclose([found[g]["p0"], found[g]["p1"]], np.quantile(values, [0.25, 0.97]), rtol=1e-12)


def test_approximate_auc_on_a_narrow_band_and_ties(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(0, 2, 20_000)
    narrow = 0.5 + 1e-7 * (rng.standard_normal(20_000) + 1.5 * label)
    for scores in (narrow, np.round(rng.standard_normal(20_000) + label)):
        pairs = spark.createDataFrame(pd.DataFrame({"score": scores, "label": label}))
        assert abs(approx_roc_auc(pairs).first()["auc"] - roc_auc(pairs).first()["auc"]) < 0.005


def test_fields_are_parsed_where_repeated_parts_are_evaluated_once(spark):
    raw = spark.createDataFrame([("2026-02-02 00:00:00", " a:1 ", "cpu_pct", "1", None)], RAW_SAMPLE_SCHEMA)
    plan = valid_samples(raw)._jdf.queryExecution().executedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate" in line]
    assert len(generators) == 1 and "RLIKE" not in generators[0]
    assert plan.count("RLIKE") == 2


def test_times_are_read_by_place_in_any_session_zone(spark):
    day = dt.datetime(2026, 3, 29, 2, 30, 5)
    texts = {
        "2026-03-29 02:30:05": day,
        "\t2026-03-29T02:30:05Z\n": day,
        "2026-03-29 02:30:05.5+00:00": day.replace(microsecond=500_000),
        " 2026-03-29 02:30:05.1234567Z": day.replace(microsecond=123_456),
        "1969-12-31 23:59:59.25": dt.datetime(1969, 12, 31, 23, 59, 59, 250_000),
        **dict.fromkeys(["2026-02-31 00:00:00", "2026-03-29 24:00:00", "2026-3-29 02:30:005", "2026-03-29 02:30:05+01:00", ""]),
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = rows.select("text", F.unix_micros(parse_timestamp("text")).alias("micros"))
    assert "regexp_extract" not in parsed._jdf.queryExecution().optimizedPlan().toString()
    micros = {t: None if at is None else (at - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for t, at in texts.items()}
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert {r.text: r.micros for r in parsed.select("*").collect()} == micros
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
