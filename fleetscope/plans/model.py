"""Jobs that train, validate and apply the isolation-forest detector."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import DetectorConfig
from fleetscope.functions.labels import resource_of, severity_of
from fleetscope.operators import detection, features, forest, model_inputs, timeseries
from fleetscope.operators.impute import column_medians, fill_global_median, impute
from fleetscope.operators.quantiles import exact_percentile
from fleetscope.plans.alerting import alert_on_results
from fleetscope.plans.common import DEFAULT, clean_samples
from fleetscope.plans.preprocessing import metric_grid, wide_metrics
from fleetscope.session import materialize, run_dir
from fleetscope.sources.model_store import StoredModel, load_model, save_model
from fleetscope.sources.tables import read_table

FEATURE_IDS = ("t15", "instance", "ip")


def _features(spark, data_dir, config, store_samples=True, window=None, hosts=None, grid=None):
    """Lenient rolling features of the imputed grid; with ``hosts``, only of those
    hosts' servers. The grid (and so its medians) always covers every server, but
    windows are per server, so other servers' features are never computed. A ``grid`` saved
    before is used as it is."""
    if grid is None:
        grid = metric_grid(spark, data_dir, config, store_samples=store_samples)
    if hosts is not None:
        grid = model_inputs.select_baseline(grid, hosts)
    return features.window_features(grid, window or config.window_rows, "lenient")


def _feature_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in FEATURE_IDS]


# ---------------------------------------------------------------- training inputs


def select_baseline_features(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Feature rows of the listed baseline hosts, any port."""
    hosts = model_inputs.listed_hosts(read_table(spark, data_dir, "baseline_hosts"))
    return _features(spark, data_dir, config, store_samples=False, hosts=hosts)


def eligible_instances(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Baseline servers with at least ``min_points`` distinct buckets."""
    return model_inputs.eligible_instances(select_baseline_features(spark, data_dir, config), config.min_points)


def training_rows(
    spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT, store_samples: bool = False, grid: DataFrame | None = None
):
    """(rows, baseline hosts, eligible instances), all as tables: baseline rows of eligible servers
    with warm-up rows dropped. Rows are checkpointed for the passes that follow."""
    hosts = model_inputs.listed_hosts(read_table(spark, data_dir, "baseline_hosts"))
    feats = _features(spark, data_dir, config, store_samples=store_samples, hosts=hosts, grid=grid)
    base = materialize(feats, "base")
    eligible = model_inputs.eligible_instances(base, config.min_points)
    good = materialize(eligible.select("instance"), "eligible")
    rows = features.drop_warmup(base.join(good, "instance", "left_semi"), _feature_cols(base))
    return rows, hosts, good


def fit_scaler(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Mean and population std of every feature over the training rows."""
    rows, _, _ = training_rows(spark, data_dir, config)
    return model_inputs.scaler_frame(spark, model_inputs.feature_moments(rows, _feature_cols(rows)))


def fit_isolation_forest(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """The forest grown on the standardized training rows."""
    rows, _, _ = training_rows(spark, data_dir, config)
    cols = _feature_cols(rows)
    stats = model_inputs.feature_moments(rows, cols)
    scaled = materialize(model_inputs.standardize(rows, stats), "scaled")
    return forest.fit_forest(scaled, cols, ("instance", "t15"), config.n_trees, config.max_samples, config.random_seed)


def describe_model(config: DetectorConfig, threshold: float, names: list[str], hosts: DataFrame, good: DataFrame) -> dict:
    """The row of ``model_info`` for a detector trained now."""
    now = dt.datetime.now(dt.timezone.utc)
    return {
        "model_id": int(now.timestamp() * 1000),
        "trained_at": now,
        "threshold": float(threshold),
        "percentile": int(config.percentile),
        "contamination": float(config.contamination),
        "window_rows": int(config.window_rows),
        "sustain_rows": int(config.sustain_rows),
        "min_points": int(config.min_points),
        "n_trees": int(config.n_trees),
        "max_samples": int(config.max_samples),
        "random_seed": int(config.random_seed),
        "feature_names": names,
        "baseline_ips": sorted(r.h for r in hosts.collect()),
        "good_instances": sorted(r.instance for r in good.collect()),
    }


def train(
    spark: SparkSession, data_dir: str, model_dir: str, config: DetectorConfig = DEFAULT, grid: DataFrame | None = None
) -> dict:
    """Train end to end and store the model tables in ``model_dir``; from raw samples, or from
    the ``grid`` that ``preprocessing.save_grid`` made of them."""
    rows, hosts, good = training_rows(spark, data_dir, config, store_samples=True, grid=grid)
    cols = _feature_cols(rows)
    stats = model_inputs.feature_moments(rows, cols)
    scaled = materialize(model_inputs.standardize(rows, stats), "scaled")
    n_rows = scaled.count()
    fitted = forest.fit_forest(scaled, cols, ("instance", "t15"), config.n_trees, config.max_samples, config.random_seed)
    fitted.write.parquet(f"{model_dir}/fitted_forest")
    stored_forest = spark.read.parquet(f"{model_dir}/fitted_forest")
    psi = min(config.max_samples, n_rows)
    # Written once: the percentile search reads the scores several times.
    scored = materialize(forest.score_forest(scaled, stored_forest, cols, psi, config.n_trees), "train_scores")
    threshold, _ = exact_percentile(scored, "anomaly_score", config.percentile / 100.0)
    info = describe_model(config, threshold, cols, hosts, good)
    save_model(spark, model_dir, info, model_inputs.scaler_frame(spark, stats), stored_forest)
    return {**info, "training_rows": n_rows}


def train_detector(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Train and store the detector; one summary row."""
    info = train(spark, data_dir, run_dir(spark, "model"), config)
    return spark.createDataFrame(
        [(info["training_rows"], len(info["feature_names"]), info["feature_names"], info["threshold"],
          info["percentile"], info["window_rows"], info["n_trees"])],
        "training_rows bigint, n_features int, feature_names array<string>, threshold double, "
        "percentile int, window_rows int, n_trees int",
    )


# ---------------------------------------------------------------- applying a model


def align_features(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    model = load_model(spark, data_dir)
    feats = _features(spark, data_dir, config, store_samples=False)
    return model_inputs.align_features(feats, model.feature_names)


def standardize_features(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    model = load_model(spark, data_dir)
    stats = model_inputs.scaler_from_table(model.scaler, model.feature_names)
    aligned = model_inputs.align_features(_features(spark, data_dir, config, store_samples=False), model.feature_names)
    return model_inputs.standardize(aligned, stats)


def feature_means(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    model = load_model(spark, data_dir)
    aligned = model_inputs.align_features(_features(spark, data_dir, config, store_samples=False), model.feature_names)
    means = model_inputs.feature_means(aligned, model.feature_names)
    return spark.createDataFrame(
        [(m["position"], m["feature"], m["mean"]) for m in means], "position int, feature string, mean double"
    )


def dominant_feature(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    model = load_model(spark, data_dir)
    feats = materialize(_features(spark, data_dir, config, store_samples=False), "feats")
    means = model_inputs.feature_means(model_inputs.align_features(feats, model.feature_names), model.feature_names)
    return feats.select("t15", "instance", model_inputs.dominant_feature(feats, means).alias("dominant_metric"))


def check_model(model: StoredModel) -> None:
    """Fail clearly when the stored forest or scaler cannot score this model's features."""
    names = model.feature_names
    try:
        model_inputs.scaler_from_table(model.scaler, names)
        complete = True
    except ValueError:
        complete = False
    report = forest.validate_forest(model.forest, len(names), int(model.info["max_samples"]), complete)
    bad = report.where(~F.col("is_valid")).limit(5).collect()
    if bad:
        raise ValueError(f"stored forest has invalid trees, e.g. {[r.tree_id for r in bad]}")
    if not complete:
        raise ValueError("scaler statistics do not cover every model feature")


def validate_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural report per stored tree."""
    model = load_model(spark, data_dir)
    names = model.feature_names
    try:
        model_inputs.scaler_from_table(model.scaler, names)
        complete = True
    except ValueError:
        complete = False
    return forest.validate_forest(model.forest, len(names), int(model.info["max_samples"]), complete)


def score_forest(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    model = load_model(spark, data_dir)
    check_model(model)
    stats = model_inputs.scaler_from_table(model.scaler, model.feature_names)
    aligned = model_inputs.align_features(_features(spark, data_dir, config, store_samples=False), model.feature_names)
    scaled = model_inputs.standardize(aligned, stats)
    cols = [s["feature"] for s in stats]
    scored = forest.score_forest(scaled, model.forest, cols, int(model.info["max_samples"]), int(model.info["n_trees"]))
    return scored.select("t15", "instance", "anomaly_score")


def score_rows(spark: SparkSession, feats: DataFrame, model: StoredModel) -> DataFrame:
    """Scores of every feature row in one projection: align, standardize, score,
    flag, sustain, explain. ``feats`` should be materialized (two passes read it)."""
    names = model.feature_names
    stats = model_inputs.scaler_from_table(model.scaler, names)
    aligned = model_inputs.align_features(feats, names)
    means = model_inputs.feature_means(aligned, names)
    arrays = forest.forest_arrays(model.forest, int(model.info["n_trees"]), int(model.info["max_samples"]))
    scorer = forest.forest_scorer(spark, arrays, int(model.info["max_samples"]))
    present = set(feats.columns)
    scaled_inputs = []
    for s in stats:
        c = s["feature"]
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in present else F.lit(0.0)
        scaled_inputs.append((x - F.lit(float(s["mean"]))) / F.lit(float(s["scale"])))
    threshold = float(model.info["threshold"])
    scored = feats.select(
        "t15",
        "instance",
        "ip",
        scorer(*scaled_inputs).alias("anomaly_score"),
        model_inputs.dominant_feature(feats, means).alias("dominant_metric"),
    )
    return judge_scores(scored, threshold, int(model.info["sustain_rows"]))


def judge_scores(scored: DataFrame, threshold: float, sustain_rows: int) -> DataFrame:
    """Flags, resource and severity of scored rows with their ``dominant_metric``."""
    flagged = scored.withColumns(
        {
            "server": F.col("instance"),
            "status": F.lit("active"),
            "threshold": F.lit(threshold),
            "is_anomaly": F.coalesce(F.col("anomaly_score") >= F.lit(threshold), F.lit(False)),
        }
    )
    sustained = detection.flag_sustained(flagged, sustain_rows, key="instance")
    return sustained.select(
        "t15", "instance", "ip", "server", "status", "anomaly_score", "threshold", "is_anomaly", "is_sustained",
        "dominant_metric", resource_of("dominant_metric").alias("resource"), severity_of("anomaly_score").alias("severity"),
    )


def store_results(scores: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write scores, events (every sustained row) and the latest state of each server."""
    spark = scores.sparkSession
    scores.write.parquet(f"{out_dir}/scores")
    stored = spark.read.parquet(f"{out_dir}/scores")
    stored.where("is_sustained").write.parquet(f"{out_dir}/events")
    detection.latest_state(stored).write.parquet(f"{out_dir}/last_state")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in ("scores", "events", "last_state")}


def score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    out_dir: str,
    config: DetectorConfig = DEFAULT,
    grid: DataFrame | None = None,
) -> dict:
    """Score every grid row of ``data_dir`` with the model in ``model_dir``; write
    scores, events (every sustained row) and the latest state per server. A ``grid`` saved
    before spares the work from raw samples."""
    model = load_model(spark, model_dir)
    check_model(model)
    window = int(model.info.get("window_rows") or config.window_rows)
    feats = materialize(_features(spark, data_dir, config, store_samples=True, window=window, grid=grid), "feats")
    if feats.isEmpty():
        raise ValueError("no feature rows to score")
    return store_results(score_rows(spark, feats, model), out_dir)


def score_detector(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Score with the model tables shipped in ``data_dir``; returns the stored scores."""
    return score(spark, data_dir, data_dir, run_dir(spark, "scoring"), config)["scores"]


def score_and_alert(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Score raw samples with the stored model and alert on exactly those results."""
    folder = run_dir(spark, "score_and_alert")
    score(spark, data_dir, data_dir, f"{folder}/results", config)
    totals = read_table(spark, data_dir, "event_totals")
    return alert_on_results(spark, f"{folder}/results", f"{folder}/counter", f"{folder}/alerts.prom", totals)


def train_and_score(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str, config: DetectorConfig = DEFAULT
) -> dict[str, DataFrame]:
    """Train on the baseline hosts and score every server with that same model.

    The detector uses whatever metrics the samples have; none is required, and features
    carry the metrics' own names. Model tables go to ``model_dir``, scores, events and last
    states to ``out_dir``. The threshold is the percentile of the baseline hosts' scores,
    without the rows that a window cannot fill. Fails when no such row remains.
    """
    samples = clean_samples(spark, data_dir, store=True)
    metrics = sorted(r["metric"] for r in samples.select("metric").distinct().collect())
    # Metric names may hold anything, so columns are numbered in their order.
    columns = {metric: f"m{i:05d}" for i, metric in enumerate(metrics)}
    if not columns:
        raise ValueError("no training rows remain: there is no valid sample")
    grid = timeseries.fill_time_gaps(
        timeseries.wide_from_samples(samples, columns, config.bucket_seconds), config.bucket_seconds
    )
    grid = impute(grid, names={column: metric for metric, column in columns.items()})
    feats = materialize(features.window_features(grid, config.window_rows, "lenient"), "all_features")
    cols = _feature_cols(feats)
    labels = [f"{statistic}_{metric}" for statistic in features.STATISTICS for metric in metrics]

    hosts = model_inputs.listed_hosts(read_table(spark, data_dir, "baseline_hosts"))
    base = model_inputs.select_baseline(feats, hosts)
    good = materialize(model_inputs.eligible_instances(base, config.min_points).select("instance"), "eligible")
    rows = features.drop_warmup(base.join(good, "instance", "left_semi"), cols)
    stats = model_inputs.feature_moments(rows, cols)
    scaled = materialize(model_inputs.standardize(rows, stats), "scaled")
    psi = min(config.max_samples, scaled.count())
    keys = ("instance", "t15")
    fitted = materialize(forest.fit_forest(scaled, cols, keys, config.n_trees, psi, config.random_seed), "fitted")

    aligned = model_inputs.align_features(feats, cols)
    means = [
        m | {"column": column, "feature": label}
        for m, column, label in zip(model_inputs.feature_means(aligned, cols), cols, labels)
    ]
    scorer = forest.forest_scorer(spark, forest.forest_arrays(fitted, config.n_trees, psi), psi)
    inputs = [(F.coalesce(s["feature"], F.lit(0.0)) - s["mean"]) / s["scale"] for s in stats]
    explained = model_inputs.dominant_feature(feats, means).alias("dominant_metric")
    filled = F.col(cols[0]).isNotNull().alias("filled")
    scored = materialize(feats.select(*FEATURE_IDS, scorer(*inputs).alias("anomaly_score"), explained, filled), "scored")
    trained_on = model_inputs.select_baseline(scored.where("filled"), hosts).join(good, "instance", "left_semi")
    threshold, _ = exact_percentile(trained_on, "anomaly_score", config.percentile / 100.0)

    named = [s | {"feature": label} for s, label in zip(stats, labels)]
    info = describe_model(config, threshold, labels, hosts, good)
    save_model(spark, model_dir, info, model_inputs.scaler_frame(spark, named), fitted)
    return store_results(judge_scores(scored.drop("filled"), threshold, config.sustain_rows), out_dir)


def train_and_score_detector(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Train and score in one run; returns the stored scores."""
    folder = run_dir(spark, "train_and_score")
    return train_and_score(spark, data_dir, f"{folder}/model", f"{folder}/results", config)["scores"]


def detect_in_sample(spark: SparkSession, data_dir: str, config: DetectorConfig = DEFAULT) -> DataFrame:
    """Fit and score the same wide rows (no grid, no windows); flag the top share."""
    wide = wide_metrics(spark, data_dir, config, store=True)
    cols = timeseries.metric_columns(wide)
    wide = materialize(wide, "wide")
    filled = fill_global_median(wide, cols, column_medians(wide, cols))
    stats = model_inputs.feature_moments(filled, cols)
    scaled = materialize(model_inputs.standardize(filled, stats, ids=("t15", "instance")), "scaled")
    n_rows = scaled.count()
    fitted = forest.fit_forest(scaled, cols, ("instance", "t15"), config.n_trees, config.max_samples, config.random_seed)
    fitted = materialize(fitted, "fitted")
    psi = min(config.max_samples, n_rows)
    scored = materialize(forest.score_forest(scaled, fitted, cols, psi, config.n_trees), "scored")
    threshold, _ = exact_percentile(scored, "anomaly_score", config.percentile / 100.0)
    return scored.select(
        "t15",
        "instance",
        "anomaly_score",
        F.lit(threshold).cast("double").alias("threshold"),
        F.coalesce(F.col("anomaly_score") >= F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
