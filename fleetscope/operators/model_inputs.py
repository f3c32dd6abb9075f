"""Model inputs: baseline selection, trained feature order, scaling statistics,
batch means and the dominant feature of a row.

Model-sized things (feature names, scaler statistics, batch means: one number
per feature) are collected once and applied as literals, so the per-row work is
plain column arithmetic with no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.names import column_name_of
from fleetscope.functions.parsing import strip_ws

ID_COLUMNS = ("t15", "instance", "ip")


def listed_hosts(hosts: DataFrame, column: str = "host") -> DataFrame:
    """Distinct listed hosts ``h``, white space removed."""
    return hosts.select(strip_ws(column).alias("h")).where(F.col("h") != "").distinct()


def select_baseline(features: DataFrame, hosts: DataFrame) -> DataFrame:
    """Feature rows whose ``ip`` is one of the hosts ``h``, on any port."""
    return features.join(hosts, F.col("ip") == F.col("h"), "left_semi")


def eligible_instances(features: DataFrame, min_points: int = 1) -> DataFrame:
    """Servers with at least ``min_points`` distinct buckets."""
    return (
        features.groupBy("instance")
        .agg(F.count_distinct("t15").alias("n_buckets"))
        .where(F.col("n_buckets") >= min_points)
    )


def align_features(features: DataFrame, names: Sequence[str], ids: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Exactly the model's features, in order; absent or null values become 0.0."""
    present = set(features.columns)
    cols = []
    for name in names:
        c = column_name_of(name)
        value = F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if c in present else F.lit(0.0)
        cols.append(value.alias(c))
    return features.select(*[F.col(i) for i in ids if i in present], *cols)


def feature_moments(train: DataFrame, cols: Sequence[str]) -> list[dict]:
    """Mean and population std of each column over ``train``; scale 1.0 for a constant.

    Fails when there is no row or a value is not finite.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"_m{i}"),
            F.stddev_pop(x).alias(f"_s{i}"),
            F.count_if(x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))).alias(f"_bad{i}"),
        ]
    row = train.agg(*aggs).first()
    if row is None or row["_n"] == 0:
        raise ValueError("no training rows remain")
    out = []
    for i, c in enumerate(cols):
        if row[f"_bad{i}"]:
            raise ValueError(f"feature {c!r} has {row[f'_bad{i}']} missing or non-finite training values")
        std = row[f"_s{i}"]
        scale = 1.0 if std is None or std == 0.0 or math.isnan(std) else std
        out.append({"position": i, "feature": c, "mean": row[f"_m{i}"], "scale": scale})
    return out


def scaler_frame(spark, stats: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(s["position"], s["feature"], float(s["mean"]), float(s["scale"])) for s in stats],
        "position int, feature string, mean double, scale double",
    )


def scaler_from_table(scaler: DataFrame, names: Sequence[str]) -> list[dict]:
    """Statistics per model feature, matched by column name; every feature must have one."""
    wanted = sorted({*names, *map(column_name_of, names)})
    rows = scaler.where(F.col("feature").isin(wanted)).select("position", "feature", "mean", "scale").collect()
    by_col: dict[str, dict] = {}
    for r in rows:
        col = column_name_of(r.feature)
        if col in by_col:
            raise ValueError(f"scaler statistics list {col!r} twice")
        by_col[col] = {"feature": r.feature, "mean": r["mean"], "scale": r["scale"]}
    out = []
    for i, name in enumerate(names):
        c = column_name_of(name)
        if c not in by_col:
            raise ValueError(f"scaler statistics lack feature {name!r}")
        s = by_col[c]
        out.append({"position": i, "feature": c, "mean": s["mean"], "scale": s["scale"]})
    return out


def standardized_columns(stats: Sequence[dict]) -> list[F.Column]:
    """``(x - mean) / scale`` per feature, with the stored statistics as literals."""
    return [
        ((F.col(s["feature"]) - F.lit(float(s["mean"]))) / F.lit(float(s["scale"]))).alias(s["feature"])
        for s in stats
    ]


def standardize(aligned: DataFrame, stats: Sequence[dict], ids: Sequence[str] = ID_COLUMNS) -> DataFrame:
    keep = [F.col(i) for i in ids if i in aligned.columns]
    return aligned.select(*keep, *standardized_columns(stats))


def feature_means(aligned: DataFrame, names: Sequence[str]) -> list[dict]:
    """Mean of each aligned (zero-filled, unscaled) feature over every row."""
    cols = [column_name_of(n) for n in names]
    row = aligned.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    return [{"position": i, "feature": names[i], "mean": row[f"_m{i}"]} for i in range(len(cols))]


def dominant_feature(features: DataFrame, means: Sequence[dict]) -> F.Column:
    """Name of the model feature furthest from its batch mean.

    Null values are skipped; a tie goes to the earlier feature (largest negated
    position); no candidate gives null. Built as ``array_max`` over structs. An entry of
    ``means`` may name its ``column`` where that does not follow from the feature's name.
    """
    present = set(features.columns)
    candidates = []
    for m in means:
        c = m.get("column") or column_name_of(m["feature"])
        if c not in present or m["mean"] is None:
            continue
        value = F.col(c).cast("double")
        candidates.append(
            F.when(
                value.isNotNull(),
                F.struct(
                    F.abs(value - F.lit(float(m["mean"]))).alias("d"),
                    F.lit(-int(m["position"])).alias("p"),
                    F.lit(m["feature"]).alias("name"),
                ),
            )
        )
    if not candidates:
        return F.lit(None).cast("string")
    return F.array_max(F.array_compact(F.array(*candidates))).getField("name")
