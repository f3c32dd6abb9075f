"""The table of current scores: one row for each server and bucket.

Its partitions are a share of the servers in one week, so an export rewrites the weeks it
has buckets of, mostly the newest, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.scores import SCORE_COLUMNS, merge_exports
from fleetscope.session import materialize
from fleetscope.sources.places import place_of, read_places, replace_places

SERVER_SHARES = 16
SCORE_SCHEMA = (
    "t15 timestamp, server string, anomaly_score double, threshold double, dominant_metric string, run_id bigint, "
    "exported_at timestamp"
)
PLACES = ("server_share", "week")


def server_share() -> Column:
    return F.pmod(F.xxhash64("server"), F.lit(SERVER_SHARES)).cast("int")


def with_places(rows: DataFrame) -> DataFrame:
    """Add the partition columns of rows with ``server`` and ``t15``."""
    return rows.withColumns({"server_share": server_share(), "week": F.floor(F.unix_date(F.to_date("t15")) / 7).cast("int")})


def merge_into(exports: DataFrame, root: str) -> list[str]:
    """Merge exports into the table under ``root``; returns the partitions they touched.

    The latest export of a bucket counts, so exports may be merged in any order and again.
    """
    spark = exports.sparkSession
    rows = materialize(with_places(merge_exports(exports)), "new_scores")
    touched = [place_of(r, PLACES) for r in rows.select(*PLACES).distinct().collect()]
    if touched:
        merged = merge_exports(rows, read_places(spark, root, touched))
        replace_places(with_places(merged), root, PLACES)
    return touched


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """The table under ``root``; empty before the first export."""
    found = read_places(spark, root)
    if found is None:
        return spark.createDataFrame([], SCORE_SCHEMA)
    return found.select(*SCORE_COLUMNS)
