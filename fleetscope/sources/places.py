"""Tables of which an update rewrites only the partitions that it touches.

A table is a folder with two parts: ``data`` holds the partitions written by every update,
and ``versions`` one small table for each version, which names the folder that each
partition has in it. An update writes new folders for the partitions it touches and then
the next version, which appears whole or not at all. Readers see one version. Folders of
earlier versions stay, so a reader that began before an update can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from fleetscope.sources import storage


def place_of(row: Row, by: Sequence[str]) -> str:
    """Name of the partition that a row with the partition columns lies in."""
    return "/".join(f"{c}={row[c]}" for c in by)


def folders(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Latest version (0 if there is none) and the folder of each partition in it."""
    found = storage.versions(spark, f"{root}/versions")
    if not found:
        return 0, {}
    rows = spark.read.parquet(f"{root}/versions/version={found[-1]}").collect()
    return found[-1], {r["place"]: r["folder"] for r in rows}


def read_places(spark: SparkSession, root: str, only: Iterable[str] | None = None) -> DataFrame | None:
    """The table without its partition columns, or some of its partitions; None if there
    are none of these."""
    _, held = folders(spark, root)
    wanted = held if only is None else [place for place in only if place in held]
    paths = sorted(f"{root}/data/{held[place]}" for place in wanted)
    return spark.read.parquet(*paths) if paths else None


def replace_places(df: DataFrame, root: str, by: Sequence[str]) -> int:
    """Write the partitions that ``df`` has rows of, leave all others, and return the new
    version. Fails if another update wrote that version first."""
    spark = df.sparkSession
    version, held = folders(spark, root)
    name = uuid.uuid4().hex
    df.repartition(*by).write.partitionBy(*by).parquet(f"{root}/data/{name}")
    depth = len(by)
    written = [""]
    for _ in range(depth):
        written = [
            f"{parent}{child}/"
            for parent in written
            for child in storage.list_children(spark, f"{root}/data/{name}/{parent}")
            if "=" in child
        ]
    held |= {place.rstrip("/"): f"{name}/{place.rstrip('/')}" for place in written}
    table = spark.createDataFrame(sorted(held.items()), "place string, folder string").coalesce(1)
    storage.write_version(table, f"{root}/versions", version + 1)
    return version + 1
