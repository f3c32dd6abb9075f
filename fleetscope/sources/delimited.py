"""Metric exports as delimited text files.

Each file begins with a header line, and its columns may come in any order. A field that
holds the delimiter, a double quote or a line break stands in double quotes, with inner
quotes doubled; a backslash is plain text; an empty field is null.

Because a record may span lines, a file is read from its start by one task, and files are
what is read in parallel. The first record a task sees of a file is its header, which
names the columns of all that follow; columns are picked as they are, without a copy.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import ship_with_tasks
from fleetscope.sources.tables import RAW_SAMPLE_FIELDS

ship_with_tasks(sys.modules[__name__])

MOST_COLUMNS = 64


def column_places(header: list[str | None], path: str) -> dict[str, int]:
    """Where each wanted column stands in a file; fails if one is missing or named twice."""
    if header[MOST_COLUMNS] is not None:
        raise ValueError(f"{path} has more than {MOST_COLUMNS} columns; raise MOST_COLUMNS")
    names = [(name or "").lstrip("\ufeff").strip() for name in header]
    wrong = [name for name in RAW_SAMPLE_FIELDS if names.count(name) != 1]
    if wrong:
        raise ValueError(f"{path} must have each of the columns {wrong} once; its header is {names[: names.index('')]}")
    return {name: names.index(name) for name in RAW_SAMPLE_FIELDS}


def by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the fields of records that come file by file, each file's header first."""
    path, places = None, {}
    for batch in batches:
        paths = batch.column(0)
        start = 0
        while start < len(batch):
            if paths[start].as_py() != path:
                path = paths[start].as_py()
                places = column_places([c[start].as_py() for c in batch.columns[1:]], path)
                start += 1
            others = pc.index(pc.not_equal(paths.slice(start), path), True).as_py()
            end = len(batch) if others < 0 else start + others
            part = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays([part.column(1 + i) for i in places.values()], names=list(places))
            start = end


def read_records(spark: SparkSession, folder: str, sep: str, mode: str = "PERMISSIVE") -> DataFrame:
    """All records, headers too, of all files in a folder: the file's path and the fields by place.

    The schema has one column more than is read. Only then are missing fields filled by
    the parser; otherwise each shorter record is handled as a malformed one, which takes
    many times as long.
    """
    fields = [f"c{i}" for i in range(MOST_COLUMNS + 1)]
    records = (
        spark.read.schema(", ".join(f"{name} string" for name in [*fields, "beyond"]))
        .options(sep=sep, header=False, quote='"', escape='"', multiLine=True, recursiveFileLookup=True)
        .options(columnPruning=True, mode=mode)
        .csv(folder)
    )
    return records.select("_metadata.file_path", *fields)


def read_delimited_samples(spark: SparkSession, folder: str, sep: str = ";") -> DataFrame:
    """Raw samples of all files in a folder and its subfolders, every field as text.

    ``received_at`` is null. The job that reads the rows fails, naming the file, when a
    header lacks a column. An empty file holds no records.
    """
    schema = ", ".join(f"{name} string" for name in RAW_SAMPLE_FIELDS)
    named = read_records(spark, folder, sep).mapInArrow(by_header, schema)
    return named.withColumn("received_at", F.lit(None).cast("timestamp"))
