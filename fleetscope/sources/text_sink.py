"""Publishing a text file whole: written beside the target, then renamed over it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources import storage

LINE_ORDER = ("_order", "_kind", "_server")


def publish_lines(spark: SparkSession, lines: DataFrame, target: str, order: Sequence[str] = LINE_ORDER) -> str:
    """Write the ``line`` column, in order, as one file at ``target``.

    One task writes the file (the output is one file by definition); the file
    appears under its final name only when complete.
    """
    parent = target.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    lines.repartition(1).sortWithinPartitions(*order).select("line").write.text(staging)
    parts = [n for n in storage.list_children(spark, staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {parts}")
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(f"{staging}/{parts[0]}")
    dst = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), hadoop_conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(src, dst, options)
    storage.delete_own(spark, staging)
    return target
