"""Session construction and the shared folder that jobs write to.

Jobs write durable intermediate tables and stream checkpoints under the folder
named by ``spark.checkpoint.dir``, the cluster's shared checkpoint location. Only
a local-mode session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rolling windows and forest scoring cost far more CPU per byte than a scan, so
    # small shuffles are not merged into a few large tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "fleetscope",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a scratch one only in local mode."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    scratch = tempfile.mkdtemp(prefix="fleetscope-")
    sc.setCheckpointDir(scratch)
    return scratch


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable on this session."""
    checkpoint_root(spark)


@lru_cache(maxsize=8)
def _application_dir(root: str, application: str) -> str:
    """This application's own folder under ``root``, removed when its JVM ends."""
    context = SparkSession.active().sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{root}/fleetscope/{application}-{uuid.uuid4().hex}")
    store = path.getFileSystem(context._jsc.hadoopConfiguration())
    store.mkdirs(path)
    store.deleteOnExit(path)
    return path.toString()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder. It lasts
    as long as the application; results to keep belong in a folder of the caller's."""
    own = _application_dir(checkpoint_root(spark).rstrip("/"), spark.sparkContext.applicationId)
    return f"{own}/{job}/{uuid.uuid4().hex}"


def ship_with_tasks(module) -> None:
    """Pickle the functions of ``module`` by value when Spark sends them to Python
    workers, so tasks need no installed copy of this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def materialize(df, name: str = "stage"):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and return
    it read back: the plan runs once, the lineage is cut, and later readers get
    column pruning. Survives executor loss, unlike a cached or local copy."""
    spark = df.sparkSession
    path = f"{run_dir(spark, 'stages')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
