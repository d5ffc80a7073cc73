"""Session and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every flowwarden job expects. Timestamps are compared as UTC instants.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "flowwarden", driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on (local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put their written tables, stream checkpoints and lineage cuts under it.
    It must be set by the cluster (or by a test harness); a machine-local
    temporary folder would not survive executor loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def output_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder for a job's written table: ``root`` if given, else the shared folder."""
    base = root or spark.conf.get("flowwarden.output.dir", None) or f"{shared_dir(spark)}/flowwarden"
    return f"{base.rstrip('/')}/{name}"


def fresh_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, run-unique folder under :func:`output_dir` (never reused, never deleted)."""
    return f"{output_dir(spark, name, root)}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def checkpoint(df, eager: bool = True):
    """Cut lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=eager)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``spark.checkpoint.dir`` only when the session has none (tests, local runs)."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
