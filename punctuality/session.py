"""Spark session settings and the shared work folder.

Jobs that write stages, models or tables put them under the folder that the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a
cluster, so outputs and checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Settings a job wants at any scale: adaptive execution re-plans joins and
# partition counts at run time from measured sizes, splits skewed join
# partitions, and all date logic runs in UTC.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "punctuality", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``; falls back to a folder set with
    ``SparkContext.setCheckpointDir``. Raises when neither is set, because a
    machine-local default would not survive on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint root>/punctuality``."""
    return posixpath.join(checkpoint_root(spark), "punctuality", *parts)


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path`` through the Hadoop file system API.

    Only called on paths a job created itself in the same run.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(hadoop_path, True))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint folder when it names
    one; otherwise ``df`` unchanged (later reads then recompute it). Used on
    small intermediates that several branches of a plan read."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint()
    return df
