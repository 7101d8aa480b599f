"""Stage tables: intermediate results written as Parquet folders.

A write replaces the previous stage at the same path, so a rerun after a stop
overwrites whatever the stopped run left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` as Parquet, replacing the whole folder (also
    partitions the new data no longer has, whatever the session's partition
    overwrite mode)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
