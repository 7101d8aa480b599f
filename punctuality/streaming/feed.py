"""Streaming ingest, running counts, daily windows and cache publishing.

Each ``start_*`` function starts a query with the given trigger (for example
``{"processingTime": "5 minutes"}`` in production) and returns it running.
The functions without the prefix run the same query until the input
available now is processed (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from punctuality.functions import calendar_date, delay_bucket
from punctuality.functions.calendar import MICROS_PER_DAY
from punctuality.operators import metrics_kv as kv
from punctuality.operators.cleaning import clean_rows
from punctuality.schemas import FLIGHTS
from punctuality.session import path_exists

INGEST_COLUMNS = ["flight_id", "year", "month", "day", "dep_time", "dep_delay",
                  "arr_time", "arr_delay", "carrier", "origin", "dest", "loaded_at"]
# A row of flight date D is accepted when delivered before midnight UTC that
# starts day D + 3, i.e. within two days after the flight date.
ACCEPT_DAYS = 3


def read_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
              recursive: bool = False) -> DataFrame:
    """Stream feed files (Parquet, the feed's schema) as they land, oldest
    first; with ``recursive`` files in sub-folders count too. A micro-batch
    takes all files that wait unless ``max_files_per_trigger`` says less."""
    reader = spark.readStream.schema(FLIGHTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(landing_dir)


CATCH_UP = {"availableNow": True}


def start_clean_ingest(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append clean rows (working columns plus loaded_at) to a Parquet table.

    The file sink commits each micro-batch atomically in its own log, so a
    restart from the checkpoint writes each input row at most once."""
    clean = clean_rows(stream).select(*INGEST_COLUMNS)
    return (clean.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or CATCH_UP)).start(sink_dir))


def clean_ingest(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run ``start_clean_ingest`` until caught up; returns the sink table."""
    start_clean_ingest(stream, sink_dir, checkpoint_dir).awaitTermination()
    return stream.sparkSession.read.parquet(sink_dir)


def _versioned_sink(table_dir: str):
    """foreachBatch writer that stores each batch's result as version
    ``batch=<id>``; a retried batch overwrites its own version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(table_dir, f"batch={batch_id:012d}"))
    return write


def latest_version(spark: SparkSession, table_dir: str,
                   before: int | None = None) -> DataFrame | None:
    """The newest version written by a versioned sink (older than batch
    ``before`` if given), or None."""
    if not path_exists(spark, table_dir):
        return None
    versions = spark.read.parquet(table_dir).select("batch").distinct()
    if before is not None:
        versions = versions.filter(F.col("batch") < before)
    newest = versions.agg(F.max("batch")).collect()[0][0]
    if newest is None:
        return None
    return spark.read.parquet(posixpath.join(table_dir, f"batch={newest:012d}"))


def _category_counts(stream: DataFrame) -> DataFrame:
    clean = clean_rows(stream)
    return clean.groupBy(delay_bucket(F.col("dep_delay") + F.col("arr_delay"))
                         .alias("delay_category")).agg(F.count(F.lit(1)).alias("flights"))


def start_running_category_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Running clean-row counts per delay bucket, kept as streaming state
    (one row per bucket) and written in full after each micro-batch."""
    return (_category_counts(stream).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_versioned_sink(table_dir))
            .trigger(**(trigger or CATCH_UP)).start())


def running_category_counts(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run ``start_running_category_counts`` until caught up; returns the counts."""
    start_running_category_counts(stream, table_dir, checkpoint_dir).awaitTermination()
    return latest_version(stream.sparkSession, table_dir)


def start_daily_delay_windows(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Per flight date: accepted rows, their mean total delay and late share,
    and rows dropped for arriving after the window closed.

    Acceptance is decided per row from its own delivery time, so results do
    not depend on how the stream is cut into micro-batches; late rows are
    counted in ``dropped_rows`` rather than discarded unseen. State holds one
    row per flight date.
    """
    clean = clean_rows(stream)
    flight_date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    rows = (clean.withColumn("flight_date", flight_date)
            .filter(F.col("flight_date").isNotNull())
            .withColumn("_t", F.col("dep_delay") + F.col("arr_delay"))
            .withColumn("_closes", F.timestamp_micros(
                (F.unix_date(F.col("flight_date")) + ACCEPT_DAYS) * F.lit(MICROS_PER_DAY)))
            .withColumn("_ok", F.col("loaded_at") < F.col("_closes")))
    ok = F.col("_ok")
    agg = rows.groupBy("flight_date").agg(
        F.sum(ok.cast("long")).alias("flights"),
        F.sum(F.when(ok, F.col("_t"))).alias("_sum"),
        F.sum(F.when(ok & (F.col("_t") > 15), 1).otherwise(0)).cast("long").alias("_late"),
        F.sum((~ok).cast("long")).alias("dropped_rows"))
    return (agg.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_versioned_sink(table_dir))
            .trigger(**(trigger or CATCH_UP)).start())


def window_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest daily windows written by ``start_daily_delay_windows``."""
    final = latest_version(spark, table_dir)
    return final.select(
        "flight_date", "flights",
        F.try_divide(F.col("_sum"), F.col("flights")).alias("avg_total_delay"),
        F.try_divide(F.col("_late").cast("double"), F.col("flights")).alias("late_share"),
        "dropped_rows")


def daily_delay_windows(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run ``start_daily_delay_windows`` until caught up; returns the windows."""
    start_daily_delay_windows(stream, table_dir, checkpoint_dir).awaitTermination()
    return window_table(stream.sparkSession, table_dir)


def start_publish_category_counts(stream: DataFrame, start_cache: DataFrame, cache_dir: str,
                                  checkpoint_dir: str, trigger: dict | None = None
                                  ) -> StreamingQuery:
    """After each micro-batch, upsert the running bucket counts into the
    cache and stamp ``last_update``; each publish is a new cache version
    built from the previous one (the starting cache before the first)."""
    spark = stream.sparkSession

    def publish(counts: DataFrame, batch_id: int) -> None:
        # Built from the newest older version, so a retried batch never
        # reads the folder it is about to replace.
        previous = latest_version(spark, cache_dir, before=batch_id)
        base = start_cache if previous is None else previous.select("key", "field", "value")
        # At most one row per category, read several times below.
        counts = spark.createDataFrame(counts.collect(), counts.schema)
        fields = kv.category_fields(counts, {"count": "flights"})
        cache = kv.upsert_cache(base, fields)
        cache = kv.upsert_cache(cache, kv.refresh_marker(spark, datetime.now(timezone.utc)))
        cache.write.mode("overwrite").parquet(
            posixpath.join(cache_dir, f"batch={batch_id:012d}"))

    return (_category_counts(stream).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(publish).trigger(**(trigger or CATCH_UP)).start())


def publish_category_counts(stream: DataFrame, start_cache: DataFrame, cache_dir: str,
                            checkpoint_dir: str) -> DataFrame:
    """Run ``start_publish_category_counts`` until caught up; returns the cache."""
    start_publish_category_counts(stream, start_cache, cache_dir, checkpoint_dir).awaitTermination()
    return latest_version(stream.sparkSession, cache_dir).select("key", "field", "value")
