"""The incremental current-flights job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators.upsert import CurrentFlights
from punctuality.plans import inputs
from punctuality.plans.runs import run_dir


def incremental_flight_upsert(spark: SparkSession, tables_dir: str, path: str | None = None,
                              batches_per_job: int | None = None,
                              compact_every: int = 90) -> DataFrame:
    """Apply the feed, day by day of delivery, to the current-flights table
    and return the table; resumes after the last committed batch and folds
    the deltas into a new base every ``compact_every`` batches."""
    table = CurrentFlights(spark, path or run_dir(spark, tables_dir, "current_flights"))
    return table.apply(inputs.keyed_flights(spark, tables_dir), batches_per_job=batches_per_job,
                       compact_every=compact_every)
