"""Jobs that follow aircraft from leg to leg (table ``aircraft_legs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators import rotations
from punctuality.plans import inputs


def airport_ground_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most aircraft on the ground at once per airport and day, to plan stands."""
    return rotations.airport_ground_peaks(inputs.aircraft_legs(spark, tables_dir))


def delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aircraft's unbroken runs of late legs, with the leg that began each."""
    return rotations.delay_chains(inputs.aircraft_legs(spark, tables_dir))


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early every airport can be reached from the busiest one each day."""
    return rotations.earliest_arrivals(inputs.aircraft_legs(spark, tables_dir))
