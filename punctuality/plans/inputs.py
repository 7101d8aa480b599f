"""Readers of the input tables inside a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators.cleaning import clean_flights, clean_rows
from punctuality.schemas import AIRCRAFT_LEGS, WORKING_COLUMNS
from punctuality.sources import read_flights, read_metric_cache, read_table, read_weather, table_path


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flights(spark, table_path(spark, tables_dir, "flights"))


def keyed_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed for jobs that tell deliveries of a flight apart: it must have
    ``flight_id`` and ``loaded_at``."""
    return read_flights(spark, table_path(spark, tables_dir, "flights"),
                        required=[*WORKING_COLUMNS, "flight_id", "loaded_at"])


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_weather(spark, table_path(spark, tables_dir, "weather"))


def aircraft_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(spark, tables_dir, "aircraft_legs"), AIRCRAFT_LEGS)


def metric_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_metric_cache(spark, table_path(spark, tables_dir, "metric_cache"))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows, flight_id plus the ten working columns."""
    return clean_flights(flights(spark, tables_dir))


def clean_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with every feed column."""
    return clean_rows(flights(spark, tables_dir))
