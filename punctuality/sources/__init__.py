"""Readers and writers: raw feeds, stages, the warehouse table and the cache."""

from punctuality.sources.tables import (
    read_flights, read_metric_cache, read_table, read_weather, table_path)
from punctuality.sources.stages import read_stage, write_stage
from punctuality.sources.export import export_csv

__all__ = [
    "export_csv",
    "read_flights", "read_metric_cache", "read_stage", "read_table", "read_weather",
    "table_path", "write_stage",
]
