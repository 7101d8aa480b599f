"""HHMM clock values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_clock(hhmm: Column) -> Column:
    """True for an HHMM value from 1 to 2400 whose minutes are below 60."""
    return hhmm.between(1, 2400) & (F.pmod(hhmm, F.lit(100)) < 60)


def clock_hour(hhmm: Column) -> Column:
    """Hour of an HHMM value, rounded down, with 24 read as 0."""
    hour = F.floor(hhmm / F.lit(100)).cast("int")
    return F.when(hour == 24, F.lit(0)).otherwise(hour)
