"""Small hand-made tables. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from punctuality import schemas

NAN = float("nan")


def flights(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Feed rows from (flight_id, year, month, day, dep_delay, arr_delay[, loaded_at]);
    other columns get fixed values."""
    full = []
    for r in rows:
        fid, y, m, d, dep, arr = r[:6]
        loaded = r[6] if len(r) > 6 else datetime(2013, 3, 1, 4, 0, 0)
        full.append((fid, y, m, d, 900, 900, dep, 1100, 1100, arr, "AA", 1, "N1",
                     "JFK", "LAX", 300.0, 2475.0, loaded))
    return spark.createDataFrame(full, schemas.FLIGHTS)


def weather(spark: SparkSession, dates: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [(y, m, d, 10.0 + i, 5.0, 50.0, 0.0, 9.0) for i, (y, m, d) in enumerate(dates)],
        schemas.WEATHER)


# The worked example: f5 and f6 miss a delay; weather lacks 2013-02-02.
WORKED_FLIGHTS = [
    (1, 2013, 1, 1, -5.0, -10.0),
    (2, 2013, 1, 1, 0.0, 15.0),
    (3, 2013, 1, 1, 16.0, -1.0),
    (4, 2013, 1, 2, 15.0, 0.0),
    (5, 2013, 1, 2, NAN, 7.0),
    (6, 2013, 2, 1, 30.0, None),
    (7, 2013, 2, 1, 10.0, 10.0),
    (8, 2013, 2, 2, -3.0, 3.0),
]
WORKED_WEATHER = [(2013, 1, 1), (2013, 1, 2), (2013, 2, 1), (2013, 3, 1)]


def delivered(day: int, hour: int = 4) -> datetime:
    return datetime(2023, 1, 1) + timedelta(days=day, hours=hour)
