"""Explicit schemas of the input, stage and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

DATE_PARTS = ["year", "month", "day"]

# The raw flight feed, in file order.
FLIGHTS = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("dep_time", T.IntegerType()),
    T.StructField("sched_dep_time", T.IntegerType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("arr_time", T.IntegerType()),
    T.StructField("sched_arr_time", T.IntegerType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("flight", T.IntegerType()),
    T.StructField("tailnum", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("air_time", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])
FLIGHT_COLUMNS = [f.name for f in FLIGHTS.fields]

# The ten columns the delay pipeline works with; reading fails without them.
WORKING_COLUMNS = ["year", "month", "day", "dep_time", "dep_delay",
                   "arr_time", "arr_delay", "carrier", "origin", "dest"]

WEATHER_READINGS = ["temp_c", "wind_kph", "humidity", "precip_mm", "visibility_km"]
WEATHER = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in DATE_PARTS]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_READINGS])
WEATHER_COLUMNS = [f.name for f in WEATHER.fields]

# Scheduled legs of aircraft, one row per delivery of a leg's record.
AIRCRAFT_LEGS = T.StructType(
    [T.StructField("leg_id", T.LongType()), T.StructField("service_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in ("tailnum", "carrier", "origin", "dest")]
    + [T.StructField(c, T.TimestampType())
       for c in ("sched_dep_at", "sched_arr_at", "dep_at", "arr_at", "loaded_at")])

METRIC_CACHE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Same-day pair rows, the fact table's layout, in order.
MERGED_COLUMNS = (DATE_PARTS + ["dep_delay", "dep_status", "arr_delay", "arr_status"]
                  + WEATHER_READINGS + ["total_delay", "delay_category"])

# Model features in the order the classifier sees them.
MODEL_FEATURES = ["month", "dep_delay", "arr_delay"]
