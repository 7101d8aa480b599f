"""Feed and weather profiling: quality, redelivery, lateness and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality.functions import calendar_date, load_date, present_or_null
from punctuality.operators.pairing import join_on_date, weather_rows_per_date
from punctuality.schemas import DATE_PARTS, WEATHER_READINGS


def flight_quality_report(flights: DataFrame) -> DataFrame:
    """Per column: NULL count, NaN count (0 for non-float columns) and exact
    distinct non-NULL values (all NaN as one value, strings compared as is).

    NULL and NaN counts come from one aggregation pass. Each column's
    distinct count is its own branch that reads only that column from
    Parquet and combines duplicates map-side, so no row is copied per
    column; the branches run in one job.
    """
    counts = []
    for field in flights.schema.fields:
        c = F.col(field.name)
        is_float = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        counts += [F.sum(c.isNull().cast("long")).alias(f"{field.name}__null"),
                   (F.sum(F.isnan(c).cast("long")) if is_float else F.lit(0).cast("long"))
                   .alias(f"{field.name}__nan")]
    names = flights.columns
    stack = ", ".join(f"'{n}', coalesce(`{n}__null`, 0L), coalesce(`{n}__nan`, 0L)" for n in names)
    missing = flights.agg(*counts).selectExpr(
        f"stack({len(names)}, {stack}) AS (column_name, null_rows, nan_rows)")
    distinct = None
    for n in names:
        one = (flights.select(F.col(n).alias("v")).filter(F.col("v").isNotNull()).distinct()
               .agg(F.count(F.lit(1)).alias("distinct_values"))
               .select(F.lit(n).alias("column_name"), "distinct_values"))
        distinct = one if distinct is None else distinct.unionByName(one)
    return missing.join(distinct, "column_name").select(
        "column_name", "null_rows", "nan_rows", "distinct_values")


def duplicate_flight_report(flights: DataFrame) -> DataFrame:
    """total_rows, distinct_rows, distinct_flight_ids, revised_flight_ids.

    Distinct rows (NULLs equal, NaN equal) are counted by grouping on all
    columns; each flight_id's versions by grouping those again.
    """
    versions = flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_flight_ids"),
        F.coalesce(F.sum((F.col("_versions") >= 2).cast("long")), F.lit(0))
        .alias("revised_flight_ids"))


def late_row_report(flights: DataFrame) -> DataFrame:
    """Per UTC delivery date: rows, rows more than one day after the flight
    date, and the largest known lag in days."""
    flight_date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    lag = F.datediff(F.col("load_date"), flight_date)
    return (flights.withColumn("load_date", load_date(F.col("loaded_at")))
            .withColumn("_lag", lag)
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("_lag") > 1, 1).otherwise(0)).cast("long").alias("late_rows"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def weather_daily_resolved(weather: DataFrame) -> DataFrame:
    """One reading per date: the mean of each reading over the date's rows
    (NULLs ignored) and the number of rows behind it."""
    return weather.groupBy(*DATE_PARTS).agg(
        *[F.avg(present_or_null(F.col(c))).alias(c) for c in WEATHER_READINGS],
        F.count(F.lit(1)).alias("source_rows"))


def weather_coverage(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Flight dates whose weather rows number other than exactly one."""
    per_date = clean.groupBy(*DATE_PARTS).agg(F.count(F.lit(1)).alias("flight_rows"))
    joined = join_on_date(per_date, weather_rows_per_date(weather), "left")
    rows = F.coalesce(F.col("weather_rows"), F.lit(0)).cast("long")
    return (joined.select(*DATE_PARTS, "flight_rows", rows.alias("weather_rows"))
            .filter(F.col("weather_rows") != 1))
