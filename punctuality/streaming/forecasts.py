"""Forecasts of arrival categories for flights as they depart."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from punctuality.functions import clock_hour, is_present
from punctuality.schemas import DATE_PARTS, WEATHER_READINGS
from punctuality.streaming.feed import CATCH_UP


def forecast_arrivals(flights: DataFrame, weather: DataFrame, model: PipelineModel, features: list[str]) -> DataFrame:
    """``flight_id``, ``prediction`` and ``probability`` for each departed row.

    The arrival itself is not looked at. Both figures are NULL where a feature
    is missing or the date has not exactly one weather row. Of equally probable
    classes the lower one is named. ``flights`` may be a stream.
    """
    readings = weather.groupBy(*DATE_PARTS).agg(F.count("*").alias("readings"), *[F.first(c).alias(c) for c in WEATHER_READINGS]) \
        .where("readings = 1")
    rows = flights.where(is_present(F.col("dep_delay"))).withColumn("sched_hour", clock_hour(F.col("sched_dep_time"))) \
        .join(readings, DATE_PARTS, "left")
    values = {c: F.col(c).cast("double") for c in features}
    complete = F.coalesce(F.array_min(F.array(*[is_present(x) for x in values.values()])), F.lit(False))
    known = rows.select("flight_id", complete.alias("complete"), *[
        F.when(is_present(x), x).otherwise(0.0).alias(c) for c, x in values.items()])
    scored = model.transform(known).select("flight_id", F.when(F.col("complete"), vector_to_array("probability")).alias("probability"))
    likeliest = F.array_position("probability", F.array_max("probability")) - 1
    return scored.select("flight_id", likeliest.cast("int").alias("prediction"), "probability")


def start_arrival_forecasts(stream: DataFrame, weather: DataFrame, model: PipelineModel, features: list[str],
                            sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a forecast for each departed row of ``stream`` to a Parquet table,
    exactly once, also over restarts. The model stays as loaded; restart the
    query to take up a newer one."""
    return (forecast_arrivals(stream, weather, model, features).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or CATCH_UP)).start(sink_dir))
