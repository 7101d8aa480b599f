"""Report jobs over the flight feed and weather.

Pair reports cover every same-day (departure, arrival) pair of the clean
rows, repeated per weather row of the date, without materialising the pairs
(see ``operators.pairing.pair_category_totals``). Flight-grain reports count
each clean row once.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators import cleaning, correlation, history, legs, pairing, profiling
from punctuality.operators import reports as ops
from punctuality.plans import inputs
from punctuality.plans.runs import run_dir
from punctuality.sources import export_csv, write_stage


def _pair_totals(spark: SparkSession, tables_dir: str, by=("month",)) -> DataFrame:
    return pairing.pair_category_totals(
        inputs.clean(spark, tables_dir), inputs.weather(spark, tables_dir), by)


def monthly_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair count and mean total delay by month and category, by month."""
    return ops.monthly_stats(_pair_totals(spark, tables_dir))


def monthly_delay_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by category matrix of mean total delay over pairs."""
    return ops.monthly_pivot(monthly_delay_stats(spark, tables_dir))


def delay_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs per delay category: the figures the cache publishes."""
    stats = ops.category_stats(_pair_totals(spark, tables_dir, by=()))
    return stats.select("delay_category", F.col("num_flights").alias("count"))


def category_avg_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair count and mean total delay per category."""
    return ops.category_stats(_pair_totals(spark, tables_dir, by=()))


def monthly_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair count and mean total delay per month, categories together."""
    per_date = pairing.pair_totals_per_date(
        inputs.clean(spark, tables_dir), inputs.weather(spark, tables_dir))
    return per_date.groupBy("month").agg(
        F.sum("merged_rows").cast("long").alias("num_flights"),
        (F.sum("sum_delay") / F.sum("merged_rows")).alias("avg_delay"))


def daily_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: clean flights, weather rows and the merged rows they make."""
    per_date = pairing.pair_totals_per_date(
        inputs.clean(spark, tables_dir), inputs.weather(spark, tables_dir))
    return per_date.select("year", "month", "day", "flights", "weather_rows", "merged_rows")


def export_report_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the monthly pair summary as CSV with a header and read it back
    as text, the way an outside reader sees it."""
    path = path or run_dir(spark, tables_dir, "reports", "monthly_delay_stats_csv")
    export_csv(monthly_delay_stats(spark, tables_dir), path, single_file=True)
    return (spark.read.option("header", True).option("inferSchema", False).csv(path)
            .select("month", "delay_category", "num_flights", "avg_delay"))


def flight_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by category at flight grain (each departure with its own
    arrival), rows repeated per weather row of the date."""
    totals = pairing.flight_category_totals(
        inputs.clean(spark, tables_dir), inputs.weather(spark, tables_dir))
    return ops.monthly_stats(totals)


def flight_delay_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairing.flight_facts(inputs.clean(spark, tables_dir), inputs.weather(spark, tables_dir))


def year_month_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.year_month_delay_stats(inputs.clean(spark, tables_dir))


def carrier_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.carrier_delay_summary(inputs.clean(spark, tables_dir))


def origin_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.origin_delay_summary(inputs.clean(spark, tables_dir))


def hourly_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hourly_delay_profile(inputs.clean_all_columns(spark, tables_dir))


def top_delayed_routes(spark: SparkSession, tables_dir: str, min_flights: int = 50) -> DataFrame:
    return ops.top_delayed_routes(inputs.clean(spark, tables_dir), min_flights)


def monthly_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.monthly_delay_quantiles(inputs.clean(spark, tables_dir))


def approx_distinct_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_tails(inputs.flights(spark, tables_dir))


def cancellation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.cancellation_summary(inputs.flights(spark, tables_dir))


def delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.delay_histogram(inputs.clean(spark, tables_dir))


def daily_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.daily_delay_stats(inputs.clean(spark, tables_dir))


def weekday_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.weekday_delay_profile(inputs.clean(spark, tables_dir))


def delay_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.correlation_matrix(inputs.flights(spark, tables_dir))


def weather_delay_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.weather_delay_correlation(
        inputs.clean(spark, tables_dir), inputs.weather(spark, tables_dir))


def weather_daily_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.weather_daily_resolved(inputs.weather(spark, tables_dir))


def weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.weather_coverage(inputs.clean(spark, tables_dir),
                                      inputs.weather(spark, tables_dir))


def flight_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.flight_quality_report(inputs.flights(spark, tables_dir))


def duplicate_flight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_flight_report(inputs.keyed_flights(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.late_row_report(inputs.keyed_flights(spark, tables_dir))


def clean_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows with flight_id and the working columns, unchanged."""
    return inputs.clean(spark, tables_dir)


def dedupe_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each flight_id."""
    return cleaning.dedupe_flights(inputs.keyed_flights(spark, tables_dir))


def validate_flights(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Rows breaking each feed rule.

    Every row is written with the rules it breaks, to ``status=quarantine`` or
    ``status=passed``. Each part has a write of its own, since one write of both
    would first sort a task's rows by status in memory. The rule counts then come
    from the (small) quarantine part alone."""
    path = path or run_dir(spark, tables_dir, "validated")
    checked = cleaning.with_broken_rules(inputs.flights(spark, tables_dir))
    for status, part in (("quarantine", F.size("broken_rules") > 0), ("passed", F.size("broken_rules") == 0)):
        write_stage(checked.filter(part), posixpath.join(path, f"status={status}"))
    stored = spark.read.schema(cleaning.CHECKED).parquet(path)
    broken = (stored.filter(F.col("status") == "quarantine")
              .select(F.explode("broken_rules").alias("rule"))
              .groupBy("rule").agg(F.count(F.lit(1)).alias("failed_rows")))
    rules = spark.createDataFrame([(r,) for r in cleaning.VALIDATION_RULES], "rule string")
    return (rules.join(broken, "rule", "left")
            .select("rule", F.coalesce(F.col("failed_rows"), F.lit(0)).cast("long")
                    .alias("failed_rows")))


def passed_flights(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The rows a validation run passed on, unchanged."""
    path = path or run_dir(spark, tables_dir, "validated")
    stored = spark.read.schema(cleaning.CHECKED).parquet(path)
    return stored.filter(F.col("status") == "passed").drop("status", "broken_rules")


def route_delay_trend(spark: SparkSession, tables_dir: str, min_flights: int = 50) -> DataFrame:
    """Monthly mean arrival delay per route with enough flights."""
    return ops.route_delay_trend(inputs.clean(spark, tables_dir), min_flights)


def hub_delay_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest airport's monthly departure delay against all others."""
    return ops.hub_delay_comparison(inputs.clean(spark, tables_dir))


def carrier_hub_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each airline's flying touches the busiest airport."""
    return ops.carrier_hub_share(inputs.clean(spark, tables_dir))


def tail_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, routes and airlines per aircraft and month."""
    return ops.tail_utilisation(inputs.flights(spark, tables_dir))


def airport_delay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports' days with departures far later than in the four weeks before."""
    return history.airport_delay_alerts(inputs.flights(spark, tables_dir))


def delay_stats_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly delay figures as they stood at every month's end."""
    return history.delay_stats_as_known(inputs.keyed_flights(spark, tables_dir))


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late arrivals carry into an aircraft's next departure, per day."""
    return legs.delay_propagation(inputs.aircraft_legs(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections offered, cancelled and missed per airport."""
    return legs.missed_connections(inputs.aircraft_legs(spark, tables_dir))


def departure_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delay by the traffic scheduled around the departure."""
    return legs.departure_congestion(inputs.aircraft_legs(spark, tables_dir))
