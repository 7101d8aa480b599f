"""Delay figures over time: as they were known, and against the weeks before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions import calendar_date, load_date, normalize_code
from punctuality.operators.cleaning import clean_rows, latest_version_key


def delay_stats_as_known(flights: DataFrame) -> DataFrame:
    """Each month's flights and mean total delay as they stood at every month's end.

    A flight's latest version of a delivery month holds until the next month
    that delivers the flight. Versions are summed by the months between which
    they hold before they are repeated for each snapshot, so the work does not
    grow with the number of snapshots times flights. The list of snapshots has
    one entry per calendar month.
    """
    as_of = F.add_months(F.trunc(load_date(F.col("loaded_at")), "month"), 1).alias("as_of")
    version = F.struct(*latest_version_key(), "year", "month", "dep_delay", "arr_delay")
    versions = flights.groupBy("flight_id", as_of).agg(F.max(version).alias("v")) \
        .withColumn("until", F.lead("as_of").over(Window.partitionBy("flight_id").orderBy("as_of")))
    held = clean_rows(versions.select("as_of", "until", "v.*")) \
        .groupBy(F.col("as_of").alias("since"), "until", "year", "month") \
        .agg(F.count("*").alias("flights"), F.sum(F.col("dep_delay") + F.col("arr_delay")).alias("total"))
    snapshots = F.array(*[F.lit(row[0]) for row in flights.select(as_of).distinct().collect()]).cast("array<date>")
    seen_by = F.filter(snapshots, lambda s: (s >= F.col("since")) & (F.col("until").isNull() | (s < F.col("until"))))
    return held.select(F.explode(seen_by).alias("as_of"), "year", "month", "flights", "total") \
        .groupBy("as_of", "year", "month") \
        .agg(F.sum("flights").alias("flights"), (F.sum("total") / F.sum("flights")).alias("avg_total_delay"))


def airport_delay_alerts(flights: DataFrame, days: int = 28, least_days: int = 7, deviations: float = 3.0) -> DataFrame:
    """Days on which an airport's departures ran far later than in the weeks before.

    Flights are summed per airport and date first; the windows then hold one
    row per day.
    """
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    daily = clean_rows(flights).groupBy(normalize_code(F.col("origin")).alias("origin"), date.alias("flight_date")) \
        .agg(F.count("*").alias("flights"), F.avg("dep_delay").alias("avg_dep_delay")).where("flight_date is not null")
    before = Window.partitionBy("origin").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    usual = F.when(F.col("baseline_days") >= least_days, F.avg("avg_dep_delay").over(before))
    limit = F.col("baseline_delay") + deviations * F.stddev_pop("avg_dep_delay").over(before)
    return daily.withColumn("baseline_days", F.count("*").over(before)).withColumn("baseline_delay", usual) \
        .withColumn("alert", F.coalesce(F.col("avg_dep_delay") > limit, F.lit(False)))
