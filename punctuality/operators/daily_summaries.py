"""Delay figures for any range of dates from stored daily summaries.

A day's summary holds counts and sums, and two sketches that can be merged: one
of the day's aircraft, to estimate how many different ones flew over several
days, and one of the delays, for their quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.functions import calendar_date
from punctuality.operators.cleaning import clean_rows

# Standard error of about 0.8 % for aircraft, and 0.7 % of the rank for quantiles.
AIRCRAFT_BITS = 14
DELAY_SIZE = 400


def daily_summaries(flights: DataFrame) -> DataFrame:
    """One row per flight date with clean rows. Rows of no calendar date are left out."""
    total = F.col("dep_delay") + F.col("arr_delay")
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    return clean_rows(flights).withColumn("flight_date", date).where("flight_date is not null") \
        .groupBy("flight_date").agg(
            F.count("*").alias("flights"), F.sum(total).alias("total_delay"),
            F.hll_sketch_agg("tailnum", AIRCRAFT_BITS).alias("aircraft"),
            F.kll_sketch_agg_double(total, DELAY_SIZE).alias("delays"))


def period_figures(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Figures for each ``(first_date, last_date)`` of ``periods``, both included.

    A period without flights is left out, and one given twice comes once.
    """
    days = periods.where("first_date <= last_date").distinct() \
        .withColumn("flight_date", F.explode(F.sequence("first_date", "last_date")))
    return days.join(summaries, "flight_date").groupBy("first_date", "last_date").agg(
        F.sum("flights").alias("flights"), (F.sum("total_delay") / F.sum("flights")).alias("avg_total_delay"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft"),
        F.kll_merge_agg_double("delays").alias("delays")) \
        .select("first_date", "last_date", "flights", "avg_total_delay", "aircraft",
                *[F.kll_sketch_get_quantile_double("delays", F.lit(rank)).alias(name)
                  for name, rank in (("p50", 0.5), ("p90", 0.9))])


def month_ranges(summaries: DataFrame) -> DataFrame:
    """Every range of whole months between two months that have flights. There
    are a few per pair of months, whatever the number of flights."""
    months = summaries.select(F.trunc("flight_date", "month").alias("month")).agg(F.array_sort(F.collect_set("month")).alias("months"))
    firsts = months.select("months", F.explode("months").alias("first_date"))
    later = F.filter("months", lambda month: month >= F.col("first_date"))
    return firsts.select("first_date", F.explode(F.transform(later, F.last_day)).alias("last_date"))
