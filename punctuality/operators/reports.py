"""Report tables: monthly summaries, pivots and flight-grain profiles.

All are single hash aggregations (partial per task, final after one shuffle
on the group key), so hot groups such as the hub airport are combined
map-side before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions import (DELAY_CATEGORIES, EARLY, LATE, ON_TIME,
                                   calendar_date, clock_hour, delay_bucket,
                                   normalize_code)
from punctuality.schemas import DATE_PARTS

PIVOT_COLUMNS = sorted(DELAY_CATEGORIES)  # early, late, on_time


def _total() -> F.Column:
    return F.col("dep_delay") + F.col("arr_delay")


def _share(condition) -> F.Column:
    return F.avg(F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0)))


def monthly_stats(totals: DataFrame) -> DataFrame:
    """month, delay_category, num_flights, avg_delay from category totals,
    ordered by month (NULL last), then category."""
    return (totals.select(
        F.col("month").cast("int").alias("month"), "delay_category",
        F.col("num_flights").cast("long").alias("num_flights"),
        (F.col("sum_delay") / F.col("num_flights")).alias("avg_delay"))
        .orderBy(F.asc_nulls_last("month"), "delay_category"))


def monthly_pivot(stats: DataFrame) -> DataFrame:
    """One row per month, a column per category (early, late, on_time) of
    avg_delay; NULL where a month lacks the category. Always three columns."""
    return (stats.groupBy("month").pivot("delay_category", PIVOT_COLUMNS)
            .agg(F.first("avg_delay"))
            .select("month", *[F.col(c).cast("double").alias(c) for c in PIVOT_COLUMNS]))


def category_stats(totals: DataFrame) -> DataFrame:
    """delay_category, num_flights, avg_delay over all groups."""
    return totals.groupBy("delay_category").agg(
        F.sum("num_flights").cast("long").alias("num_flights"),
        (F.sum("sum_delay") / F.sum("num_flights")).alias("avg_delay"))


def carrier_delay_summary(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(normalize_code(F.col("carrier")).alias("carrier"), "month")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("dep_delay").alias("avg_dep_delay"),
                 F.avg("arr_delay").alias("avg_arr_delay"),
                 _share(delay_bucket(_total()) == LATE).alias("late_share")))


def origin_delay_summary(clean: DataFrame) -> DataFrame:
    """Per origin: flights, mean dep_delay, share departing over 15 late and
    the number of distinct destinations. Rows are first reduced per
    (origin, dest), so the distinct count needs no second pass over flights."""
    routes = (clean.groupBy(normalize_code(F.col("origin")).alias("origin"),
                            normalize_code(F.col("dest")).alias("dest"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("s"),
                   F.sum(F.when(F.col("dep_delay") > 15, 1).otherwise(0)).alias("late")))
    return routes.groupBy("origin").agg(
        F.sum("n").alias("flights"),
        (F.sum("s") / F.sum("n")).alias("avg_dep_delay"),
        (F.sum("late") / F.sum("n")).alias("p_late_departure"),
        F.count("dest").alias("routes"))


def hourly_delay_profile(clean: DataFrame) -> DataFrame:
    return (clean.groupBy(clock_hour(F.col("sched_dep_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("dep_delay").alias("avg_dep_delay"),
                 _share(F.col("dep_delay") > 15).alias("late_share")))


def top_delayed_routes(clean: DataFrame, min_flights: int = 50, top: int = 20) -> DataFrame:
    """The ``top`` routes with the highest mean arr_delay among routes with at
    least ``min_flights`` rows; ties by origin then dest. The top-k is taken
    per task and merged, never by sorting all routes in one place."""
    routes = (clean.groupBy(normalize_code(F.col("origin")).alias("origin"),
                            normalize_code(F.col("dest")).alias("dest"))
              .agg(F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("avg_arr_delay"))
              .filter(F.col("flights") >= min_flights))
    order = [F.desc("avg_arr_delay"), F.asc("origin"), F.asc("dest")]
    best = routes.orderBy(*order).limit(top)
    # The ranking window sees only the ``top`` rows kept above.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "origin", "dest", "flights", "avg_arr_delay")


def monthly_delay_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of total delay per month (rank error at most
    about flights / accuracy), with an exact row count."""
    q = F.percentile_approx(_total(), [0.5, 0.9, 0.99], accuracy)
    return (clean.groupBy("month").agg(F.count(F.lit(1)).alias("flights"), q.alias("q"))
            .select("month", "flights", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_tails(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tail numbers per carrier and month.

    At rsd 0.01 the 95% error bound is about 2%, inside a 5% allowance."""
    return (flights.groupBy(normalize_code(F.col("carrier")).alias("carrier"), "month")
            .agg(F.approx_count_distinct("tailnum", rsd).alias("tails")))


def cancellation_summary(flights: DataFrame) -> DataFrame:
    cancelled = F.col("dep_delay").isNull() & F.col("dep_time").isNull()
    diverted = ~cancelled & F.col("arr_delay").isNull() & F.col("arr_time").isNull()
    return (flights.groupBy(normalize_code(F.col("carrier")).alias("carrier"), "month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(cancelled.cast("long")).alias("cancelled"),
                 F.sum(diverted.cast("long")).alias("diverted")))


def delay_histogram(clean: DataFrame, width: float = 15.0) -> DataFrame:
    bin_start = (F.floor(_total() / F.lit(width)) * F.lit(width)).cast("double")
    return clean.groupBy(bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("flights"))


def daily_delay_stats(clean: DataFrame) -> DataFrame:
    bucket = delay_bucket(_total())
    return clean.groupBy(*DATE_PARTS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(_total()).alias("avg_total_delay"),
        _share(bucket == EARLY).alias("early_share"),
        _share(bucket == ON_TIME).alias("on_time_share"),
        _share(bucket == LATE).alias("late_share"))


def weekday_delay_profile(clean: DataFrame) -> DataFrame:
    """Monday 1 to Sunday 7; rows without a calendar date are left out."""
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    return (clean.withColumn("_date", date).filter(F.col("_date").isNotNull())
            .groupBy((F.weekday("_date") + 1).cast("int").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("dep_delay").alias("avg_dep_delay"),
                 F.avg("arr_delay").alias("avg_arr_delay")))


def year_month_delay_stats(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("year", "month", delay_bucket(_total()).alias("delay_category"))
            .agg(F.count(F.lit(1)).alias("num_flights"), F.avg(_total()).alias("avg_delay")))


def route_delay_trend(clean: DataFrame, min_flights: int = 50) -> DataFrame:
    """Monthly flights and mean arrival delay per route (codes normalised),
    for routes with at least ``min_flights`` clean rows over all months.

    Rows are reduced per (route, month) first; the qualifying filter then
    works on those small totals, so no flight-level data moves twice."""
    per_month = (clean.groupBy(normalize_code(F.col("origin")).alias("origin"),
                               normalize_code(F.col("dest")).alias("dest"), "month")
                 .agg(F.count(F.lit(1)).alias("flights"), F.sum("arr_delay").alias("_s")))
    route = Window.partitionBy("origin", "dest")
    return (per_month.withColumn("_total", F.sum("flights").over(route))
            .filter(F.col("_total") >= min_flights)
            .select("origin", "dest", "month", "flights",
                    (F.col("_s") / F.col("flights")).alias("avg_arr_delay")))


def hub_delay_comparison(clean: DataFrame) -> DataFrame:
    """Per month: the busiest origin's flights and mean departure delay next
    to those of all other origins. The hub is found from the data (most clean
    rows; ties to the smaller code)."""
    origin = normalize_code(F.col("origin"))
    per = (clean.groupBy(origin.alias("origin"), "month")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("s")))
    hub = (per.groupBy("origin").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), F.asc("origin")).limit(1)
           .select(F.col("origin").alias("hub")))
    tagged = per.join(hub, per["origin"] == hub["hub"], "left")
    is_hub = F.col("hub").isNotNull()
    return tagged.groupBy("month").agg(
        F.first(F.when(is_hub, F.col("hub")), ignorenulls=True).alias("hub"),
        F.sum(F.when(is_hub, F.col("n")).otherwise(0)).alias("hub_flights"),
        F.try_divide(F.sum(F.when(is_hub, F.col("s"))), F.sum(F.when(is_hub, F.col("n"))))
        .alias("hub_avg_dep_delay"),
        F.sum(F.when(~is_hub, F.col("n")).otherwise(0)).alias("other_flights"),
        F.try_divide(F.sum(F.when(~is_hub, F.col("s"))), F.sum(F.when(~is_hub, F.col("n"))))
        .alias("other_avg_dep_delay"))


def _busiest_airport(clean: DataFrame) -> DataFrame:
    """One row, ``hub``: the airport in most clean rows as origin or
    destination (ties to the smaller code)."""
    ends = clean.select(F.inline(F.array(
        F.struct(normalize_code(F.col("origin")).alias("airport")),
        F.struct(normalize_code(F.col("dest")).alias("airport")))))
    return (ends.groupBy("airport").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("airport")).limit(1)
            .select(F.col("airport").alias("hub")))


def carrier_hub_share(clean: DataFrame) -> DataFrame:
    """Per carrier: flights, the share touching the busiest airport (as
    origin or destination), and mean arrival delay on and off the hub.

    The hub is one value, found by a top-1 over airports and used as a
    literal, so the tagging stays a plain projection."""
    rows = clean.select(normalize_code(F.col("carrier")).alias("carrier"),
                        normalize_code(F.col("origin")).alias("origin"),
                        normalize_code(F.col("dest")).alias("dest"), "arr_delay")
    per = (rows.groupBy("carrier", "origin", "dest")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("arr_delay").alias("s")))
    found = _busiest_airport(clean).collect()
    hub = F.lit(found[0]["hub"] if found else None)
    on = F.coalesce((F.col("origin") == hub) | (F.col("dest") == hub), F.lit(False))
    return per.groupBy("carrier").agg(
        F.sum("n").alias("flights"),
        (F.sum(F.when(on, F.col("n")).otherwise(0)) / F.sum("n")).alias("hub_share"),
        F.try_divide(F.sum(F.when(on, F.col("s"))), F.sum(F.when(on, F.col("n"))))
        .alias("hub_avg_arr_delay"),
        F.try_divide(F.sum(F.when(~on, F.col("s"))), F.sum(F.when(~on, F.col("n"))))
        .alias("other_avg_arr_delay"))


def tail_utilisation(flights: DataFrame) -> DataFrame:
    """Per aircraft (non-NULL tailnum, compared exactly) and month: delivered
    flights (distinct flight_id), distinct routes and airlines flown."""
    rows = flights.filter(F.col("tailnum").isNotNull()).select(
        "tailnum", "month", "flight_id",
        normalize_code(F.col("origin")).alias("origin"),
        normalize_code(F.col("dest")).alias("dest"),
        normalize_code(F.col("carrier")).alias("carrier"))
    return rows.groupBy("tailnum", "month").agg(
        F.countDistinct("flight_id").alias("flights"),
        F.countDistinct("origin", "dest").alias("routes"),
        F.countDistinct("carrier").alias("carriers"))
