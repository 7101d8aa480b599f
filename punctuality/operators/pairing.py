"""Same-day pairing of departures with arrivals, and weather attachment.

The delay pipeline pairs every departure of a date with every arrival of the
same (year, month, day), NULL parts matching each other, and repeats each pair
once per weather row of that date (at least once). A date with n clean rows
and k weather rows gives n * n * max(k, 1) merged rows.

Two ways to compute on those pairs live here:

* ``pair_counts`` holds the merged rows as distinct rows with their number of
  ``copies``. Its size grows with the distinct delays of a date, not with the
  square of its flights. ``same_day_pairs`` writes every copy out as a row.

* ``pair_category_totals`` gives per-category pair counts and delay sums
  without building any pair. It reduces each date to a histogram of distinct
  delay values, then, per date, a running sum over arrival delays ordered by
  value answers "how many arrivals a satisfy d + a < 0, or d + a <= 15" for
  every departure delay d. Work is proportional to distinct values per date,
  not to the square of flights per date. Counts equal the literal pair
  computation for any delay values: the few value pairs whose rounded sum
  could fall on the other side of the 15-minute limit are found by an
  equi-join on narrow value buckets and checked one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality.functions import EARLY, LATE, ON_TIME, ON_TIME_LIMIT, delay_bucket
from punctuality.schemas import DATE_PARTS, MERGED_COLUMNS, WEATHER_READINGS
from punctuality.session import cut_lineage

# At most this many distinct departure delays of a date meet its arrivals in one task.
CELL_SIDE = 64
COPIES = "copies"
# Copies made of one row at a time, which bounds the memory that they take.
COPIES_AT_ONCE = 4096


def join_on_date(left: DataFrame, right: DataFrame, how: str = "inner",
                 extra_keys: list[str] | None = None) -> DataFrame:
    """Join on year, month and day with NULL parts matching each other.

    The right side's key columns are dropped from the result. Size decisions
    (broadcast or shuffle) are left to Spark, which measures them.
    """
    keys = DATE_PARTS + list(extra_keys or [])
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in keys])


def weather_rows_per_date(weather: DataFrame) -> DataFrame:
    """(year, month, day, weather_rows) for every date that has weather."""
    return weather.groupBy(*DATE_PARTS).agg(F.count(F.lit(1)).alias("weather_rows"))


def _with_weight(per_date: DataFrame, weather: DataFrame) -> DataFrame:
    """Add ``_k`` = max(weather rows of the date, 1)."""
    joined = join_on_date(per_date, weather_rows_per_date(weather), "left")
    return joined.withColumn(
        "_k", F.greatest(F.coalesce(F.col("weather_rows"), F.lit(0)), F.lit(1)).cast("long")
    ).drop("weather_rows")


def departure_status(clean: DataFrame) -> DataFrame:
    """Date, dep_delay and its bucket dep_status, one row per clean row."""
    return clean.select(*DATE_PARTS, "dep_delay",
                        delay_bucket(F.col("dep_delay")).alias("dep_status"))


def arrival_status(clean: DataFrame) -> DataFrame:
    """Date, arr_delay and its bucket arr_status, one row per clean row."""
    return clean.select(*DATE_PARTS, "arr_delay",
                        delay_bucket(F.col("arr_delay")).alias("arr_status"))


def _date_keys() -> list:
    """Non-NULL join keys equal exactly when the date parts are equal with
    NULL matching NULL: each part as (coalesce(part, 0), part IS NULL)."""
    keys = []
    for c in DATE_PARTS:
        keys += [F.coalesce(F.col(c), F.lit(0)).alias(f"_k_{c}"), F.col(c).isNull().alias(f"_z_{c}")]
    return keys


DATE_KEYS = [f"_{p}_{c}" for c in DATE_PARTS for p in ("k", "z")]
# Pair rows that one task writes, and distinct ones that one task finds.
PAIRS_PER_TASK = 4_000_000
DISTINCT_PER_TASK = 500_000


def pair_counts(clean: DataFrame, weather: DataFrame, cell_side: int = CELL_SIDE) -> DataFrame:
    """The distinct merged rows, ``schemas.MERGED_COLUMNS``, with their ``copies``.

    A departure delay that d rows of a date have meets an arrival delay that a
    rows have in d * a pairs, each once per weather row. The departure delays of
    a date are dealt over tiles of about ``cell_side``, and its arrival delays are
    copied to each tile, so a busy date is spread over many tasks.
    """
    # Few rows per date, read several times below: checkpointed so the clean rows
    # are scanned once.
    delays = cut_lineage(clean.select(*DATE_PARTS, F.inline(F.array(
        F.struct(F.lit(True).alias("_dep"), F.col("dep_delay").alias("_t")),
        F.struct(F.lit(False).alias("_dep"), F.col("arr_delay").alias("_t")))))
        .groupBy(*DATE_PARTS, "_dep", "_t").agg(F.count(F.lit(1)).alias("_n")))
    per_date = delays.groupBy(*DATE_PARTS).agg(F.count_if("_dep").alias("_deps"), F.count_if(~F.col("_dep")).alias("_arrs"))
    distinct = per_date.agg(F.sum(F.col("_deps") * F.col("_arrs"))).first()[0] or 0
    partitions = max(1, math.ceil(distinct / DISTINCT_PER_TASK))
    tiled = join_on_date(delays, per_date.select(
        *DATE_PARTS, F.ceil(F.col("_deps") / F.lit(cell_side)).cast("int").alias("_g")))
    readings = weather.groupBy(*DATE_PARTS, *WEATHER_READINGS).agg(F.count(F.lit(1)).alias("_k"))
    deps = join_on_date(tiled.filter("_dep").select(
        *DATE_PARTS, F.col("_t").alias("dep_delay"), F.col("_n").alias("_d"),
        F.pmod(F.xxhash64("_t"), F.col("_g")).cast("int").alias("_i")), readings, "left")
    arrs = tiled.filter(~F.col("_dep")).select(
        *_date_keys(), F.col("_t").alias("arr_delay"), F.col("_n").alias("_a"),
        F.explode(F.sequence(F.lit(0), F.col("_g") - 1)).alias("_i"))
    cell = [*DATE_KEYS, "_i"]
    pairs = deps.select("*", *_date_keys()).repartition(partitions, *cell).join(
        arrs.repartition(partitions, *cell), on=cell)
    total = F.col("dep_delay") + F.col("arr_delay")
    return pairs.select(
        "*", delay_bucket(F.col("dep_delay")).alias("dep_status"), delay_bucket(F.col("arr_delay")).alias("arr_status"),
        total.alias("total_delay"), delay_bucket(total).alias("delay_category"),
        (F.col("_d") * F.col("_a") * F.coalesce("_k", F.lit(1))).alias(COPIES)).select(*MERGED_COLUMNS, COPIES)


def count_copies(counted: DataFrame, copies: str = COPIES) -> int:
    return counted.agg(F.sum(copies)).first()[0] or 0


def write_out(counted: DataFrame, rows: int, copies: str = COPIES, rows_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every row of ``counted`` as often as ``copies`` says, without that column.
    ``rows`` is their number in all, which sizes the partitions: the result, not
    the input, is large."""
    columns = [c for c in counted.columns if c != copies]
    left = F.col(copies) - F.col("_from")
    return (counted.filter(F.col(copies) > 0)
            .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(copies) - 1, F.lit(COPIES_AT_ONCE).cast("long"))))
            .withColumn(copies, F.least(left, F.lit(COPIES_AT_ONCE)).cast("int"))
            .repartition(max(1, math.ceil(rows / rows_per_task)), *columns, "_from")
            .select(*columns, F.explode(F.array_repeat(F.lit(True), F.col(copies))).alias("_copy")).drop("_copy"))


def same_day_pairs(clean: DataFrame, weather: DataFrame, cell_side: int = CELL_SIDE) -> DataFrame:
    """The merged rows: each clean row's departure with each clean row's
    arrival of the same date, times that date's weather rows.

    Columns are ``schemas.MERGED_COLUMNS``."""
    rows = pair_totals_per_date(clean, weather).agg(F.sum("merged_rows")).first()[0] or 0
    return write_out(pair_counts(clean, weather, cell_side), rows)


def _contribution(category: str, count: Column, total: Column) -> Column:
    return F.struct(F.lit(category).alias("delay_category"),
                    count.cast("long").alias("_cnt"), total.cast("double").alias("_sum"))


def pair_category_totals(clean: DataFrame, weather: DataFrame,
                         by: list[str] | tuple = ("month",)) -> DataFrame:
    """Pair count and total-delay sum per ``by`` (date parts) and category.

    Returns ``by`` columns, delay_category, num_flights (long) and
    sum_delay (double), only for categories that occur. Equal to grouping
    ``same_day_pairs`` but without building pairs (see module doc).
    """
    by = list(by)
    # Each clean row adds its arrival delay a as a value (order 1), and asks
    # two questions for its departure delay d: the count and sum of arrival
    # values a < -d (order 0, placed before an equal value) and a <= 15 - d
    # (order 2, placed after it). Equal events are counted once with a
    # multiplicity, combined map-side.
    d_col, a_col = F.col("dep_delay"), F.col("arr_delay")
    null_d = F.lit(None).cast("double")
    emitted = clean.select(*DATE_PARTS, F.inline(F.array(
        F.struct(a_col.alias("_t"), F.lit(1).alias("_ord"), null_d.alias("_d")),
        F.struct((-d_col).alias("_t"), F.lit(0).alias("_ord"), d_col.alias("_d")),
        F.struct((F.lit(float(ON_TIME_LIMIT)) - d_col).alias("_t"), F.lit(2).alias("_ord"),
                 d_col.alias("_d")))))
    hist = emitted.groupBy(*DATE_PARTS, "_t", "_ord", "_d").agg(F.count(F.lit(1)).alias("_n"))
    # The histogram holds a few rows per distinct value and date; it is
    # checkpointed to the shared checkpoint folder so the branches below read
    # it rather than scanning the flights again.
    hist = cut_lineage(hist)
    is_arrival = F.col("_ord") == 1
    zero = F.lit(0).cast("long")
    events = hist.select(
        *DATE_PARTS, "_t", "_ord", "_d",
        F.when(is_arrival, F.col("_n")).otherwise(zero).alias("_an"),
        F.when(is_arrival, F.col("_n") * F.col("_t")).otherwise(F.lit(0.0)).alias("_as"),
        F.when(~is_arrival, F.col("_n")).alias("_dn"))
    whole_date = Window.partitionBy(*DATE_PARTS)
    running = (Window.partitionBy(*DATE_PARTS).orderBy("_t", "_ord")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Width of the value buckets used below: far wider than the rounding of
    # any value of the date, far narrower than the gap between distinct
    # delays.
    width = F.greatest(F.lit(1e-6), F.max(F.abs(F.col("_t"))).over(whole_date) * F.lit(2.0 ** -40))
    events = events.select(
        *DATE_PARTS, "_t", "_ord", "_d", "_dn", "_an", width.alias("_w"),
        F.sum("_an").over(running).alias("_c"), F.sum("_as").over(running).alias("_s"),
        F.sum("_an").over(whole_date).alias("_ntot"), F.sum("_as").over(whole_date).alias("_stot"))
    d, dn, c, s, n_all, s_all = (F.col(x) for x in ("_d", "_dn", "_c", "_s", "_ntot", "_stot"))
    below = [_contribution(EARLY, dn * c, dn * (d * c + s)),
             _contribution(ON_TIME, -dn * c, -dn * (d * c + s))]
    upto = [_contribution(ON_TIME, dn * c, dn * (d * c + s)),
            _contribution(LATE, dn * (n_all - c), dn * (d * (n_all - c) + (s_all - s)))]
    parts = events.filter(F.col("_ord") != 1).select(
        *DATE_PARTS,
        F.inline(F.when(F.col("_ord") == 0, F.array(*below)).otherwise(F.array(*upto))))

    # The early test a < -d equals d + a < 0 for any doubles (a rounded sum
    # keeps its sign). The on-time test a <= 15 - d can differ from
    # d + a <= 15 only when a lies within a few units in the last place of
    # 15 - d. Such candidate pairs are found by an equi-join on narrow value
    # buckets (each arrival value meets the departure thresholds in its own
    # and the two neighbouring buckets, so only near-equal values pair up),
    # and each disagreeing one is moved between on_time and late.
    arrivals = events.filter(F.col("_ord") == 1).select(
        *DATE_PARTS, F.col("_t").alias("_a"), F.col("_an").alias("_na"),
        F.floor(F.col("_t") / F.col("_w")).alias("_b"))
    thresholds = events.filter(F.col("_ord") == 2).select(
        *DATE_PARTS, "_t", "_d", "_dn",
        F.explode(F.array(*[F.floor(F.col("_t") / F.col("_w")) + i for i in (-1, 0, 1)]))
        .alias("_b"))
    near = join_on_date(thresholds, arrivals, "inner", extra_keys=["_b"])
    pair_total = F.col("_d") + F.col("_a")
    by_sum = pair_total <= F.lit(float(ON_TIME_LIMIT))
    by_threshold = F.col("_a") <= F.col("_t")
    moved = F.col("_dn") * F.col("_na")
    # +1 moves the pairs from late to on_time, -1 from on_time to late.
    step = F.when(by_sum & ~by_threshold, 1).otherwise(-1)
    fixes = near.filter(by_sum != by_threshold).select(
        *DATE_PARTS, F.inline(F.array(
            _contribution(ON_TIME, step * moved, step * moved * pair_total),
            _contribution(LATE, -step * moved, -step * moved * pair_total))))
    parts = parts.unionByName(fixes)
    per_date = parts.groupBy(*DATE_PARTS, "delay_category").agg(
        F.sum("_cnt").alias("_cnt"), F.sum("_sum").alias("_sum"))
    weighted = _with_weight(per_date, weather)
    result = weighted.groupBy(*by, "delay_category").agg(
        F.sum(F.col("_cnt") * F.col("_k")).alias("num_flights"),
        F.sum(F.col("_sum") * F.col("_k")).alias("sum_delay"))
    return result.filter(F.col("num_flights") > 0)


def pair_totals_per_date(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Per date: clean rows n, weather rows, pair rows n*n*max(k,1) and the sum
    of total_delay over those pairs, k * n * (sum dep_delay + sum arr_delay)."""
    per_date = clean.groupBy(*DATE_PARTS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("dep_delay").alias("_sd"), F.sum("arr_delay").alias("_sa"))
    joined = join_on_date(per_date, weather_rows_per_date(weather), "left")
    k = F.greatest(F.coalesce(F.col("weather_rows"), F.lit(0)), F.lit(1))
    n = F.col("flights")
    return joined.select(
        *DATE_PARTS, "flights",
        F.coalesce(F.col("weather_rows"), F.lit(0)).cast("long").alias("weather_rows"),
        (n * n * k).cast("long").alias("merged_rows"),
        (k * n * (F.col("_sd") + F.col("_sa"))).alias("sum_delay"))


def flight_facts(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Each clean flight with its own departure and arrival, its date's
    weather (a row per weather row; NULL readings when none), total delay
    and category."""
    total = F.col("dep_delay") + F.col("arr_delay")
    rows = clean.select(
        "flight_id", *DATE_PARTS, "dep_delay",
        delay_bucket(F.col("dep_delay")).alias("dep_status"), "arr_delay",
        delay_bucket(F.col("arr_delay")).alias("arr_status"))
    joined = join_on_date(rows, weather.select(*DATE_PARTS, *WEATHER_READINGS), "left")
    return joined.select(
        "flight_id", *DATE_PARTS, "dep_delay", "dep_status", "arr_delay", "arr_status",
        *WEATHER_READINGS, total.alias("total_delay"), delay_bucket(total).alias("delay_category"))


def flight_category_totals(clean: DataFrame, weather: DataFrame,
                           by: list[str] | tuple = ("month",)) -> DataFrame:
    """Per ``by`` and category of each row's own total delay: rows counted
    once per weather row of the date (at least once) and their delay sum.

    Rows are reduced per date first, so the weather join sees a few rows per
    date rather than every flight."""
    total = F.col("dep_delay") + F.col("arr_delay")
    per_date = (clean.withColumn("delay_category", delay_bucket(total))
                .groupBy(*DATE_PARTS, "delay_category")
                .agg(F.count(F.lit(1)).alias("_cnt"), F.sum(total).alias("_sum")))
    weighted = _with_weight(per_date, weather)
    return weighted.groupBy(*by, "delay_category").agg(
        F.sum(F.col("_cnt") * F.col("_k")).alias("num_flights"),
        F.sum(F.col("_sum") * F.col("_k")).alias("sum_delay"))
