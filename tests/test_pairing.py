"""The worked pairing example and properties of the cumulative method."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from punctuality.operators import pairing, reports
from punctuality.operators.cleaning import clean_flights
from tests import fixtures as fx


def _clean(spark, rows):
    return clean_flights(fx.flights(spark, rows))


def test_worked_example_pairs_and_monthly_stats(spark):
    clean = _clean(spark, fx.WORKED_FLIGHTS)
    weather = fx.weather(spark, fx.WORKED_WEATHER)
    assert clean.count() == 6
    pairs = pairing.same_day_pairs(clean, weather)
    assert pairs.count() == 12
    assert pairs.filter(F.col("temp_c").isNull()).count() == 1
    stats = reports.monthly_stats(pairing.pair_category_totals(clean, weather))
    got = [(r.month, r.delay_category, r.num_flights, round(r.avg_delay, 6)) for r in stats.collect()]
    assert got == [(1, "early", 4, -8.0), (1, "late", 1, 31.0), (1, "on_time", 5, 12.2),
                   (2, "late", 1, 20.0), (2, "on_time", 1, 0.0)]
    pivot = {r.month: r for r in reports.monthly_pivot(stats).collect()}
    assert pivot[2].early is None and pivot[1].on_time == 12.2
    counts = {r.delay_category: r.num_flights for r in reports.category_stats(
        pairing.pair_category_totals(clean, weather, by=())).collect()}
    assert counts == {"early": 4, "on_time": 6, "late": 2}
    own = {r.delay_category: r.num_flights for r in
           pairing.flight_category_totals(clean, weather, by=()).collect()}
    assert own == {"early": 1, "on_time": 4, "late": 1}


def test_null_day_matches_null_day(spark):
    clean = _clean(spark, [(1, 2013, 1, None, 1.0, 2.0), (2, 2013, 1, None, 3.0, 4.0)])
    weather = fx.weather(spark, [(2013, 1, 1)])
    assert pairing.same_day_pairs(clean, weather).count() == 4
    total = pairing.pair_category_totals(clean, weather, by=()).agg(F.sum("num_flights")).collect()[0][0]
    assert total == 4


def test_repeated_weather_multiplies_pairs(spark):
    clean = _clean(spark, fx.WORKED_FLIGHTS)
    weather = fx.weather(spark, fx.WORKED_WEATHER + [(2013, 1, 1)])
    assert pairing.same_day_pairs(clean, weather).count() == 21
    total = pairing.pair_category_totals(clean, weather, by=()).agg(F.sum("num_flights")).collect()[0][0]
    assert total == 21


def test_grid_tiles_give_the_same_pairs(spark):
    rng = random.Random(7)
    rows = [(i, 2013, 1, rng.choice([1, 2, None]), float(rng.randint(-30, 60)),
             float(rng.randint(-30, 60))) for i in range(120)]
    clean = _clean(spark, rows)
    weather = fx.weather(spark, [(2013, 1, 1), (2013, 1, 1), (2013, 1, 2)])
    one_cell = pairing.same_day_pairs(clean, weather, cell_side=10_000)
    tiled = pairing.same_day_pairs(clean, weather, cell_side=7)
    assert sorted(map(tuple, one_cell.collect()), key=str) == sorted(map(tuple, tiled.collect()), key=str)


def test_cumulative_totals_equal_brute_force(spark):
    rng = random.Random(11)
    rows = [(i, 2013, rng.choice([1, 2]), rng.choice([1, 2, 3, None]),
             float(rng.randint(-40, 40)), float(rng.randint(-40, 40))) for i in range(300)]
    clean = _clean(spark, rows)
    weather = fx.weather(spark, [(2013, 1, 1), (2013, 1, 1), (2013, 2, 3)])
    fast = pairing.pair_category_totals(clean, weather, by=["month"])
    brute = (pairing.same_day_pairs(clean, weather)
             .groupBy("month", "delay_category")
             .agg(F.count(F.lit(1)).alias("num_flights"), F.sum("total_delay").alias("sum_delay")))

    def rows(df):
        return sorted((r.month, r.delay_category, r.num_flights, r.sum_delay) for r in df.collect())

    assert rows(fast) == rows(brute)


def test_fractional_delays_fall_back_to_exact_pairs(spark):
    rng = random.Random(5)
    rows = [(i, 2013, 1, rng.choice([1, 2, None]),
             rng.choice([-0.5, 0.25, 7.5, 14.75, 15.0, 0.1, 0.2, -15.1]),
             rng.choice([0.3, 0.7, -0.25, 0.0, 14.9, 1e-9])) for i in range(80)]
    rows += [(100 + i, 2013, 1, 9, float(i % 7 - 3), float(i % 11)) for i in range(30)]
    clean = _clean(spark, rows)
    weather = fx.weather(spark, [(2013, 1, 1), (2013, 1, 9)])
    fast = {(r.delay_category): (r.num_flights, r.sum_delay)
            for r in pairing.pair_category_totals(clean, weather, by=()).collect()}
    brute = {(r.delay_category): (r.n, r.s) for r in
             pairing.same_day_pairs(clean, weather).groupBy("delay_category")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_delay").alias("s")).collect()}
    assert set(fast) == set(brute)
    for k in fast:
        assert fast[k][0] == brute[k][0]
        assert abs(fast[k][1] - brute[k][1]) <= 1e-9 * max(1.0, abs(brute[k][1]))


def test_rounded_sums_at_the_limit_follow_the_literal_sum(spark):
    # Made-up delays whose floating sum lands on the other side of 15 than
    # the comparison a <= 15 - d: 14.3 + 0.7 == 15.0 but 0.7 > 15 - 14.3,
    # and -14.6 + 29.6 > 15 although 29.6 <= 15 + 14.6.
    rows = [(1, 2013, 1, 1, 14.3, 0.7), (2, 2013, 1, 1, -14.6, 29.6),
            (3, 2013, 1, 1, 6.37, 8.63), (4, 2013, 1, 2, 14.49, 0.51)]
    clean = _clean(spark, rows)
    weather = fx.weather(spark, [(2013, 1, 1)])
    fast = {r.delay_category: (r.num_flights, r.sum_delay)
            for r in pairing.pair_category_totals(clean, weather, by=()).collect()}
    brute = {r.delay_category: (r.n, r.s) for r in
             pairing.same_day_pairs(clean, weather).groupBy("delay_category")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_delay").alias("s")).collect()}
    assert {k: v[0] for k, v in fast.items()} == {k: v[0] for k, v in brute.items()}
    for k in brute:
        assert abs(fast[k][1] - brute[k][1]) <= 1e-9 * max(1.0, abs(brute[k][1]))
