"""Property tests on generated inputs (kept to a few examples: each runs
Spark jobs)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from punctuality.operators import pairing
from punctuality.operators.cleaning import clean_flights
from punctuality.operators.sampling import exact_flag, exact_sample, sample_size
from tests import fixtures as fx

SPARK_SETTINGS = settings(max_examples=6, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])


@given(st.integers(min_value=0, max_value=10**7),
       st.sampled_from([0.1, 0.2, 0.5, 0.05]))
def test_sample_size_is_a_rounding_of_the_fraction(n, fraction):
    k = sample_size(n, fraction)
    assert 0 <= k <= n and abs(k - fraction * n) <= 0.5
    up = sample_size(n, fraction, "ceil")
    assert up >= fraction * n - 1e-9 and up - fraction * n < 1


@SPARK_SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=40), min_size=0, max_size=300))
def test_samples_are_exact_and_never_repeat_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r.v for r in exact_sample(df, 0.1, 42, "ingest").collect()]
    assert len(got) == sample_size(len(values), 0.1)
    for v in set(got):
        assert got.count(v) <= values.count(v)
    flagged = exact_flag(df, 0.2, 42, "split", "is_test", rounding="ceil")
    assert flagged.filter(F.col("is_test")).count() == sample_size(len(values), 0.2, "ceil")
    assert flagged.count() == len(values)


delay = st.one_of(st.integers(min_value=-30, max_value=45).map(float),
                  st.sampled_from([-0.5, 0.5, 7.25, 15.0, 14.5, 15.5]))
row = st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, 2, None]), delay, delay)


@SPARK_SETTINGS
@given(st.lists(row, min_size=1, max_size=60),
       st.lists(st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, 2])), max_size=4))
def test_pair_totals_equal_a_literal_pair_join(spark, rows, weather_days):
    clean = clean_flights(fx.flights(
        spark, [(i, 2013, m, d, dep, arr) for i, (m, d, dep, arr) in enumerate(rows)]))
    weather = fx.weather(spark, [(2013, m, d) for m, d in weather_days])
    fast = {(r.month, r.delay_category): (r.num_flights, r.sum_delay)
            for r in pairing.pair_category_totals(clean, weather, by=["month"]).collect()}
    brute = {(r.month, r.delay_category): (r.n, r.s) for r in
             pairing.same_day_pairs(clean, weather).groupBy("month", "delay_category")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_delay").alias("s")).collect()}
    assert set(fast) == set(brute)
    for key, (n, s) in brute.items():
        assert fast[key][0] == n
        assert abs(fast[key][1] - s) <= 1e-9 * max(1.0, abs(s))
