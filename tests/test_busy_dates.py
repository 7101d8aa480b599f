"""Jobs over same-day pairs keep their work small where many flights share a date."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from punctuality.operators import pairing
from punctuality.operators.sampling import draw_copies
from punctuality.plans import cache, daily_run, modeling
from punctuality.plans.runs import run_dir
from tests import fixtures as fx

FLIGHTS = 3000


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    # Made-up flights of one date, with ten departure and ten arrival delays.
    folder = str(tmp_path_factory.mktemp("busy"))
    rows = [(i, 2013, 1, 1, float(i % 10 * 5 - 20), float(i // 10 % 10 * 5 - 20)) for i in range(FLIGHTS)]
    fx.flights(spark, rows).write.parquet(f"{folder}/flights.parquet")
    fx.weather(spark, [(2013, 1, 1), (2013, 1, 1)]).write.parquet(f"{folder}/weather.parquet")
    spark.createDataFrame([("a", "b", "1")], "key string, field string, value string") \
        .write.parquet(f"{folder}/metric_cache.parquet")
    return folder


@pytest.mark.parametrize("job", [
    modeling.train_delay_model,
    modeling.model_feature_importance,
    modeling.score_flights,
    modeling.prediction_probability_histogram,
    cache.publish_delay_counts,
])
def test_stage_of_pairs_grows_with_distinct_delays(spark, busy, job):
    job(spark, busy).collect()
    merged = spark.read.parquet(run_dir(spark, busy, "stages", "merged"))
    assert merged.count() <= 10 * 10 * 2
    assert pairing.count_copies(merged) == 2 * (FLIGHTS // 10) ** 2


def test_daily_run_stages_few_rows(spark, busy):
    def no_store():
        raise ConnectionError("no store")

    # The run stops at the publish, so its staging folder is still there.
    with pytest.raises(Exception, match="no store"):
        daily_run.daily_delay_run(spark, busy, run_date=date(2025, 1, 1), client_factory=no_store)
    merged = spark.read.parquet(run_dir(spark, busy, "daily", "2025-01-01", "staging", "merged"))
    assert merged.count() <= 10 * 10 * 2
    assert spark.read.parquet(run_dir(spark, busy, "daily", "2025-01-01", "warehouse", "fact_flights")).count() <= 10 * 10 * 2


def test_drawn_copies_are_exact_and_even(spark):
    counted = spark.range(1000).select("id", (F.col("id") % 7 + 1).alias("copies"))
    drawn, n, k = draw_copies(counted, "copies", 0.1, 42, "fact")
    rows = drawn.collect()
    assert len(rows) == 1000 and n == sum(r.copies for r in rows)
    assert sum(r.drawn for r in rows) == k == round(0.1 * n)
    assert all(0 <= r.drawn <= r.copies for r in rows)
    single = [r.id for r in draw_copies(counted.withColumn("copies", F.lit(1)), "copies", 0.1, 42, "fact")[0].collect() if r.drawn]
    assert len(single) == 100 and 300 < sum(single) / 100 < 700
