"""Laws of the jobs whose exact output is open: samples, approximations,
models and publishes. Run on the smallest folder and on the odd one."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from punctuality.operators.model import load_model
from punctuality.operators.sampling import sample_size
from punctuality.plans import cache, daily_run, modeling, reports
from punctuality.plans.runs import run_dir
from punctuality.session import path_exists
from tests.compare import duckdb_rows
from tests.conftest import data_dir
from tests.file_client import FileClient

CLEAN = """
    SELECT * FROM flights
    WHERE dep_delay IS NOT NULL AND NOT isnan(dep_delay)
      AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
"""

FOLDERS = ["sf0.001", "odd"]


def _clean_count(tables):
    return duckdb_rows(tables, f"SELECT count(*) FROM ({CLEAN})")[1][0][0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tails_within_five_percent(spark, folder):
    tables = data_dir(folder)
    _, exact = duckdb_rows(tables, """
        SELECT upper(trim(carrier)), month, count(DISTINCT tailnum) FROM flights GROUP BY ALL""")
    exact = {(c, m): n for c, m, n in exact}
    got = {(r.carrier, r.month): r.tails for r in reports.approx_distinct_tails(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= math.ceil(0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, folder):
    tables = data_dir(folder)
    _, values = duckdb_rows(tables, f"SELECT month, dep_delay + arr_delay FROM ({CLEAN})")
    by_month = {}
    for m, t in values:
        by_month.setdefault(m, []).append(t)
    for r in reports.monthly_delay_quantiles(spark, tables).collect():
        vals = sorted(by_month[r.month])
        assert r.flights == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * len(vals)
            slack = 0.01 * len(vals) + 1
            assert lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_is_exact_and_complete(spark, folder):
    tables = data_dir(folder)
    n = _clean_count(tables)
    split = modeling.split_train_test(spark, tables)
    assert split.count() == n
    assert split.filter(F.col("is_test")).count() == sample_size(n, 0.2, "ceil")


def test_model_jobs_follow_their_laws(spark):
    tables = data_dir("sf0.001")
    report = {r.row: r for r in modeling.train_delay_model(spark, tables).collect()}
    classes = [k for k in report if k in ("0", "1", "2")]
    n_test = report["accuracy"].support
    assert sum(report[c].support for c in classes) == n_test
    assert report["accuracy"].f1 >= 0.9
    hist = modeling.prediction_probability_histogram(spark, tables).collect()
    assert len(hist) == 30
    for c in range(3):
        assert sum(r.rows for r in hist if r["class"] == c) == n_test
    coef = modeling.model_feature_importance(spark, tables).collect()
    assert len(coef) == 9
    for feature in ("month", "dep_delay", "arr_delay"):
        values = [r.coefficient for r in coef if r.feature == feature]
        assert abs(sum(values)) <= 1e-3 * max(abs(v) for v in values) + 1e-9
        assert len({r.mean_abs for r in coef if r.feature == feature}) == 1
    scored = modeling.score_flights(spark, tables)
    rows = scored.collect()
    assert len(rows) == _clean_count(tables)
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in rows)
    labels = reports.clean_flights(spark, tables).select(
        "flight_id", (F.col("dep_delay") + F.col("arr_delay")).alias("t"))
    agree = scored.join(labels.dropDuplicates(["flight_id"]), "flight_id").select(
        F.avg((F.col("prediction") == F.when(F.col("t") < 0, 0).when(F.col("t") <= 15, 1)
               .otherwise(2)).cast("double"))).collect()[0][0]
    assert agree >= 0.9


def test_arrival_forecast_beats_the_majority_class(spark):
    tables = data_dir("sf0.01")
    report = {r.row: r for r in modeling.predict_arrival_category(spark, tables).collect()}
    classes = [k for k in report if k in ("0", "1", "2")]
    n_test = report["accuracy"].support
    assert sum(report[c].support for c in classes) == n_test
    majority = max(report[c].support for c in classes) / n_test
    assert report["accuracy"].f1 > majority


def test_publish_changes_only_delay_counts_and_last_update(spark):
    tables = data_dir("sf0.001")
    before = {(k, f): v for k, f, v in
              duckdb_rows(tables, "SELECT key, field, value FROM metric_cache")[1]}
    after = {(r.key, r.field): r.value for r in cache.publish_delay_counts(spark, tables).collect()}
    changed = {k for k in after if before.get(k) != after[k]}
    assert all(k == ("last_update", None) or (k[0].startswith("delay:") and k[1] == "count")
               for k in changed)
    assert set(before) <= set(after)


def test_daily_run_leaves_all_outputs_also_after_a_stop(spark, tmp_path):
    tables, day, log = data_dir("sf0.001"), date(2025, 1, 1), tmp_path / "calls.txt"
    root = run_dir(spark, tables, "daily", day.isoformat())

    def no_store():
        raise ConnectionError("no store")

    with pytest.raises(Exception, match="no store"):
        daily_run.daily_delay_run(spark, tables, run_date=day, client_factory=no_store)
    assert path_exists(spark, f"{root}/staging")

    rows = {r.stage: r.rows for r in daily_run.daily_delay_run(
        spark, tables, run_date=day, client_factory=lambda: FileClient(str(log))).collect()}
    assert rows["clean"] == _clean_count(tables)
    assert rows["sampled"] == sample_size(rows["clean"], 0.1)
    assert rows["loaded"] == sample_size(rows["merged"], 0.1)
    assert rows["report"] <= 36 and rows["published"] <= 3
    assert not path_exists(spark, f"{root}/staging")

    report = spark.read.parquet(f"{root}/reports/monthly_stats")
    assert report.agg(F.sum("num_flights")).first()[0] == rows["loaded"]
    pivot = spark.read.parquet(f"{root}/reports/monthly_pivot")
    assert pivot.count() == report.select("month").distinct().count()
    assert spark.read.parquet(f"{root}/reports/classification_report").count() > 0
    assert load_model(f"{root}/models/delay_classifier").stages

    calls = log.read_text().splitlines()
    assert len(calls) == rows["published"] + 1 and calls[-1].startswith("set last_update ")
    stored = {(r.key, r.field): r.value for r in spark.read.parquet(f"{root}/cache").collect()}
    for _, key, field, value in map(str.split, calls[:-1]):
        assert stored[key, field] == value
