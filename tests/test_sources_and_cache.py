"""Readers bind by name, the warehouse load replaces, the cache upserts."""

from __future__ import annotations

from datetime import datetime

import pytest

from punctuality import schemas
from punctuality.operators import metrics_kv as kv
from punctuality.operators import reports
from punctuality.plans import reports as jobs
from punctuality.plans import upserts
from punctuality.sources import read_flights
from tests import fixtures as fx
from tests.file_client import FileClient


def _write_csv(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_csv_binds_by_name_and_nulls_missing_tokens(spark, tmp_path):
    # Made-up feed files: same rows, columns reordered, plus an extra column.
    a, b = str(tmp_path / "a.csv"), str(tmp_path / "b.csv")
    cols = schemas.WORKING_COLUMNS
    row = ["2013", "1", "1", "517", "2", "830", "NA", "NA", "EWR", "IAH"]
    _write_csv(a, cols, [row])
    _write_csv(b, ["note"] + cols[::-1], [["x"] + row[::-1]])
    ra = read_flights(spark, a).collect()
    rb = read_flights(spark, b).collect()
    assert ra == rb
    assert ra[0].arr_delay is None and ra[0].dep_delay == 2.0 and ra[0].year == 2013
    assert ra[0].carrier is None


def test_csv_numbers_are_exact_and_unreadable_ones_stop_the_job(spark, tmp_path):
    good, bad = str(tmp_path / "good.csv"), str(tmp_path / "bad.csv")
    cols = ["flight_id", *schemas.WORKING_COLUMNS]
    row = ["9007199254740993", "2013.0", "1", "1", "517", "2.5", "830", "11", "UA", "EWR", "IAH"]
    _write_csv(good, cols, [row])
    found = read_flights(spark, good).first()
    assert (found.flight_id, found.year, found.dep_delay) == (9007199254740993, 2013, 2.5)
    _write_csv(bad, cols, [[*row[:5], "two", *row[6:]]])
    with pytest.raises(Exception, match="column dep_delay"):
        read_flights(spark, bad).collect()


def test_jobs_over_versions_need_their_key_columns(spark, tmp_path):
    fx.flights(spark, fx.WORKED_FLIGHTS).drop("flight_id").write.parquet(str(tmp_path / "flights.parquet"))
    with pytest.raises(ValueError, match="flight_id"):
        jobs.dedupe_flights(spark, str(tmp_path))


def test_missing_working_column_is_an_error(spark, tmp_path):
    path = str(tmp_path / "c.csv")
    _write_csv(path, schemas.WORKING_COLUMNS[:-1], [["2013"] * 9])
    with pytest.raises(ValueError):
        read_flights(spark, path)


def _cache(spark):
    rows = [("delay:late", "count", "5"), ("delay:late", "ttl_note", "x"),
            ("delay:cancelled", "count", "9"), ("last_update", None, "old"),
            ("route:AAA-BBB", "count", "3")]
    return spark.createDataFrame(rows, schemas.METRIC_CACHE)


def test_upsert_keeps_other_fields_and_stale_keys(spark):
    stats = spark.createDataFrame([("late", 7, 20.1234567), ("early", 2, -3.0)],
                                  "delay_category string, num_flights long, avg_delay double")
    fields = kv.category_fields(stats, {"count": "num_flights", "avg_delay": "avg_delay"})
    cache = kv.upsert_cache(_cache(spark), fields)
    cache = kv.upsert_cache(cache, kv.refresh_marker(spark, datetime(2024, 12, 30, 4, 12, 7, 318204)))
    got = {(r.key, r.field): r.value for r in cache.collect()}
    assert got[("delay:late", "count")] == "7"
    assert got[("delay:late", "avg_delay")] == "20.123457"
    assert got[("delay:late", "ttl_note")] == "x"
    assert got[("delay:cancelled", "count")] == "9"
    assert got[("last_update", None)] == "2024-12-30T04:12:07.318204"
    assert len(got) == 8


def test_empty_fact_changes_only_last_update(spark):
    empty = spark.createDataFrame([], "delay_category string, count long")
    fields = kv.category_fields(empty, {"count": "count"})
    cache = kv.upsert_cache(_cache(spark), fields)
    cache = kv.upsert_cache(cache, kv.refresh_marker(spark, datetime(2025, 1, 1)))
    before = {(r.key, r.field): r.value for r in _cache(spark).collect()}
    after = {(r.key, r.field): r.value for r in cache.collect()}
    assert {k: v for k, v in after.items() if k[0] != "last_update"} == \
           {k: v for k, v in before.items() if k[0] != "last_update"}
    stats = spark.createDataFrame([], "month int, delay_category string, avg_delay double")
    assert reports.monthly_pivot(stats).count() == 0
    assert reports.monthly_pivot(stats).columns == ["month", "early", "late", "on_time"]


def test_publish_sends_fields_then_last_update(spark, tmp_path):
    log = str(tmp_path / "calls.txt")
    rows = spark.createDataFrame([("delay:late", "count", "7"), ("delay:early", "count", "2"),
                                  ("last_update", None, "t")], schemas.METRIC_CACHE)
    kv.publish(rows.repartition(2), lambda: FileClient(log))
    lines = open(log).read().splitlines()
    assert sorted(lines[:2]) == ["hset delay:early count 2", "hset delay:late count 7"]
    assert lines[-1] == "set last_update t"


def test_applied_route_changes_leave_nothing_to_change(spark, tmp_path):
    # Made-up cache: one right entry, one outdated, two of a route no longer flown.
    flights = spark.createDataFrame(
        [(" aaa", "BBB", 0.0, 1.0), ("AAA", "bbb ", 0.0, 0.0), ("AAA", "CCC", -1.0, 1.0)],
        "origin string, dest string, dep_delay double, arr_delay double")
    entries = {("route:AAA-BBB", "count"): "2", ("route:AAA-BBB", "avg_delay"): "9.0000",
               ("route:OLD-BBB", "count"): "4", ("route:OLD-BBB", None): "x", ("other", None): "y"}

    def changes():
        cache = spark.createDataFrame([(*k, v) for k, v in entries.items()], schemas.METRIC_CACHE)
        return kv.cache_changes(cache, kv.route_fields(flights), kv.ROUTE_PREFIX)

    log = str(tmp_path / "calls.txt")
    kv.apply_changes(changes(), lambda: FileClient(log), datetime(2024, 1, 1))
    calls = [line.split(" ") for line in open(log).read().splitlines()]
    assert calls[-1] == ["set", "last_update", "2024-01-01T00:00:00.000000"]
    for call, key, *rest in calls[:-1]:
        if call == "hset":
            entries[key, rest[0]] = rest[1]
        else:
            del entries[key, rest[0] if call == "hdel" else None]
    assert entries == {("route:AAA-BBB", "count"): "2", ("route:AAA-BBB", "avg_delay"): "0.5000",
                       ("route:AAA-CCC", "count"): "1", ("route:AAA-CCC", "avg_delay"): "0.0000",
                       ("other", None): "y"}
    assert changes().isEmpty()


def test_export_round_trip_keeps_header_and_values(spark, tmp_path):
    import glob
    import math

    from punctuality.plans import reports as jobs
    from tests.conftest import data_dir
    tables = data_dir("sf0.001")
    path = str(tmp_path / "monthly_csv")
    text_rows = jobs.export_report_csv(spark, tables, path=path).collect()
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "month,delay_category,num_flights,avg_delay"
    assert sum(1 for line in lines if line.startswith("month,")) == 1
    stats = {(r.month, r.delay_category): r for r in jobs.monthly_delay_stats(spark, tables).collect()}
    assert len(text_rows) == len(stats)
    for r in text_rows:
        ref = stats[(int(r.month), r.delay_category)]
        assert int(r.num_flights) == ref.num_flights
        assert math.isclose(float(r.avg_delay), ref.avg_delay, rel_tol=1e-9)
    jobs.export_report_csv(spark, tables, path=path)
    assert len(glob.glob(f"{path}/*.csv")) == 1
