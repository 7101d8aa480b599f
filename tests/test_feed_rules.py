"""Validation rules, the current version of a flight and the upsert table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from punctuality.operators.cleaning import dedupe_flights, with_broken_rules
from punctuality.operators.upsert import CurrentFlights
from punctuality.plans import reports
from tests import fixtures as fx

NAN = float("nan")


def test_validation_counts_each_rule(spark, tmp_path):
    rows = [
        (1, 2023, 2, 30, 5.0, 5.0),      # bad_date
        (2, 2023, 1, None, NAN, 5.0),    # bad_date, missing_delay
        (3, 2023, 1, 5, 9999.0, 1.0),    # delay_range
        (4, 2023, 1, 5, -5.0, 3.0),      # passes
    ]
    fx.flights(spark, rows).write.parquet(str(tmp_path / "flights.parquet"))
    out = str(tmp_path / "validated")
    got = {r.rule: r.failed_rows for r in reports.validate_flights(spark, str(tmp_path), out).collect()}
    assert got == {"missing_delay": 1, "bad_date": 2, "bad_clock": 0, "delay_range": 1, "bad_code": 0}
    assert [r.flight_id for r in reports.passed_flights(spark, str(tmp_path), out).collect()] == [4]
    rules = {r.flight_id: set(r.broken_rules) for r in with_broken_rules(fx.flights(spark, rows)).collect()}
    assert rules[2] == {"bad_date", "missing_delay"}


def test_validation_of_an_empty_feed(spark, tmp_path):
    fx.flights(spark, []).write.parquet(str(tmp_path / "flights.parquet"))
    found = reports.validate_flights(spark, str(tmp_path), str(tmp_path / "validated")).collect()
    assert len(found) == 5 and {r.failed_rows for r in found} == {0}


def test_upsert_takes_later_rows_of_a_committed_date(spark, tmp_path):
    rows = [(fid, 2023, 1, 1, 1.0, float(hour), fx.delivered(day, hour)) for day in range(3)
            for hour in range(1, 20, 3) for fid in (hour, hour + 1)]
    feed = fx.flights(spark, rows)
    midday = feed.where(F.col("loaded_at") < F.lit(fx.delivered(2, 9)))
    for part, compact in ((midday, 2), (feed, None), (feed, None)):
        table = CurrentFlights(spark, str(tmp_path / "t"))
        before = table.last_commit()
        found = table.apply(part, compact_every=compact)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, dedupe_flights(part).collect()))
    assert table.last_commit() == before


def test_latest_delivery_wins_with_tie_breaks(spark):
    t1, t2 = datetime(2023, 1, 2, 4), datetime(2023, 1, 20, 4)
    rows = [
        (1, 2023, 1, 1, 5.0, None, t1), (1, 2023, 1, 1, 5.0, 12.0, t2), (1, 2023, 1, 1, 5.0, None, t2),
        (2, 2023, 1, 1, 5.0, 3.0, t1), (2, 2023, 1, 1, 5.0, 8.0, t1), (2, 2023, 1, 1, 5.0, 8.0, t1),
        (3, 2023, 1, 1, 1.0, NAN, t1), (3, 2023, 1, 1, 4.0, NAN, t1),
    ]
    got = {r.flight_id: r for r in dedupe_flights(fx.flights(spark, rows)).collect()}
    assert got[1].arr_delay == 12.0 and got[1].loaded_at == t2
    assert got[2].arr_delay == 8.0
    assert got[3].dep_delay == 4.0
    assert len(got) == 3


def test_upsert_resumes_and_replays_safely(spark, tmp_path):
    rows = []
    for day in range(6):
        for fid in range(5):
            rows.append((fid, 2023, 1, 1, float(day), float(fid + day), fx.delivered(day, fid)))
    feed = fx.flights(spark, rows)
    expected = sorted(map(tuple, dedupe_flights(feed).collect()))

    stopped = CurrentFlights(spark, str(tmp_path / "t"))
    stopped.apply(feed, batches_per_job=2, stop_after=3)
    assert len(stopped.committed()) == 3
    resumed = CurrentFlights(spark, str(tmp_path / "t")).apply(feed, batches_per_job=2)
    assert sorted(map(tuple, resumed.collect())) == expected
    again = CurrentFlights(spark, str(tmp_path / "t")).apply(feed)
    assert sorted(map(tuple, again.collect())) == expected
    assert len(CurrentFlights(spark, str(tmp_path / "t")).committed()) == 6
    assert again.filter(F.col("flight_id") == 0).collect()[0].dep_delay == 5.0


def test_validation_rerun_replaces_old_quarantine(spark, tmp_path):
    out = str(tmp_path / "validated")
    dirty, clean = tmp_path / "dirty", tmp_path / "clean"
    for folder, rows in ((dirty, [(1, 2023, 2, 30, 5.0, 5.0), (2, 2023, 1, 5, 1.0, 1.0)]),
                         (clean, [(2, 2023, 1, 5, 1.0, 1.0)])):
        fx.flights(spark, rows).write.parquet(str(folder / "flights.parquet"))
    first = {r.rule: r.failed_rows for r in reports.validate_flights(spark, str(dirty), out).collect()}
    assert first["bad_date"] == 1
    second = {r.rule: r.failed_rows for r in reports.validate_flights(spark, str(clean), out).collect()}
    assert set(second.values()) == {0}
    assert reports.passed_flights(spark, str(clean), out).count() == 1


def test_compaction_keeps_the_table_and_prunes_old_deltas(spark, tmp_path):
    rows = []
    for day in range(8):
        for fid in range(4):
            rows.append((fid, 2023, 1, 1, float(day), float(fid), fx.delivered(day, fid)))
    feed = fx.flights(spark, rows)
    expected = sorted(map(tuple, dedupe_flights(feed).collect()))
    table = CurrentFlights(spark, str(tmp_path / "t"))
    table.apply(feed, batches_per_job=3, stop_after=5, compact_every=4)
    assert table.latest_base() is not None
    final = CurrentFlights(spark, str(tmp_path / "t")).apply(feed, batches_per_job=3)
    assert sorted(map(tuple, final.collect())) == expected
