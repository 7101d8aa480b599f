"""Figures over long timelines, and live departures, on small made-up tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from punctuality.operators.timelines import with_next, with_running_total
from punctuality.plans import modeling
from punctuality.streaming import read_events, start_overdue_departures
from punctuality.streaming.departures import GROUPS
from tests.conftest import data_dir


def test_timelines_do_not_depend_on_their_slots(spark):
    draw = random.Random(3)
    rows = [(draw.choice("aab"), at, draw.randint(-3, 3)) for at in draw.sample(range(1000), 200)]
    for width in (1, 7, 100, 5000):
        table = spark.createDataFrame([(k, at // width, at, v) for k, at, v in rows], "key string, slot int, at int, v int")
        summed = with_running_total(table, "key", "slot", ["at"], "v", "total")
        found = {(r.key, r.at): (r.total, r.next and (r.next["at"], r.next["v"]))
                 for r in with_next(summed, "key", "slot", ["at"], ["v"]).collect()}
        for key in "ab":
            line, total = sorted((at, v) for k, at, v in rows if k == key), 0
            for (at, v), following in zip(line, [*line[1:], None]):
                total += v
                assert found[key, at] == (total, following)


def test_overdue_alerts_with_late_and_repeated_events(spark, tmp_path):
    noon = datetime(2024, 6, 1, 12)
    plan = lambda leg, at: ("plan", at - timedelta(days=1), leg, " abc", at)
    left = lambda leg, at: ("departure", at, leg, None, None)
    clock = lambda at: ("clock", at, None, None, None)
    hours = lambda n: timedelta(hours=n)
    # Leg 1 leaves in time, 2 just in time but told late, 3 too late, 4 never.
    batches = [[*(plan(leg, noon) for leg in (1, 2, 3, 4)), plan(4, noon)],
               [left(1, noon), left(1, noon), clock(noon + hours(2.5))],
               [left(2, noon + hours(2)), left(3, noon + hours(2.1)), clock(noon + hours(4))],
               [plan(5, noon + hours(48)), left(4, noon + hours(4.5)), clock(noon + hours(30))]]
    landing, sink, progress = (str(tmp_path / name) for name in ("landing", "alerts", "progress"))
    alerts = []
    for number, events in enumerate(batches):
        table = spark.createDataFrame(events, "kind string, event_at timestamp, leg_id bigint, origin string, sched_dep_at timestamp")
        table.coalesce(1).write.parquet(f"{landing}/{number}")
        start_overdue_departures(read_events(spark, landing), sink, progress).awaitTermination()
        alerts.append(sorted((r.leg_id, r.origin, r.overdue_at) for r in spark.read.parquet(sink).collect()))
    due = noon + hours(2)
    assert alerts == [[], [], [(3, "ABC", due), (4, "ABC", due)], [(3, "ABC", due), (4, "ABC", due)]]


def test_open_legs_share_few_states(spark, tmp_path):
    noon = datetime(2024, 6, 1, 12)
    plans = spark.range(6000).selectExpr("'plan' AS kind", f"timestamp'{noon - timedelta(days=1)}' AS event_at", "id AS leg_id",
                                         "'ABC' AS origin", f"timestamp'{noon}' AS sched_dep_at")
    plans.write.parquet(str(tmp_path / "landing/0"))
    query = start_overdue_departures(read_events(spark, str(tmp_path / "landing")), str(tmp_path / "alerts"), str(tmp_path / "progress"))
    query.awaitTermination()
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= GROUPS


def test_model_comparison_selects_the_best(spark):
    found = {r.model: r for r in modeling.compare_arrival_models(spark, data_dir("odd")).collect()}
    assert list(found) == ["majority", "logistic", "forest"]
    assert found["majority"].macro_f1 <= 1 / 3 < min(found["logistic"].macro_f1, found["forest"].macro_f1)
    assert [r.model for r in found.values() if r.selected] == [max(found, key=lambda m: found[m].macro_f1)]


def test_first_year_model_beats_the_frequent_bucket_later(spark):
    found = modeling.model_decay_report(spark, data_dir("odd")).collect()
    assert sorted((r.year, r.month) for r in found) == [(2024, month) for month in range(1, 13)]
    rows = sum(r.test_rows for r in found)
    assert sum(r.test_rows * r.accuracy for r in found) > sum(r.test_rows * r.baseline_accuracy for r in found) > rows / 3
