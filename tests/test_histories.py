"""Tables that grow with each delivery: stops, repeats and late rows."""

from __future__ import annotations

import bisect
import math
from datetime import date, datetime, timedelta

import pytest

from punctuality.operators.daily_summaries import daily_summaries, period_figures
from punctuality.operators.delay_history import extend_history
from punctuality.operators.monthly_report import MonthlyReport
from punctuality.plans import histories, inputs, sql_text
from punctuality.schemas import FLIGHTS
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

NAN = float("nan")


@pytest.fixture
def feed(spark):
    """A feed of (flight_id, month, dep_delay, arr_delay, day of delivery)."""
    def make(*rows):
        empty = dict.fromkeys(FLIGHTS.fieldNames())
        return spark.createDataFrame([tuple((empty | {
            "flight_id": flight, "year": 2024, "month": month, "day": 1, "dep_delay": dep, "arr_delay": arr,
            "loaded_at": datetime(2024, 5, day)}).values()) for flight, month, dep, arr, day in rows], FLIGHTS)
    return make


def test_history_closes_versions_and_keeps_old_reports(spark, feed, tmp_path):
    table, place = "history_for_test", str(tmp_path / "reports")
    extend_history(feed((1, 1, 5.0, NAN, 1), (1, 1, 5.0, None, 2), (2, 1, 0.0, 0.0, 1)), table, place)
    # A later feed lacks the first reports, repeats one and brings another late.
    later = feed((1, 1, 5.0, 9.0, 4), (1, 1, 5.0, None, 2), (1, 1, 6.0, None, 3), (1, 1, 5.0, 7.0, 4))
    for _ in range(2):
        found = {(r.flight_id, r.version): (r.dep_delay, r.arr_delay, r.valid_from.day, r.valid_to and r.valid_to.day)
                 for r in extend_history(later, table, place).collect()}
        assert found == {(1, 1): (5.0, None, 1, 3), (1, 2): (6.0, None, 3, 4), (1, 3): (5.0, 9.0, 4, None),
                         (2, 1): (0.0, 0.0, 1, None)}
    assert spark.table(table).count() == 5


def test_monthly_report_moves_corrected_flights(spark, feed, tmp_path):
    report = MonthlyReport(spark, str(tmp_path))
    days = [[(1, 1, 1.0, 1.0, 1), (2, 1, 20.0, 0.0, 1), (3, 2, NAN, 1.0, 1)],
            [(1, 2, 1.0, 30.0, 2), (2, 1, None, 0.0, 2), (1, 2, 1.0, 29.0, 2)],
            [(2, 1, -5.0, 0.0, 3)]]
    expected = [{(1, "on_time"): (1, 2.0), (1, "late"): (1, 20.0)}, {(2, "late"): (1, 31.0)},
                {(2, "late"): (1, 31.0), (1, "early"): (1, -5.0)}]

    def figures(rows):
        return {(r.month, r.delay_category): (r.num_flights, r.avg_delay) for r in rows.collect()}

    assert figures(report.report()) == {}
    for day, wanted in zip(days, expected):
        assert figures(report.apply(feed(*day))) == figures(report.apply(feed(*day))) == wanted
    assert figures(report.report(as_of=date(2024, 5, 2))) == expected[1]
    # The last day's feed grows after it was applied.
    assert figures(report.apply(feed(*days[2], (4, 1, 0.0, 0.0, 3)))) == expected[2] | {(1, "on_time"): (1, 0.0)}


def test_monthly_report_resumes_after_a_stop(spark, tmp_path):
    tables = data_dir("odd")
    for days in (300, 1, 0, None):
        found = histories.incremental_monthly_stats(spark, tables, str(tmp_path), stop_after=days)
    assert_same_rows(found, tables, sql_text("incremental_monthly_stats"))


def test_period_figures_from_summaries(spark):
    tables = data_dir("odd")
    summaries = daily_summaries(inputs.flights(spark, tables))
    day = date(2023, 3, 17)
    periods = [(day, day), (day, day + timedelta(40)), (date(2022, 1, 1), date(2026, 1, 1)), (date(2020, 1, 1), date(2020, 1, 2))]
    _, rows = duckdb_rows(tables, """
        SELECT try_cast(year || '-' || month || '-' || day AS DATE) AS flown, dep_delay + arr_delay AS total, tailnum
        FROM flights WHERE flown IS NOT NULL AND total IS NOT NULL AND NOT isnan(total)""")
    found = period_figures(summaries, spark.createDataFrame(periods * 2, "first_date date, last_date date")).collect()
    assert len(found) == 3
    for r in found:
        flown = [(total, tail) for at, total, tail in rows if r.first_date <= at <= r.last_date]
        totals, tails = sorted(t for t, _ in flown), {tail for _, tail in flown if tail is not None}
        assert r.flights == len(flown) and math.isclose(r.avg_total_delay, sum(totals) / len(totals), abs_tol=1e-9)
        assert abs(r.aircraft - len(tails)) <= math.ceil(0.05 * len(tails))
        for rank, value in ((0.5, r.p50), (0.9, r.p90)):
            slack = 0.02 * len(totals) + 1
            assert bisect.bisect_left(totals, value) - slack <= rank * len(totals) <= bisect.bisect_right(totals, value) + slack
