from __future__ import annotations

from pyspark.sql import functions as F

from punctuality.functions import (calendar_date, clock_hour, delay_bucket, delay_class,
                                   iso_utc, load_date, normalize_code, valid_clock)


def test_delay_bucket_edges(spark):
    df = spark.createDataFrame([(-0.5,), (0.0,), (15.0,), (15.5,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(delay_bucket(F.col("x"))).collect()]
    assert got == ["early", "on_time", "on_time", "late", "late", "late"]
    codes = [r[0] for r in df.select(delay_class(F.col("x"))).collect()]
    assert codes == [0, 1, 1, 2, 2, 2]


def test_calendar_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([(2023, 2, 30), (2024, 2, 29), (2023, 4, 31), (2023, 1, 0),
                                (2023, 13, 1), (2023, 1, None)], "y int, m int, d int")
    got = [r[0] for r in df.select(calendar_date(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert [str(v) if v else None for v in got] == [None, "2024-02-29", None, None, None, None]


def test_clock_rules(spark):
    df = spark.createDataFrame([(1,), (2400,), (2359,), (1260,), (0,), (2401,)], "t int")
    rows = df.select(valid_clock(F.col("t")), clock_hour(F.col("t"))).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False]
    assert [r[1] for r in rows][:3] == [0, 0, 23]


def test_codes_and_text(spark):
    df = spark.createDataFrame([(" jfk ",), ("Lax",)], "c string")
    assert [r[0] for r in df.select(normalize_code(F.col("c"))).collect()] == ["JFK", "LAX"]
    from datetime import datetime, timezone
    assert iso_utc(datetime(2024, 12, 30, 4, 12, 7, 318204)) == "2024-12-30T04:12:07.318204"
    assert iso_utc(datetime(2024, 12, 30, 4, 12, 7, tzinfo=timezone.utc)) == "2024-12-30T04:12:07.000000"


def test_load_date_is_utc_whatever_the_session_zone(spark):
    from datetime import datetime, timezone
    df = spark.createDataFrame([(datetime(2024, 1, 1, 23, 30, tzinfo=timezone.utc),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert str(df.select(load_date(F.col("ts"))).collect()[0][0]) == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_command_line_lists_the_jobs():
    from punctuality.__main__ import jobs
    names = jobs()
    assert "monthly_delay_stats" in names and "train_delay_model" in names
    assert "model_path" not in names and "sampled_flights" not in names
