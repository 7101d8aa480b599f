"""Jobs whose stored tables grow with each delivery instead of being rebuilt."""

from __future__ import annotations

import posixpath
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punctuality.operators.daily_summaries import daily_summaries, month_ranges, period_figures
from punctuality.operators.delay_history import extend_history
from punctuality.operators.monthly_report import MonthlyReport
from punctuality.plans import inputs
from punctuality.plans.runs import run_dir
from punctuality.sources import read_stage, write_stage


def flight_delay_history(spark: SparkSession, tables_dir: str, table: str | None = None, jdbc_url: str | None = None,
                         jdbc_properties: dict | None = None) -> DataFrame:
    """Every flight's reported delays with the time each version held.

    The reports are kept in a warehouse table, by default a catalog table of the
    input folder; ``jdbc_url`` and ``jdbc_properties`` name a database instead.
    """
    location = None
    if table is None:
        table = re.sub(r"\W", "_", f"flight_delay_reports_{posixpath.basename(run_dir(spark, tables_dir))}")
        location = run_dir(spark, tables_dir, "warehouse", "flight_delay_reports")
    return extend_history(inputs.keyed_flights(spark, tables_dir), table, location, jdbc_url, jdbc_properties)


def summarise_days(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write one summary per flight date, to be read by ``delay_figures``."""
    path = path or run_dir(spark, tables_dir, "daily_summaries")
    write_stage(daily_summaries(inputs.flights(spark, tables_dir)), path)
    return read_stage(spark, path)


def delay_figures(spark: SparkSession, tables_dir: str, first_date: date, last_date: date,
                  path: str | None = None) -> DataFrame:
    """Delay figures from ``first_date`` to ``last_date``, from the stored summaries alone."""
    period = spark.createDataFrame([(first_date, last_date)], "first_date date, last_date date")
    return period_figures(read_stage(spark, path or run_dir(spark, tables_dir, "daily_summaries")), period)


def period_delay_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay figures for every range of months, from freshly stored summaries."""
    summaries = summarise_days(spark, tables_dir)
    return period_figures(summaries, month_ranges(summaries))


def incremental_monthly_stats(spark: SparkSession, tables_dir: str, path: str | None = None,
                              stop_after: int | None = None) -> DataFrame:
    """The monthly delay report, kept current from each day's deliveries alone."""
    report = MonthlyReport(spark, path or run_dir(spark, tables_dir, "monthly_delay_report"))
    return report.apply(inputs.keyed_flights(spark, tables_dir), stop_after)
