"""Structured Streaming versions of the feed jobs.

Each function takes a streaming DataFrame of raw feed rows (any source: a
landing folder of files, Kafka, ...), a sink path and a checkpoint path, runs
until the available input is processed and returns the final table. Progress
and state live in the checkpoint, so a stopped stream restarted with the same
checkpoint resumes where it left off and writes no row twice.
"""

from punctuality.streaming.departures import overdue_departures, read_events, start_overdue_departures
from punctuality.streaming.feed import (
    clean_ingest, daily_delay_windows, publish_category_counts, read_feed,
    running_category_counts, start_clean_ingest, start_daily_delay_windows,
    start_publish_category_counts, start_running_category_counts, window_table)
from punctuality.streaming.forecasts import forecast_arrivals, start_arrival_forecasts

__all__ = ["clean_ingest", "daily_delay_windows", "forecast_arrivals", "overdue_departures",
           "publish_category_counts", "read_events", "read_feed", "running_category_counts",
           "start_arrival_forecasts", "start_clean_ingest", "start_daily_delay_windows",
           "start_overdue_departures", "start_publish_category_counts",
           "start_running_category_counts", "window_table"]
