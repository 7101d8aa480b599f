"""Column expressions shared by all jobs; all are built-in Spark functions."""

from punctuality.functions.calendar import calendar_date, load_date
from punctuality.functions.codes import normalize_code
from punctuality.functions.clock import clock_hour, valid_clock
from punctuality.functions.delays import (
    DELAY_CATEGORIES, EARLY, LATE, ON_TIME, ON_TIME_LIMIT, category_code,
    delay_bucket, delay_class, is_present, present_or_null)
from punctuality.functions.text import iso_utc

__all__ = [
    "DELAY_CATEGORIES", "EARLY", "LATE", "ON_TIME", "ON_TIME_LIMIT",
    "calendar_date", "category_code", "clock_hour", "delay_bucket",
    "delay_class", "is_present", "iso_utc", "load_date", "normalize_code",
    "present_or_null", "valid_clock",
]
