"""Calendar helpers on the feed's integer date parts and UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The DATE of (year, month, day); NULL for a part that is NULL or a
    combination that is not a calendar date (day 0, 30 February, month 13)."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def load_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
