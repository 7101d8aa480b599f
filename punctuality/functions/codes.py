"""Airline and airport codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(code: Column) -> Column:
    """Trim blanks and upper-case, so ' jfk' and 'JFK' are one airport."""
    return F.upper(F.trim(code))
