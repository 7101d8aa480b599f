"""Delay buckets: the one classification every report shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARLY, ON_TIME, LATE = "early", "on_time", "late"
# Class order used for labels: early 0, on_time 1, late 2.
DELAY_CATEGORIES = (EARLY, ON_TIME, LATE)
# A delay of at most this many minutes (and not negative) counts as on time.
ON_TIME_LIMIT = 15


def delay_bucket(x: Column) -> Column:
    """early if x < 0, on_time if 0 <= x <= 15, late otherwise.

    NULL and NaN fall through to ``late``: both comparisons are false for
    them, as in the original rule.
    """
    return (F.when(x < 0, F.lit(EARLY))
            .when(x <= ON_TIME_LIMIT, F.lit(ON_TIME))
            .otherwise(F.lit(LATE)))


def delay_class(x: Column) -> Column:
    """The bucket of ``x`` as its class code 0, 1 or 2 (int)."""
    return (F.when(x < 0, F.lit(0))
            .when(x <= ON_TIME_LIMIT, F.lit(1))
            .otherwise(F.lit(2))).cast("int")


def category_code(category: Column) -> Column:
    """Label lookup from category name to code; other names give NULL."""
    lookup = F.create_map(*[v for i, c in enumerate(DELAY_CATEGORIES)
                            for v in (F.lit(c), F.lit(i))])
    return lookup[category].cast("int")


def is_present(x: Column) -> Column:
    """True when ``x`` is neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def present_or_null(x: Column) -> Column:
    """``x`` with NaN turned into NULL."""
    return F.when(is_present(x), x)
