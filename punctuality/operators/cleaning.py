"""Projection, cleaning, validation and de-duplication of the flight feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality import schemas
from punctuality.functions import (calendar_date, is_present,
                                   normalize_code, valid_clock)

CLEAN_COLUMNS = ["flight_id"] + schemas.WORKING_COLUMNS


def project_flights(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep ``columns`` (flight_id and the ten working columns by default).

    A missing column is an error.
    """
    columns = columns or CLEAN_COLUMNS
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"flights lack columns: {', '.join(missing)}")
    return df.select(*columns)


def clean_rows(df: DataFrame) -> DataFrame:
    """Rows whose dep_delay and arr_delay are both present (not NULL, not NaN).

    Nothing else is filtered; repeated rows stay, each time.
    """
    return df.filter(is_present(F.col("dep_delay")) & is_present(F.col("arr_delay")))


def clean_flights(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The unsampled input of every delay report: clean rows, working columns."""
    return project_flights(clean_rows(flights), columns)


# Feed rules, in report order. Each is a predicate that is true when a row
# breaks the rule.
def _rule_predicates() -> dict:
    dep, arr = F.col("dep_delay"), F.col("arr_delay")

    def out_of_range(x):
        return x.isNotNull() & ~F.isnan(x) & ((x < -120) | (x > 2000))

    def bad_clock(x):
        return x.isNotNull() & ~valid_clock(x)

    carrier, origin, dest = (normalize_code(F.col(c)) for c in ("carrier", "origin", "dest"))
    bad_code = (~F.coalesce(carrier.rlike("^[A-Z0-9]{2}$"), F.lit(False))
                | ~F.coalesce(origin.rlike("^[A-Z]{3}$"), F.lit(False))
                | ~F.coalesce(dest.rlike("^[A-Z]{3}$"), F.lit(False)))
    return {
        "missing_delay": ~is_present(dep) | ~is_present(arr),
        "bad_date": F.col("day").isNull()
        | calendar_date(F.col("year"), F.col("month"), F.col("day")).isNull(),
        "bad_clock": bad_clock(F.col("dep_time")) | bad_clock(F.col("arr_time")),
        "delay_range": out_of_range(dep) | out_of_range(arr),
        "bad_code": bad_code,
    }


VALIDATION_RULES = ["missing_delay", "bad_date", "bad_clock", "delay_range", "bad_code"]


def with_broken_rules(flights: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the array of rule names a row breaks (may be empty)."""
    preds = _rule_predicates()
    names = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in preds.items()])
    return flights.withColumn("broken_rules", F.array_compact(names))


# What a validation run stores: the feed with the rules each row breaks.
CHECKED = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.FLIGHTS)}, " \
          "broken_rules array<string>, status string"


def latest_version_key() -> list:
    """Ordering of versions of one flight_id: latest loaded_at, then a present
    arr_delay, then the greater arr_delay, then the greater dep_delay. The
    remaining columns only make the choice deterministic."""
    dep, arr = F.col("dep_delay"), F.col("arr_delay")
    return [F.col("loaded_at").alias("k_loaded_at"),
            is_present(arr).alias("k_arr_present"),
            F.when(is_present(arr), arr).alias("k_arr"),
            F.when(is_present(dep), dep).alias("k_dep")]


def dedupe_flights(flights: DataFrame) -> DataFrame:
    """One row per flight_id: its current version (see ``latest_version_key``).

    Implemented as ``max(struct(key..., row...))`` per flight_id, an aggregate
    that combines before the shuffle, so a flight_id redelivered very many
    times never gathers all its rows in one task.
    """
    cols = schemas.FLIGHT_COLUMNS
    version = F.struct(*latest_version_key(), *[F.col(c) for c in cols])
    latest = flights.groupBy("flight_id").agg(F.max(version).alias("v"))
    return latest.select(*[F.col(f"v.{c}").alias(c) for c in cols])
