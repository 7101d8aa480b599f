"""Pearson correlations computed in one aggregation pass.

``corr`` fails on a constant column under ANSI mode; the ratio of the
regression sums returns NULL there instead, and when fewer than two rows have
both values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions import present_or_null
from punctuality.operators.pairing import join_on_date
from punctuality.schemas import DATE_PARTS, WEATHER_READINGS

DELAY_VARIABLES = ["dep_delay", "arr_delay", "total_delay", "distance", "air_time"]


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL when a
    variable is constant there or fewer than two such rows exist."""
    sxy = F.regr_sxy(y, x)
    sxx, syy = F.regr_sxx(y, x), F.regr_syy(y, x)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(flights: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """variable_1, variable_2, pearson for every ordered pair of variables.

    NaN counts as missing. Each unordered pair is aggregated once in a single
    pass and mirrored."""
    variables = variables or DELAY_VARIABLES
    values = flights.select(
        present_or_null(F.col("dep_delay")).alias("dep_delay"),
        present_or_null(F.col("arr_delay")).alias("arr_delay"),
        *[present_or_null(F.col(c)).alias(c) for c in ("distance", "air_time")])
    values = values.withColumn("total_delay", F.col("dep_delay") + F.col("arr_delay"))
    aggs = []
    for i, a in enumerate(variables):
        for b in variables[i:]:
            r = pearson(F.col(a), F.col(b))
            aggs.append((F.when(r.isNotNull(), 1.0) if a == b else r).alias(f"{a}__{b}"))
    wide = values.agg(*aggs)
    rows = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            key = f"{a}__{b}" if i <= j else f"{b}__{a}"
            rows.append(f"'{a}', '{b}', `{key}`")
    return wide.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (variable_1, variable_2, pearson)")


def weather_delay_correlation(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """reading, rows, pearson: each weather reading against total delay over
    (flight, weather row of its date) pairs where the reading is present."""
    rows = clean.select(*DATE_PARTS, (F.col("dep_delay") + F.col("arr_delay")).alias("_t"))
    joined = join_on_date(rows, weather.select(*DATE_PARTS, *WEATHER_READINGS), "inner")
    aggs = []
    for c in WEATHER_READINGS:
        r = present_or_null(F.col(c))
        aggs += [F.count(r).alias(f"{c}__rows"), pearson(F.col("_t"), r).alias(f"{c}__r")]
    wide = joined.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__rows`, `{c}__r`" for c in WEATHER_READINGS)
    return wide.selectExpr(f"stack({len(WEATHER_READINGS)}, {stack}) AS (reading, rows, pearson)")
