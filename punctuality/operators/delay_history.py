"""The history of every flight's reported delays in a warehouse table.

The table takes one row per delivered report and is only ever appended to.
Versions, and the time until which each held, follow from the order of the
reports when the history is queried. A later run thus closes the versions that
it replaces without rewriting them, and reports may come in any order. The
query is plain SQL that runs where the table is: in the catalog or in a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions import present_or_null
from punctuality.sources import append_table, query_table

REPORTS = "flight_id bigint, reported_at timestamp, dep_delay double, arr_delay double"

# A report that repeats the one before it is no new version. Of reports with
# equal times, the one with the greater arr_delay counts, then dep_delay.
VERSIONS = """
SELECT flight_id, CAST(row_number() OVER (PARTITION BY flight_id ORDER BY reported_at) AS INT) AS version,
       dep_delay, arr_delay, reported_at AS valid_from,
       lead(reported_at) OVER (PARTITION BY flight_id ORDER BY reported_at) AS valid_to
FROM (
    SELECT flight_id, reported_at, dep_delay, arr_delay,
           row_number() OVER (PARTITION BY flight_id ORDER BY reported_at) AS place,
           lag(dep_delay) OVER (PARTITION BY flight_id ORDER BY reported_at) AS dep_before,
           lag(arr_delay) OVER (PARTITION BY flight_id ORDER BY reported_at) AS arr_before
    FROM (
        SELECT flight_id, reported_at, dep_delay, arr_delay, row_number() OVER (
                   PARTITION BY flight_id, reported_at ORDER BY arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST) AS choice
        FROM {table}
    ) reports
    WHERE choice = 1
) ordered
WHERE place = 1 OR dep_delay IS DISTINCT FROM dep_before OR arr_delay IS DISTINCT FROM arr_before
"""


def delay_reports(flights: DataFrame) -> DataFrame:
    """One row per flight and delivery time; repeated rows combine before they
    are shuffled. NaN delays become NULL."""
    delays = F.struct(*[present_or_null(F.col(c)).alias(c) for c in ("arr_delay", "dep_delay")])
    return flights.groupBy("flight_id", F.col("loaded_at").alias("reported_at")).agg(F.max(delays).alias("delays")) \
        .select("flight_id", "reported_at", "delays.dep_delay", "delays.arr_delay")


def extend_history(flights: DataFrame, table: str, location: str | None = None, jdbc_url: str | None = None,
                   jdbc_properties: dict | None = None) -> DataFrame:
    """Add the reports of ``flights`` that ``table`` lacks and return the history.

    Applying a feed twice adds nothing, and reports missing from a later feed
    stay. The table is created if absent. With ``jdbc_url`` it lies in that
    database; otherwise it is a catalog table, stored at ``location`` if given.
    """
    spark = flights.sparkSession
    target = dict(jdbc_url=jdbc_url, jdbc_properties=jdbc_properties)
    append_table(spark.createDataFrame([], REPORTS), table, location, **target)
    stored = query_table(spark, f"SELECT flight_id, reported_at, dep_delay, arr_delay FROM {table}", **target)
    reports = delay_reports(flights)
    same = [reports[c].eqNullSafe(stored[c]) for c in reports.columns]
    append_table(reports.join(stored, same, "left_anti"), table, location, **target)
    return read_history(spark, table, **target)


def read_history(spark: SparkSession, table: str, jdbc_url: str | None = None,
                 jdbc_properties: dict | None = None) -> DataFrame:
    """``flight_id, version, dep_delay, arr_delay, valid_from, valid_to``."""
    return query_table(spark, VERSIONS.format(table=table), jdbc_url=jdbc_url, jdbc_properties=jdbc_properties)
