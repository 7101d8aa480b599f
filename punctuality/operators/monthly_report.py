"""A monthly delay report that is kept current from each day's deliveries.

A delivery replaces what was known of its flight. The report therefore changes
by the delivered flights' new figures minus their old ones, and is never made
anew from all flights. Two folders hold its state: ``versions``, what each day
delivered of each flight, and ``changes``, by how much each day moved the
report, a few dozen rows a day. The report is the sum of all changes.

Every run writes folders of its own and then records in ``days`` which days it
applied; only then do they count. A run begins with the last applied day, whose
feed may have grown, and replaces that day's changes. Applying a day again, or
restarting after a stop, thus changes nothing.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctuality.functions import delay_bucket, load_date, present_or_null
from punctuality.session import path_exists

DAY = "delivery_date"
BEFORE_ALL = date(1900, 1, 1)
VERSION = f"flight_id bigint, {DAY} date, loaded_at timestamp, arr_delay double, dep_delay double, month int, run int"
CHANGE = f"month int, delay_category string, num_flights bigint, total double, {DAY} date, run int"
APPLIED = f"{DAY} date, run int"
# Later deliveries win, then greater delays; a missing delay is least.
VERSION_KEY = ["loaded_at", "arr_delay", "dep_delay", "month"]


class MonthlyReport:
    """The report at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions, self.changes, self.days = (posixpath.join(path, name) for name in ("versions", "changes", "days"))

    def _stored(self, path: str, schema: str) -> DataFrame:
        if path_exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def apply(self, feed: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Apply the delivery days of ``feed`` from the last applied one on, or
        only the first ``stop_after`` later ones, and return the report. One
        run applies any number of days, each with its own changes."""
        last, previous = self._stored(self.days, APPLIED).agg(F.max(DAY), F.max("run")).first()
        run = (previous or 0) + 1
        dated = feed.withColumn(DAY, load_date(F.col("loaded_at"))).where(F.col(DAY) >= F.lit(last or BEFORE_ALL))
        days = sorted(row[0] for row in dated.select(DAY).distinct().collect())
        if stop_after is not None:
            days = days[:stop_after + (last in days)]
        if days:
            delays = {c: present_or_null(F.col(c)) for c in ("arr_delay", "dep_delay")}
            delivered = dated.where(F.col(DAY) <= days[-1]).withColumns(delays) \
                .groupBy("flight_id", DAY).agg(F.max(F.struct(*VERSION_KEY)).alias("v")).select("flight_id", DAY, "v.*")
            self._write(delivered, self.versions, run)
            versions = self._stored(self.versions, VERSION)
            self._write(_changes(versions.where(F.col("run") == run),
                                 versions.where((F.col("run") < run) & (F.col(DAY) < days[0]))), self.changes, run)
            self.spark.createDataFrame([(day, run) for day in days], APPLIED).coalesce(1) \
                .write.mode("append").parquet(self.days)
        return self.report()

    def _write(self, rows: DataFrame, path: str, run: int) -> None:
        """Write a run's folder, over what a stopped run may have left there."""
        rows.write.mode("overwrite").parquet(posixpath.join(path, f"run={run}"))

    def report(self, as_of: date | None = None) -> DataFrame:
        """Flights and mean total delay per month and category as they stood
        after the delivery day ``as_of``, by default the last applied one."""
        applied = self._stored(self.days, APPLIED).groupBy(DAY).agg(F.max("run").alias("run"))
        if as_of:
            applied = applied.where(F.col(DAY) <= F.lit(as_of))
        return self._stored(self.changes, CHANGE).join(applied, [DAY, "run"]).groupBy("month", "delay_category") \
            .agg(F.sum("num_flights").alias("num_flights"), F.sum("total").alias("total")).where("num_flights > 0") \
            .select("month", "delay_category", "num_flights", (F.col("total") / F.col("num_flights")).alias("avg_delay"))


def _changes(delivered: DataFrame, before: DataFrame) -> DataFrame:
    """By how much the versions ``delivered`` each day change the report, given
    all versions from ``before`` those days."""
    known = before.join(delivered.select("flight_id"), "flight_id", "left_semi") \
        .groupBy("flight_id").agg(F.max(F.struct(*VERSION_KEY)).alias("v")) \
        .select("flight_id", F.lit(None).cast("date").alias(DAY), "v.*")
    total = (F.col("dep_delay") + F.col("arr_delay")).alias("total")
    versions = delivered.drop("run").union(known).select("flight_id", DAY, "month", total)
    replaced = F.lag(F.struct("month", "total")).over(Window.partitionBy("flight_id").orderBy(DAY))
    moves = versions.withColumn("replaced", replaced).where(F.col(DAY).isNotNull()).select(DAY, F.inline(F.array(
        F.struct("month", "total", F.lit(1).alias("sign")),
        F.struct("replaced.month", "replaced.total", F.lit(-1).alias("sign")))))
    return moves.where("total is not null").groupBy("month", delay_bucket(F.col("total")).alias("delay_category"), DAY) \
        .agg(F.sum("sign").alias("num_flights"), F.sum(F.col("sign") * F.col("total")).alias("total")) \
        .select("month", "delay_category", "num_flights", "total", DAY)
