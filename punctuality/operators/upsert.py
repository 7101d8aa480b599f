"""A current-flights table kept up to date batch by batch.

Plain Parquet has no row-level update, so the table is kept merge-on-read:
each load-date batch is written as its own partition of a delta folder, a
commit log records which batches are applied, and the current table is the
latest version per flight_id over the newest base and the committed deltas
after it (one hash aggregation that combines map-side). Applying a batch
costs a write of that batch, not a rewrite of the table; ``compact`` folds
the deltas into a new base, recorded in a base log with the last batch it
covers, so later reads skip the older deltas by partition pruning.

A date's feed can still grow after the date was applied. Each commit therefore
records how many rows the batch had and its latest delivery; if the feed now
holds others for the last committed date, that date is written again.

Restart safety: a batch counts as applied only once its commit row is
written. After a stop, pending batches are rewritten (their partitions are
overwritten, never appended) and then committed, so no batch is applied
twice and a half-written batch leaves no trace. Because the newest delivery
always wins whatever order versions are seen in, replaying a batch changes
nothing.
"""

from __future__ import annotations

import posixpath
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions import load_date
from punctuality.operators.cleaning import dedupe_flights
from punctuality.schemas import FLIGHT_COLUMNS, FLIGHTS
from punctuality.session import path_exists

BATCH = "batch_date"
COMMIT = f"{BATCH} date, rows long, latest timestamp"


class CurrentFlights:
    """The keyed table at ``path``: ``deltas/batch_date=...``, ``commits/``
    (one row per applied batch), ``bases/through=...`` (compacted tables)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.deltas = posixpath.join(self.path, "deltas")
        self.commits = posixpath.join(self.path, "commits")
        self.bases = posixpath.join(self.path, "bases")
        self.base_log = posixpath.join(self.path, "base_log")

    def committed(self) -> list[date]:
        """Applied batch dates, ascending (one per load day: a small list)."""
        if not path_exists(self.spark, self.commits):
            return []
        rows = self.spark.read.parquet(self.commits).select(BATCH).distinct().collect()
        return sorted(r[BATCH] for r in rows)

    def last_commit(self) -> tuple[date, int | None, datetime | None] | None:
        """The newest batch date with the rows and the latest delivery that its
        last commit covers."""
        if not path_exists(self.spark, self.commits):
            return None
        newest = F.struct(BATCH, "rows", "latest")
        found = self.spark.read.schema(COMMIT).parquet(self.commits).agg(F.max(newest)).first()[0]
        return tuple(found) if found else None

    def latest_base(self) -> date | None:
        """The last batch folded into the newest base, if any."""
        if not path_exists(self.spark, self.base_log):
            return None
        return self.spark.read.parquet(self.base_log).agg(F.max("through")).collect()[0][0]

    def apply(self, feed: DataFrame, batches_per_job: int | None = None,
              stop_after: int | None = None, compact_every: int | None = None) -> DataFrame:
        """Apply every batch of ``feed`` later than the last committed one, and
        that one again if it has grown.

        Batches are the UTC dates of loaded_at, in ascending order. Pending
        batches are written by one job (one scan of the feed), partitioned by
        batch date, then committed in date order; ``batches_per_job`` caps
        how many batches one job writes (each job scans the feed again).
        ``stop_after`` stops after that many batches, as a stop would. With
        ``compact_every``, a new base is written once that many committed
        batches lie past the newest base."""
        last = self.last_commit()
        batched = feed.select(*FLIGHT_COLUMNS).withColumn(BATCH, load_date(F.col("loaded_at")))
        if last is not None:
            batched = batched.filter(F.col(BATCH) >= F.lit(last[0]))
        found = batched.groupBy(BATCH).agg(F.count("*").alias("rows"), F.max("loaded_at").alias("latest"))
        pending = sorted(tuple(r) for r in found.collect() if r[BATCH] is not None and tuple(r) != last)
        if stop_after is not None:
            pending = pending[:stop_after]
        step = batches_per_job or max(1, len(pending))
        for start in range(0, len(pending), step):
            group = pending[start:start + step]
            rows = batched.filter(F.col(BATCH).isin([day for day, *_ in group]))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(self.deltas))
            log = self.spark.createDataFrame(group, COMMIT)
            log.coalesce(1).write.mode("append").parquet(self.commits)
        if compact_every:
            base = self.latest_base()
            since = [d for d in self.committed() if base is None or d > base]
            if len(since) >= compact_every:
                self.compact()
        return self.current()

    def current(self) -> DataFrame:
        """The table as of the last committed batch."""
        parts = []
        base = self.latest_base()
        if base is not None:
            parts.append(self.spark.read.schema(FLIGHTS).parquet(
                posixpath.join(self.bases, f"through={base.isoformat()}")))
        done = [d for d in self.committed() if base is None or d > base]
        if done and path_exists(self.spark, self.deltas):
            deltas = self.spark.read.parquet(self.deltas)
            parts.append(deltas.filter(F.col(BATCH).isin(done)).select(*FLIGHT_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], FLIGHTS)
        rows = parts[0]
        for more in parts[1:]:
            rows = rows.unionByName(more)
        return dedupe_flights(rows)

    def compact(self) -> date | None:
        """Write the current table as a new base, then record it; a stop before
        the record leaves the old base in use. The newest batch may still grow,
        so the base closes only the batches before it. Returns the last batch
        that it closes."""
        done = self.committed()
        if len(done) < 2:
            return None
        through = done[-2]
        target = posixpath.join(self.bases, f"through={through.isoformat()}")
        self.current().write.mode("overwrite").parquet(target)
        (self.spark.createDataFrame([(through,)], "through date")
         .coalesce(1).write.mode("append").parquet(self.base_log))
        return through
