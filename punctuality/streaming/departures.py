"""Live alerts for planned legs that have not reported their departure in time.

The state has each open leg's plan and its departure, if one was reported. A leg
is decided once the watermark shows that no report from before its deadline can
still arrive. Legs are dealt over many groups that keep their state together, as
a call into Python for each leg would take most of the time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from punctuality.streaming.feed import CATCH_UP

# One row per plan or departure report; other kinds only tell the time.
EVENTS = "kind string, event_at timestamp, leg_id bigint, origin string, sched_dep_at timestamp"
PLAN, DEPARTURE = "plan", "departure"
ALLOWED_MINUTES = 120
LATENESS = "1 hour"
# How long a departure without a plan is remembered.
ORPHAN_MINUTES = 2 * 24 * 60
# Groups of legs, each with one state and one timer.
GROUPS = 2048


def read_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream event files (Parquet) from the sub-folders of ``landing_dir`` as they land."""
    return spark.readStream.schema(EVENTS).option("recursiveFileLookup", "true").parquet(landing_dir)


def overdue_departures(events: DataFrame, allowed_minutes: int = ALLOWED_MINUTES) -> DataFrame:
    """One row per leg without a departure timed at most ``allowed_minutes``
    after schedule. Events may come in any order, up to an hour late, and repeat."""
    allowed = allowed_minutes * 60_000

    def deadline(scheduled: int | None, departed: int | None) -> int:
        return scheduled + allowed if scheduled is not None else departed + ORPHAN_MINUTES * 60_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        legs = {leg: rest for leg, *rest in zip(*state.get)} if state.exists else {}
        for batch in () if state.hasTimedOut else batches:
            for leg, kind, at, airport, planned in zip(*(batch[c] for c in ("leg", "kind", "at", "origin", "scheduled"))):
                origin, scheduled, departed = legs.get(leg, (None, None, None))
                if kind == PLAN:
                    legs[leg] = airport, int(planned), departed
                elif kind == DEPARTURE:
                    legs[leg] = origin, scheduled, int(at) if departed is None else min(departed, int(at))
        now = state.getCurrentWatermarkMs()
        due = {leg: deadline(scheduled, departed) for leg, (_, scheduled, departed) in legs.items()}
        decided = [(leg, *legs.pop(leg)) for leg, end in due.items() if end < now]
        if legs:
            state.update(tuple(map(list, zip(*((leg, *rest) for leg, rest in legs.items())))))
            state.setTimeoutTimestamp(max(min(due[leg] for leg in legs), now + 1))
        elif state.exists:
            state.remove()
        overdue = [(leg, origin, scheduled) for leg, origin, scheduled, departed in decided
                   if scheduled is not None and (departed is None or departed > scheduled + allowed)]
        if overdue:
            yield pd.DataFrame(overdue, columns=["leg", "origin", "scheduled"])

    found = events.withWatermark("event_at", LATENESS).select(
        F.pmod(F.xxhash64("leg_id"), F.lit(GROUPS)).alias("legs"), F.col("leg_id").cast("string").alias("leg"),
        "kind", "origin", "event_at", F.unix_millis("event_at").alias("at"),
        F.unix_millis("sched_dep_at").alias("scheduled")) \
        .groupBy("legs").applyInPandasWithState(
            follow, "leg string, origin string, scheduled bigint",
            "leg array<string>, origin array<string>, scheduled array<bigint>, departed array<bigint>",
            "append", GroupStateTimeout.EventTimeTimeout) \
        .withColumn("leg_id", F.col("leg").cast("bigint"))
    return found.select("leg_id", F.upper(F.trim("origin")).alias("origin"), F.timestamp_millis("scheduled").alias("sched_dep_at"),
                        F.timestamp_millis(F.col("scheduled") + allowed).alias("overdue_at"))


def start_overdue_departures(events: DataFrame, sink_dir: str, checkpoint_dir: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Append alerts to a Parquet table while the stream runs, each exactly once."""
    return (overdue_departures(events).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or CATCH_UP)).start(sink_dir))
