"""Reports on scheduled aircraft legs: rotations, connections and congestion.

A leg's record is delivered again when it is revised; every report works on
the current legs. Instants are compared in whole microseconds, so the session's
time zone does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctuality import schemas
from punctuality.functions import normalize_code

MINUTE = 60_000_000
LATE_MINUTES = 15


def current_legs(legs: DataFrame) -> DataFrame:
    """The latest delivery of each leg_id, airport and airline codes normalised."""
    others = [c for c in schemas.AIRCRAFT_LEGS.fieldNames() if c not in ("leg_id", "loaded_at")]
    latest = legs.groupBy("leg_id").agg(F.max(F.struct("loaded_at", *others)).alias("v")).select("leg_id", "v.*")
    return latest.withColumns({c: normalize_code(F.col(c)) for c in ("carrier", "origin", "dest")})


def _minutes(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MINUTE)


def delay_propagation(legs: DataFrame) -> DataFrame:
    """Per aircraft and service date, how late arrivals carry into the next departure.

    A turnaround is a flown leg followed by one from the airport it reached.
    """
    flown = current_legs(legs).where("tailnum is not null and dep_at is not null and arr_at is not null") \
        .select("tailnum", "service_date", "leg_id", "sched_dep_at", "origin", "dest",
                _minutes("dep_at", "sched_dep_at").alias("outbound"), _minutes("arr_at", "sched_arr_at").alias("inbound"))
    following = Window.partitionBy("tailnum", "service_date").orderBy("sched_dep_at", "leg_id")
    turns = flown.withColumn("next", F.lead(F.struct("origin", "outbound")).over(following)) \
        .withColumn("outbound", F.when(F.col("next.origin") == F.col("dest"), F.col("next.outbound")))
    late = F.col("outbound").isNotNull() & (F.col("inbound") > LATE_MINUTES)
    carried = F.when((F.col("inbound") > 0) & (F.col("outbound") > 0), F.least("inbound", "outbound"))
    return turns.groupBy("tailnum", "service_date").agg(
        F.count("*").alias("legs"), F.count("outbound").alias("turnarounds"), F.count_if(late).alias("late_inbound"),
        F.count_if(late & (F.col("outbound") > LATE_MINUTES)).alias("carried_late"),
        F.coalesce(F.sum(carried), F.lit(0.0)).alias("carried_minutes"))


def missed_connections(legs: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Per airport, the connections of one airline that the timetable offers
    and those that cancellations and delays break.

    The range condition on time becomes an equi-join: departures lie in slots
    as long as the range of waiting times, which then touches two slots.
    """
    slot = (longest - shortest) * MINUTE
    legs = current_legs(legs)
    earliest = F.unix_micros("sched_arr_at") + shortest * MINUTE
    first_slot = F.floor(earliest / F.lit(slot))
    inbound = legs.select("carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), "arr_at",
                          earliest.alias("earliest"), F.explode(F.array(first_slot, first_slot + 1)).alias("slot"))
    leaves = F.unix_micros("sched_dep_at")
    outbound = legs.select("carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), "dep_at",
                           leaves.alias("leaves"), F.floor(leaves / F.lit(slot)).alias("slot"))
    offered = inbound.join(outbound, ["carrier", "airport", "slot"]) \
        .where(F.col("leaves").between(F.col("earliest"), F.col("earliest") + slot)
               & (F.col("goes_to") != F.col("came_from")))
    cancelled = F.col("arr_at").isNull() | F.col("dep_at").isNull()
    return offered.groupBy("airport").agg(
        F.count("*").alias("connections"), F.count_if(cancelled).alias("cancelled"),
        F.count_if(~cancelled & (_minutes("dep_at", "arr_at") < shortest)).alias("missed"))


def departure_congestion(legs: DataFrame, around: int = 30) -> DataFrame:
    """Departure delay by the number of other movements scheduled at the airport
    within ``around`` minutes.

    Movements are first summed per airport and instant. Each instant is then
    counted in the two time slots that it can matter to, so a busy airport is
    spread over as many windows as it has slots.
    """
    reach = around * MINUTE
    legs = current_legs(legs)
    departures = legs.select(F.col("origin").alias("airport"), F.unix_micros("sched_dep_at").alias("at"),
                             _minutes("dep_at", "sched_dep_at").alias("delay"))
    arrivals = legs.select("dest", F.unix_micros("sched_arr_at"), F.lit(None).cast("double"))
    instants = departures.union(arrivals).groupBy("airport", "at").agg(
        F.count("*").alias("movements"), F.count("delay").alias("legs"), F.sum("delay").alias("delay"),
        F.count_if(F.col("delay") > LATE_MINUTES).alias("late"))
    first_slot = F.floor((F.col("at") - reach) / F.lit(2 * reach))
    near = Window.partitionBy("airport", "slot").orderBy("at").rangeBetween(-reach, reach)
    return instants.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1))) \
        .withColumn("traffic", F.sum("movements").over(near) - 1) \
        .where((F.col("slot") == F.floor(F.col("at") / F.lit(2 * reach))) & (F.col("legs") > 0)) \
        .groupBy("traffic").agg(F.sum("legs").alias("legs"), (F.sum("delay") / F.sum("legs")).alias("avg_dep_delay"),
                                (F.sum("late") / F.sum("legs")).alias("late_share"))
