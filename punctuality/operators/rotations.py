"""Aircraft followed from leg to leg, across days: time on the ground, knock-on
delays, and where a day's timetable leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.calendar import MICROS_PER_DAY
from punctuality.operators.legs import LATE_MINUTES, MINUTE, current_legs
from punctuality.operators.timelines import with_next, with_running_total
from punctuality.session import cut_lineage

SLOT_DAYS = 30


def _flown(legs: DataFrame) -> DataFrame:
    """Current legs that an aircraft flew, with the time slot of their schedule."""
    slot = F.floor(F.unix_micros("sched_dep_at") / F.lit(SLOT_DAYS * MICROS_PER_DAY))
    return current_legs(legs).where("tailnum is not null and dep_at is not null and arr_at is not null") \
        .withColumn("slot", slot)


def airport_ground_peaks(legs: DataFrame) -> DataFrame:
    """The most aircraft on the ground at once, per airport and UTC date.

    An aircraft stays from a leg's arrival to its next leg's departure if that
    leaves from the same airport. Arrivals add one to the airport's count and
    departures take one off; each midnight that a stay spans is an event without
    a change, so that days without a movement are counted too.
    """
    turns = with_next(_flown(legs).select("tailnum", "slot", "sched_dep_at", "leg_id", "dest", "arr_at", "origin", "dep_at"),
                      "tailnum", "slot", ["sched_dep_at", "leg_id"], ["origin", "dep_at"])
    stays = turns.where("next.origin = dest and next.dep_at > arr_at").select(
        F.col("dest").alias("airport"), F.unix_micros("arr_at").alias("since"), F.unix_micros("next.dep_at").alias("until"))
    first = F.floor(F.col("since") / F.lit(MICROS_PER_DAY)) + 1
    last = F.floor((F.col("until") - 1) / F.lit(MICROS_PER_DAY))

    def event(at: Column, change: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"))

    changes = F.array(event(F.col("since"), 1), event(F.col("until"), -1))
    midnights = F.transform(F.sequence(first, last), lambda day: event(day * MICROS_PER_DAY, 0))
    events = stays.select("airport", F.inline(F.when(first <= last, F.concat(changes, midnights)).otherwise(changes)))
    instants = events.groupBy("airport", "at").agg(F.sum("change").alias("change")) \
        .withColumn("slot", F.floor(F.col("at") / F.lit(60 * MINUTE)))
    counted = with_running_total(instants, "airport", "slot", ["at"], "change", "aircraft")
    date = F.date_from_unix_date(F.floor(F.col("at") / F.lit(MICROS_PER_DAY)).cast("int")).alias("date")
    return counted.where("aircraft > 0").groupBy("airport", date) \
        .agg(F.max(F.struct("aircraft", (-F.col("at")).alias("before"))).alias("most")) \
        .select("airport", "date", F.col("most.aircraft").alias("peak"),
                F.timestamp_micros(-F.col("most.before")).alias("peak_at"))


def delay_chains(legs: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Unbroken runs of late legs of each aircraft, with the leg that began each.

    Legs of one run have the same number of punctual legs before them.
    """
    delay = (F.unix_micros("arr_at") - F.unix_micros("sched_arr_at")) / F.lit(MINUTE)
    flown = _flown(legs).select("tailnum", "slot", "sched_dep_at", "leg_id", "origin", delay.alias("delay")) \
        .withColumn("punctual", F.when(F.col("delay") > late_minutes, 0).otherwise(1))
    runs = with_running_total(flown, "tailnum", "slot", ["sched_dep_at", "leg_id"], "punctual", "before")
    return runs.where("punctual = 0").groupBy("tailnum", "before").agg(
        F.min(F.struct("sched_dep_at", "leg_id", "origin")).alias("first"),
        F.max(F.struct("sched_dep_at", "leg_id")).alias("last"),
        F.count("*").alias("legs"), F.max("delay").alias("max_delay")) \
        .select("tailnum", F.col("first.leg_id").alias("first_leg_id"), F.col("last.leg_id").alias("last_leg_id"),
                "first.origin", "legs", "max_delay")


def earliest_arrivals(legs: DataFrame, connection_minutes: int = 30) -> DataFrame:
    """When each airport can first be reached from the busiest one, per day by
    timetable, and with how few legs.

    Every round adds one leg to the journeys found in the round before, and
    keeps those that arrive earlier than any shorter journey. The results, one
    row per date and airport, are checkpointed each round; rounds end with the
    longest journey worth taking.
    """
    legs = current_legs(legs)
    busiest = legs.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
    start = busiest["origin"] if busiest else None
    hops = cut_lineage(legs.where(F.col("dest") != F.lit(start)).groupBy("service_date", "origin", "dest", "sched_dep_at")
                       .agg(F.min("sched_arr_at").alias("arrives_at")))
    place = ["service_date", F.col("dest").alias("airport")]
    found = cut_lineage(hops.where(F.col("origin") == F.lit(start)).groupBy(*place)
                        .agg(F.min("arrives_at").alias("arrives_at")).withColumn("legs", F.lit(1)))
    latest, number = found, 1
    while not latest.isEmpty():
        number += 1
        ready = latest.select("service_date", F.col("airport").alias("origin"), F.timestamp_micros(
            F.unix_micros("arrives_at") + connection_minutes * MINUTE).alias("ready_at"))
        onward = hops.join(ready, ["service_date", "origin"]).where("sched_dep_at >= ready_at") \
            .groupBy(*place).agg(F.min("arrives_at").alias("arrives_at")).withColumn("legs", F.lit(number))
        known = found.select("service_date", "airport", F.col("arrives_at").alias("known_at"))
        latest = cut_lineage(onward.join(known, ["service_date", "airport"], "left")
                             .where("known_at is null or arrives_at < known_at").drop("known_at"))
        found = cut_lineage(found.union(latest).groupBy("service_date", "airport")
                            .agg(F.min(F.struct("arrives_at", "legs")).alias("best"))
                            .select("service_date", "airport", "best.*"))
    return found
