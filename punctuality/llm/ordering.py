"""Global order over a distributed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from punctuality.llm.grouping import stored

SPREAD = 1024


def sorted_table(df: DataFrame, *order: Column, partitions: int | None = None) -> DataFrame:
    """``df`` sorted from its first partition to its last.

    Rows that are equal in ``order`` may span several partitions, so a value
    that most rows have is still sorted by many tasks.
    """
    keys = [*order, F.col("_spread")]
    dealt = df.withColumn("_spread", F.monotonically_increasing_id() % SPREAD)
    dealt = dealt.repartitionByRange(partitions, *keys) if partitions else dealt.repartitionByRange(*keys)
    return dealt.sortWithinPartitions(*keys).drop("_spread")


def with_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with its row numbers 1, 2, 3, ... in ``order``; ties take any order.

    The rows are stored, as sorting reads them twice, and stored again with their
    partition and place. Only the sizes of the partitions, one row each, are then
    summed up in a single task.
    """
    place = F.monotonically_increasing_id()
    placed = stored(sorted_table(stored(df), *order).withColumn("_part", F.shiftright(place, 33))
                    .withColumn("_at", place.bitwiseAND((1 << 33) - 1)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_part").count() \
        .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(sizes), "_part") \
        .select(*df.columns, (F.col("_before") + F.col("_at") + 1).alias(name))
