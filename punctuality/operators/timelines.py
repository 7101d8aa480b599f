"""Order-dependent figures over long timelines.

A key's rows are cut into slots of time. Windows see one slot; what a slot
needs from the others is summed up in one row per slot first. A key that most
rows have is thus spread over as many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, slot: str, order: list[str], fields: list[str]) -> DataFrame:
    """Add ``next``: ``order`` and ``fields`` of the key's next row, or NULL.

    ``slot`` must not decrease along ``order``, and neither may hold NULL.
    """
    row = F.struct(*order, *fields)
    heads = rows.groupBy(key, slot).agg(F.min(row).alias("_head"))
    later = heads.select(key, slot, F.lead("_head").over(Window.partitionBy(key).orderBy(slot)).alias("_later"))
    return rows.withColumn("next", F.lead(row).over(Window.partitionBy(key, slot).orderBy(*order))) \
        .join(later, [key, slot]).withColumn("next", F.coalesce("next", "_later")).drop("_later")


def with_running_total(rows: DataFrame, key: str, slot: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the key's sum of ``value`` up to and including each row."""
    earlier = Window.partitionBy(key).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(key, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = rows.groupBy(key, slot).agg(F.sum(value).alias("_total")) \
        .select(key, slot, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    return rows.withColumn(name, F.sum(value).over(so_far)) \
        .join(before, [key, slot]).withColumn(name, F.col(name) + F.col("_before")).drop("_before")
