"""Key-value metrics: the cache as a (key, field, value) table.

A hash key holds fields (``delay:late`` / ``count``); a plain key has a NULL
field (``last_update``). Publishing upserts field values, never deletes keys
and sets no expiry, so keys of categories no longer produced stay as they
were. ``last_update`` is always written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.functions import iso_utc, normalize_code
from punctuality.schemas import METRIC_CACHE

KEY_PREFIX = "delay:"
ROUTE_PREFIX = "route:"
REFRESH_KEY = "last_update"


def category_fields(stats: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Cache rows from per-category figures.

    ``fields`` maps a field name to a column of ``stats``; counts are written
    as plain integers, other numbers with six decimals.
    """
    rows = []
    for field, column in fields.items():
        col = F.col(column)
        dtype = dict(stats.dtypes)[column]
        text = (col.cast("long").cast("string") if dtype in ("bigint", "int")
                else F.format_string("%.6f", col))
        rows.append(F.struct(
            F.concat(F.lit(KEY_PREFIX), F.col("delay_category")).alias("key"),
            F.lit(field).alias("field"), text.alias("value")))
    return stats.select(F.inline(F.array(*rows)))


def route_fields(clean: DataFrame) -> DataFrame:
    """Cache rows with the flights and the mean total delay of every route.

    Delays are summed as decimals, so a mean is rounded once, halves away from
    zero.
    """
    total = F.sum(F.col("dep_delay").cast("decimal(20,6)") + F.col("arr_delay").cast("decimal(20,6)"))
    mean = F.round(total.cast("decimal(24,6)") / F.count("*").cast("decimal(12,0)"), 4)
    origin, dest = (normalize_code(F.col(c)) for c in ("origin", "dest"))
    return clean.groupBy(F.concat(F.lit(ROUTE_PREFIX), origin, F.lit("-"), dest).alias("key")).agg(
        F.count("*").cast("string").alias("count"), mean.cast("decimal(22,4)").cast("string").alias("avg_delay")) \
        .select("key", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))
                                          for f in ("count", "avg_delay")])))


def cache_changes(cache: DataFrame, fields: DataFrame, prefix: str) -> DataFrame:
    """``(key, field, change, old_value, new_value)`` for the entries of
    ``cache`` that must change to hold ``fields``: inserts, updates, and deletes
    of every entry under a key that starts with ``prefix`` and is not among the
    keys of ``fields``."""
    old = cache.select("key", "field", F.col("value").alias("old_value"), F.lit(True).alias("found"))
    written = fields.withColumnRenamed("value", "new_value").join(old, ["key", "field"], "left") \
        .where(~F.col("new_value").eqNullSafe(F.col("old_value"))) \
        .withColumn("change", F.when(F.col("found"), "update").otherwise("insert"))
    gone = old.where(F.col("key").startswith(prefix)).join(fields.select("key").distinct(), "key", "left_anti") \
        .withColumn("change", F.lit("delete")).withColumn("new_value", F.lit(None).cast("string"))
    columns = ["key", "field", "change", "old_value", "new_value"]
    return written.select(columns).union(gone.select(columns))


def refresh_marker(spark: SparkSession, as_of: datetime) -> DataFrame:
    """The single ``last_update`` row: ``as_of`` as ISO text in UTC."""
    return spark.createDataFrame([(REFRESH_KEY, None, iso_utc(as_of))], METRIC_CACHE)


def upsert_cache(cache: DataFrame, updates: DataFrame) -> DataFrame:
    """``cache`` with each (key, field) of ``updates`` inserted or replaced."""
    kept = cache.join(
        updates.select(F.col("key").alias("_k"), F.col("field").alias("_f")),
        (F.col("key") == F.col("_k")) & F.col("field").eqNullSafe(F.col("_f")),
        "left_anti")
    return kept.select("key", "field", "value").unionByName(
        updates.select("key", "field", "value"))


class KeyValueClient(Protocol):
    """What ``publish`` and ``apply_changes`` need of a key-value store client."""

    def hset(self, key: str, mapping: dict[str, str]) -> object: ...

    def set(self, key: str, value: str) -> object: ...

    def hdel(self, key: str, field: str) -> object: ...

    def delete(self, key: str) -> object: ...


def publish(kv: DataFrame, client_factory: Callable[[], KeyValueClient]) -> None:
    """Send hash fields from the executors, then plain keys from the driver.

    ``client_factory`` is called once per partition on the executors, so the
    client need not be serialisable. Plain keys (``last_update``) go last,
    after every field has been written.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        for row in rows:
            client.hset(row["key"], mapping={row["field"]: row["value"]})

    kv.filter(F.col("field").isNotNull()).foreachPartition(send)
    client = client_factory()
    for row in kv.filter(F.col("field").isNull()).select("key", "value").toLocalIterator():
        client.set(row["key"], row["value"])


def apply_changes(changes: DataFrame, client_factory: Callable[[], KeyValueClient], as_of: datetime) -> None:
    """Apply ``cache_changes`` from the executors, then set ``last_update``.

    Each change can be applied twice without harm, as a retried task does.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        for row in rows:
            if row["change"] != "delete":
                client.hset(row["key"], mapping={row["field"]: row["new_value"]})
            elif row["field"] is None:
                client.delete(row["key"])
            else:
                client.hdel(row["key"], row["field"])

    changes.foreachPartition(send)
    client_factory().set(REFRESH_KEY, iso_utc(as_of))
