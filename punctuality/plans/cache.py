"""Publishing delay metrics to the key-value cache.

The cache is kept as a (key, field, value) table. A publish upserts the
category fields, leaves every other row as it was and then stamps
``last_update``; the new cache is written as a table under the run folder
and returned. With a ``client_factory`` the updated rows also go to a live
store, ``last_update`` last.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators import metrics_kv as kv
from punctuality.operators import pairing
from punctuality.operators import reports as ops
from punctuality.plans import inputs
from punctuality.plans.runs import run_dir
from punctuality.plans.staging import fact_category_counts, fact_table, load_fact_flights
from punctuality.session import cut_lineage
from punctuality.sources import read_stage, write_stage

ClientFactory = Callable[[], kv.KeyValueClient]


def latest_delivery(spark: SparkSession, tables_dir: str) -> datetime:
    """The feed's latest loaded_at: the moment its figures are as of."""
    latest = inputs.flights(spark, tables_dir).agg(F.max("loaded_at")).collect()[0][0]
    return latest or datetime.now(timezone.utc)


def _pair_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = pairing.pair_category_totals(
        inputs.clean(spark, tables_dir), inputs.weather(spark, tables_dir), by=())
    return ops.category_stats(totals)


def updated_cache(spark: SparkSession, tables_dir: str, fields: DataFrame, as_of: datetime,
                  client_factory: ClientFactory | None = None) -> DataFrame:
    """The folder's cache with ``fields`` and ``last_update`` upserted."""
    updates = cut_lineage(fields.unionByName(kv.refresh_marker(spark, as_of)))
    if client_factory:
        kv.publish(updates, client_factory)
    return kv.upsert_cache(inputs.metric_cache(spark, tables_dir), updates)


def _write_cache(spark: SparkSession, cache: DataFrame, tables_dir: str, name: str) -> DataFrame:
    path = run_dir(spark, tables_dir, "cache", name)
    write_stage(cache, path)
    return read_stage(spark, path)


def delay_metrics_kv(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Cache rows for the pair count of each category, plus ``last_update``
    (as of the latest delivery unless given)."""
    as_of = as_of or latest_delivery(spark, tables_dir)
    stats = _pair_category_stats(spark, tables_dir)
    rows = kv.category_fields(stats, {"count": "num_flights"})
    return rows.unionByName(kv.refresh_marker(spark, as_of))


def publish_category_metrics(spark: SparkSession, tables_dir: str,
                             as_of: datetime | None = None,
                             client_factory: ClientFactory | None = None) -> DataFrame:
    """Upsert count and mean total delay per category over all pairs into
    the cache, then stamp ``last_update``; returns the new cache."""
    as_of = as_of or latest_delivery(spark, tables_dir)
    stats = _pair_category_stats(spark, tables_dir)
    fields = kv.category_fields(stats, {"count": "num_flights", "avg_delay": "avg_delay"})
    cache = updated_cache(spark, tables_dir, fields, as_of, client_factory)
    return _write_cache(spark, cache, tables_dir, "category_metrics")


def publish_delay_counts(spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
                         load: bool = True, client_factory: ClientFactory | None = None) -> DataFrame:
    """Upsert the fact table's per-category counts into the cache, then
    stamp ``last_update`` with the run time. With ``load`` the fact table is
    (re)loaded first, as in the daily run."""
    table = fact_table(spark, tables_dir)
    if load:
        load_fact_flights(spark, tables_dir, table=table)
    counts = fact_category_counts(spark, table)
    fields = kv.category_fields(counts, {"count": "count"})
    cache = updated_cache(spark, tables_dir, fields, as_of or datetime.now(timezone.utc), client_factory)
    return _write_cache(spark, cache, tables_dir, "delay_counts")


def sync_route_cache(spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
                     client_factory: ClientFactory | None = None) -> DataFrame:
    """The changes that bring the cache's per-route figures up to date. With a
    ``client_factory`` they are applied to a live store, ``last_update`` last,
    also when there are none."""
    fields = cut_lineage(kv.route_fields(inputs.clean(spark, tables_dir)))
    changes = cut_lineage(kv.cache_changes(inputs.metric_cache(spark, tables_dir), fields, kv.ROUTE_PREFIX))
    if client_factory:
        kv.apply_changes(changes, client_factory, as_of or datetime.now(timezone.utc))
    return changes
