"""The whole daily run as one job.

ingest flights (exact seeded sample) and weather -> bucket departures and
arrivals -> merge same-day pairs with weather -> load a sample of the pairs
into the warehouse table -> month-by-category report and pivot over it ->
train, evaluate and save the classifier -> upsert the category counts into
the cache and stamp ``last_update`` -> remove the staging folder.

Every output goes to a path fixed by the input folder and the run date and
is written in overwrite mode, so rerunning a stopped run replaces each of
its outputs. Only the run's own staging folder is deleted at the end.
"""

from __future__ import annotations

import logging
import posixpath
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.operators import metrics_kv as kv
from punctuality.operators import model as ml
from punctuality.operators import pairing
from punctuality.operators import reports as ops
from punctuality.plans import inputs
from punctuality.plans.cache import ClientFactory, updated_cache
from punctuality.plans.modeling import fit_on_pairs, score_test_pairs, split_pairs
from punctuality.plans.runs import run_dir
from punctuality.plans.staging import (FRACTION, SEED, fact_category_counts, fact_table,
                                       load_sampled_pairs, monthly_fact_report, sampled_flights)
from punctuality.session import delete_path
from punctuality.sources import export_csv, load_table, read_stage, write_stage

log = logging.getLogger("punctuality")


def daily_delay_run(spark: SparkSession, tables_dir: str, run_date: date | None = None,
                    fraction: float = FRACTION, seed: int = SEED,
                    run_time: datetime | None = None, client_factory: ClientFactory | None = None,
                    jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Run the pipeline once for ``run_date``; returns the stage row counts
    (clean, sampled, merged, loaded, report, published).

    With ``client_factory`` the counts also go to a live key-value store, with
    ``jdbc_url`` the fact table also goes to a database, as ``fact_flights``.
    """
    run_time = run_time or datetime.now(timezone.utc)
    run_date = run_date or run_time.date()
    root = run_dir(spark, tables_dir, "daily", run_date.isoformat())
    staging = posixpath.join(root, "staging")

    def stage(df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(staging, name)
        write_stage(df, path)
        return read_stage(spark, path)

    sample, clean_n, sampled_n = sampled_flights(spark, tables_dir, fraction, seed)
    sample = stage(sample, "flights_sample")
    log.info("flight sample size: %d", sampled_n)
    weather = stage(inputs.weather(spark, tables_dir), "weather")
    stage(pairing.departure_status(sample), "departures")
    stage(pairing.arrival_status(sample), "arrivals")

    merged = stage(pairing.pair_counts(sample, weather), "merged")
    merged_n = pairing.count_copies(merged)
    log.info("merged rows: %d", merged_n)

    table = fact_table(spark, tables_dir)
    _, loaded_n = load_sampled_pairs(merged, fraction, seed, table, posixpath.join(root, "warehouse", "fact_flights"))
    if jdbc_url:
        load_table(spark.table(table), "fact_flights", jdbc_url=jdbc_url, jdbc_properties=jdbc_properties)
    log.info("loaded %d rows into %s", loaded_n, table)

    report = monthly_fact_report(spark, table)
    report_path = posixpath.join(root, "reports", "monthly_stats")
    write_stage(report, report_path)
    report = read_stage(spark, report_path)
    write_stage(ops.monthly_pivot(report), posixpath.join(root, "reports", "monthly_pivot"))
    export_csv(report.orderBy(F.asc_nulls_last("month"), "delay_category"),
               posixpath.join(root, "reports", "monthly_stats_csv"), single_file=True)
    report_n = report.count()

    split = stage(split_pairs(merged, seed), "split")
    model = fit_on_pairs(split)
    ml.save_model(model, posixpath.join(root, "models", "delay_classifier"))
    write_stage(ml.classification_report(score_test_pairs(model, split), copies="test_rows"),
                posixpath.join(root, "reports", "classification_report"))

    counts = fact_category_counts(spark, table)
    fields = stage(kv.category_fields(counts, {"count": "count"}), "cache_counts")
    published_n = fields.count()
    write_stage(updated_cache(spark, tables_dir, fields, run_time, client_factory), posixpath.join(root, "cache"))

    delete_path(spark, staging)
    rows = [("clean", clean_n), ("sampled", sampled_n), ("merged", merged_n),
            ("loaded", loaded_n), ("report", report_n), ("published", published_n)]
    return spark.createDataFrame(rows, "stage string, rows bigint")
