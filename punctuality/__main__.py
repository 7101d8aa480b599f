"""Command line: run the daily pipeline or any job over a folder of tables.

    python -m punctuality daily --tables /data/tables [--date 2024-12-30]
    python -m punctuality job monthly_delay_stats --tables /data/tables --out /data/out/monthly
    python -m punctuality list

Under ``spark-submit`` the session comes from the submit options; the
cluster's ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from datetime import date

from pyspark.sql import DataFrame

from punctuality.plans import cache, daily_run, histories, modeling, reports, rotations, staging, upserts
from punctuality.session import build_session

MODULES = (reports, staging, modeling, cache, upserts, histories, rotations)


def jobs() -> dict:
    """Every public job of (spark, tables_dir) in the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="punctuality")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="run the whole daily pipeline")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--date", type=date.fromisoformat, default=None)
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if args.command == "daily":
        daily_run.daily_delay_run(spark, args.tables, run_date=args.date).show()
    else:
        result = jobs()[args.name](spark, args.tables)
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
