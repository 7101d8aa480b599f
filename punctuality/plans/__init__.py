"""Jobs: each reads a folder of tables and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``; the folder holds ``flights.parquet``,
``weather.parquet``, ``metric_cache.parquet`` and ``aircraft_legs.parquet``. Jobs that write stages,
tables or models put them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import importlib.resources


def sql_text(name: str) -> str:
    """The SQL statement of a job's result, from ``plans/sql/<name>.sql``.

    Each file states in plain SQL, over tables named ``flights``, ``weather``,
    ``metric_cache`` and ``aircraft_legs``, what the job of that name returns; tests compare the
    job with it.
    """
    return importlib.resources.files("punctuality.plans").joinpath(
        "sql", f"{name}.sql").read_text()
