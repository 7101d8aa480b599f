"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame



def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("flights", "weather", "metric_cache", "aircraft_legs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, (int,)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(result: DataFrame, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert result.columns == cols, (result.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in result.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
