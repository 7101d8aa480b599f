"""Report export for readers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as a CSV folder with a header, replacing it.

    With ``single_file`` the rows go through one task into one file with a
    single header line, which outside readers open directly; use it only for
    tables of bounded size such as the monthly report (months x categories).
    Otherwise each part file carries its own header.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
