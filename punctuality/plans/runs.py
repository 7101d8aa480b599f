"""Where a job's outputs live: one folder per input folder.

Stages, the warehouse table's files, models and the published cache of the
jobs over one folder of tables live under
``<spark.checkpoint.dir>/punctuality/runs/<name>-<hash>``, so runs over
different inputs never overwrite each other and a rerun replaces its own
outputs.
"""

from __future__ import annotations

import hashlib
import posixpath
import re

from pyspark.sql import SparkSession

from punctuality.session import work_dir


def run_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    base = posixpath.basename(tables_dir.rstrip("/")) or "tables"
    slug = re.sub(r"[^A-Za-z0-9_.-]", "_", base)
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return posixpath.join(work_dir(spark, "runs", f"{slug}-{digest}"), *parts)
