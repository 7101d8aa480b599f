"""Reading the raw inputs with explicit schemas, bound by column name.

Parquet and CSV are both supported. Columns are matched by name, so files with
reordered or extra columns read the same; a required column that is missing is
an error rather than a silent column of NULLs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctuality import schemas
from punctuality.session import path_exists

# Texts that stand for a missing value in a CSV file, in any column.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path of the table ``name`` inside a folder of tables: Parquet, or the
    CSV file if only that exists."""
    path = posixpath.join(tables_dir.rstrip("/"), name)
    if not path_exists(spark, f"{path}.parquet") and path_exists(spark, f"{path}.csv"):
        return f"{path}.csv"
    return f"{path}.parquet"


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.lower().rstrip("/").endswith(".csv") else "parquet"


def _csv_value(text: Column, field: T.StructField) -> Column:
    """A CSV field as the column's type. Whole numbers may be written as 12.0,
    as tools do that saw a missing value; they are read without rounding."""
    text = F.when(~text.isin(MISSING_TOKENS), text)
    if isinstance(field.dataType, T.StringType):
        return text
    plain = F.trim(text)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        plain = F.regexp_replace(plain, r"\.0*$", "")
    value = plain.try_cast(field.dataType)
    error = F.concat(F.lit(f"column {field.name}: not a {field.dataType.simpleString()}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(error)).otherwise(value)


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               required: list[str] | None = None, fmt: str | None = None, multi_line: bool = False,
               absent_as_null: bool = True) -> DataFrame:
    """Read ``path`` and return exactly the columns of ``schema``, in order.

    ``required`` columns must exist in the file (all of ``schema`` by default);
    optional absent columns come back as typed NULLs, or not at all without
    ``absent_as_null``. In CSV files, fields may be quoted; with ``multi_line``
    they may hold line breaks, but each file is then read by one task.
    Missing-value texts (``MISSING_TOKENS``)
    become NULL, and a value that cannot be read as its column's type stops the
    job with an error that names the column.
    """
    fmt = _format_of(path, fmt)
    required = list(schema.fieldNames() if required is None else required)
    if fmt == "csv":
        raw = spark.read.options(header=True, multiLine=multi_line, escape='"').csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    present = set(raw.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name not in present:
            if absent_as_null:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(field.name)
        if fmt == "csv":
            col = _csv_value(col, field)
        else:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return raw.select(*cols)


def read_flights(spark: SparkSession, path: str, fmt: str | None = None,
                 required: list[str] | None = None, **options: bool) -> DataFrame:
    """The raw flight feed with its eighteen columns.

    The ten working columns are required; the others may be absent. ``options``
    are those of ``read_table``.
    """
    return read_table(spark, path, schemas.FLIGHTS,
                      required=required or schemas.WORKING_COLUMNS, fmt=fmt, **options)


def read_weather(spark: SparkSession, path: str, fmt: str | None = None, **options: bool) -> DataFrame:
    """Daily weather readings, every row and all eight columns."""
    return read_table(spark, path, schemas.WEATHER, fmt=fmt, **options)


def read_metric_cache(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The key-value cache as (key, field, value) rows."""
    return read_table(spark, path, schemas.METRIC_CACHE, required=["key", "value"], fmt=fmt)
