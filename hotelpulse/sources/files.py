"""Delimited-text and JSON files for reviews and reports.

The CSV options make a write-then-read round trip exact: doubled quotes as
the escape, multi-line records, no trimming of padding on write, and empty
text quoted so that it stays distinct from NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hotelpulse.tables import REVIEW_COLUMNS

CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# On read, an unquoted empty field is NULL and a quoted "" is empty text. The
# reader substitutes ``nullValue`` for unquoted empty fields and then turns
# that value into NULL, so it must differ from "" (which would make quoted
# empty text NULL too); control characters keep it from matching real text.
NULL_MARKER = "\u0000\u0001null\u0001\u0000"

CSV_READ = {
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header, replacing the folder's earlier content."""
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv`; every column text unless a schema is given.

    ``multiLine`` keeps quoted newlines inside a record; each file is then read
    by one task, so write many moderate files rather than one large one.
    """
    reader = spark.read.options(**CSV_READ)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """A review CSV, all 17 columns as text, found by their names in the header."""
    return read_csv(spark, path).select(*REVIEW_COLUMNS)


def write_json(df: DataFrame, path: str) -> None:
    """One JSON document per row, NULL fields written as null, replacing earlier content."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with its header and column types inferred from the data.

    Inference reads the input once more before the real read; prefer an
    explicit schema for large or repeated loads.
    """
    return spark.read.options(**CSV_READ).option("inferSchema", "true").csv(path)
