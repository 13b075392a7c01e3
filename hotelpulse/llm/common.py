"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables

#: Rows a Python task turns into Python objects at a time, so that long texts stay within memory.
ROWS_AT_A_TIME = 250


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(tables.path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human labels of some documents: doc_id, quality, toxic."""
    return spark.read.parquet(tables.path(data_dir, "labels"))


def packed(df: DataFrame, **named: Column) -> DataFrame:
    """The whole input row as one struct ``row`` beside the named columns, so that no input
    column can clash with a working column. ``select("row.*")`` gives the input row back."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in named.items()])


def known_as(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A document's id as a long; one without an id is known by a hash of its text."""
    return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col))


def parts(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_A_TIME) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as Python strings, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
