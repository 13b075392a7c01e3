"""Column types found from the cells of a text table, such as a CSV, when some cells are dirty.

One pass counts, for every column, how many cells read as numbers, whole numbers and dates. A type
holds if nearly all cells of the column have it; the rest are set aside instead of turning the whole
column into text. Counts of parts of a table add up, so the result doesn't depend on how it is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.functions import parse
from hotelpulse.sources import files

#: The share of a column's filled cells that must have a type.
LEAST_SHARE = 0.95


def _cell(column: str) -> Column:
    return F.col(f"`{column}`")


def _filled(column: str) -> Column:
    return F.coalesce(~F.trim(_cell(column)).isin("", "NA"), F.lit(False))


def _whole(column: str) -> Column:
    text = F.trim(_cell(column))
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


_READ = {"bigint": _whole, "double": lambda c: parse.number(_cell(c)), "date": lambda c: parse.review_date(_cell(c))}


@dataclass(frozen=True)
class ColumnType:
    """A column's type, its filled cells, and those that don't fit."""

    column_name: str
    type: str
    num_filled: int
    num_misfits: int


def column_types(df: DataFrame, least_share: float = LEAST_SHARE) -> list[ColumnType]:
    """The type of each text column: bigint, double, date, or string if no other fits.

    Empty cells and 'NA' count as missing. A column whose numbers are not all whole is a double.
    """
    counts = [F.count_if(_filled(c)).alias(f"{i} filled") for i, c in enumerate(df.columns)]
    counts += [F.count_if(_filled(c) & read(c).isNotNull()).alias(f"{i} {t}") for i, c in enumerate(df.columns) for t, read in _READ.items()]
    row = df.agg(*counts).first().asDict()
    types = []
    for i, column in enumerate(df.columns):
        filled, whole, numbers, dates = (row[f"{i} {t}"] for t in ("filled", "bigint", "double", "date"))
        fitting = {"bigint": whole if whole == numbers else 0, "double": numbers, "date": dates}
        kind = next((t for t, n in fitting.items() if filled and n >= least_share * filled), "string")
        types.append(ColumnType(column, kind, filled, filled - fitting.get(kind, filled)))
    return types


def typed(df: DataFrame, types: list[ColumnType]) -> DataFrame:
    """The table with those types. Missing and misfitting cells are NULL; text columns stay as they are."""
    return df.select(*[(_READ[t.type](t.column_name) if t.type in _READ else _cell(t.column_name)).alias(t.column_name) for t in types])


def misfits(df: DataFrame, types: list[ColumnType]) -> DataFrame:
    """(column_name, cell): every filled cell that doesn't fit its column's type."""
    cells = [
        F.when(_filled(t.column_name) & _READ[t.type](t.column_name).isNull(), F.struct(F.lit(t.column_name).alias("column_name"), _cell(t.column_name).alias("cell")))
        for t in types
        if t.num_misfits
    ]
    if not cells:
        return df.sparkSession.createDataFrame([], "column_name string, cell string")
    return df.select(F.inline(F.array_compact(F.array(*cells))))


def load_typed_csv(spark: SparkSession, csv: str, out: str, least_share: float = LEAST_SHARE) -> list[ColumnType]:
    """Type a CSV with a header: writes ``table`` and ``misfits`` under ``out``, returns the types."""
    df = files.read_csv(spark, csv)
    types = column_types(df, least_share)
    typed(df, types).write.parquet(f"{out}/table")
    misfits(df, types).write.parquet(f"{out}/misfits")
    return types


def review_csv_typing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as CSV, load them with types, and return each column's type."""
    run = workspace.new_run(spark, "review_csv_typing")
    files.write_csv(tables.reviews(spark, data_dir), f"{run}/csv")
    types = load_typed_csv(spark, f"{run}/csv", run)
    return spark.createDataFrame([tuple(vars(t).values()) for t in types], "column_name string, type string, num_filled bigint, num_misfits bigint")
