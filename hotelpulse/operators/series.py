"""Calendar-month series: values of the month before and of trailing months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def months_back(partition: Sequence[str], month_idx: str, start: int, end: int):
    """A window over the calendar months ``start``..``end`` relative to the row's month.

    The frame is by value, not by row, so a missing month is never bridged.
    """
    return Window.partitionBy(*partition).orderBy(F.col(month_idx)).rangeBetween(start, end)


def previous_month(value: Column, partition: Sequence[str], month_idx: str) -> Column:
    """``value`` of the immediately preceding calendar month, NULL when there is no row."""
    return F.max(value).over(months_back(partition, month_idx, -1, -1))
