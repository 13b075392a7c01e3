"""Aggregate expressions over parsed review scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean(value: Column | str) -> Column:
    """Exact mean of a decimal column as a double; NULL without values.

    Decimal sums are associative, so the mean does not change with the
    partitioning, the shuffle order or the number of executors.
    """
    v = F.col(value) if isinstance(value, str) else value
    n = F.count(v)
    return F.when(n > 0, F.sum(v).cast("double") / n)


def ratio_from(total: Column, count: Column) -> Column:
    """Mean from a stored decimal sum and count (for merged or windowed partial sums)."""
    return F.when(count > 0, total.cast("double") / count)


def satisfaction(value: Column | str, threshold: float = 8.0) -> Column:
    """Percentage of non-NULL scores at or above ``threshold``; NULL without scores."""
    v = F.col(value) if isinstance(value, str) else value
    n = F.count(v)
    return F.when(n > 0, F.lit(100.0) * F.count_if(v >= F.lit(threshold)) / n)
