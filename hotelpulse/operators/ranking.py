"""Top-k operators with a total order, so results never depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Filtering ``row_number`` by a literal lets Spark insert a group limit on
    both sides of the shuffle, so a group with millions of rows still only
    ships ``k`` candidates per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n.

    ``orderBy().limit()`` plans as a per-task top-n followed by one small
    merge; the ranking window then runs over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank, F.row_number().over(w))
