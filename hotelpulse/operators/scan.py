"""Running maximum along an ordered log, computed in parallel blocks.

A running maximum over one topic partition in offset order looks inherently
sequential, and a window over the whole partition would put a partition that
holds a third of the log into one task. Instead the log is cut into blocks of
consecutive offsets: each block's maximum is an ordinary aggregate, the
maxima of all earlier blocks come from a window over the (small) block
table, and only the rows inside one block are ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 16


def max_before(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str = "max_before",
    seed: DataFrame | None = None,
    block: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``key`` with smaller ``order``.

    ``seed`` (key, seed_max) supplies a maximum carried over from earlier
    input, e.g. the previous micro-batches of a stream. NULL when nothing
    precedes the row.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    per_block = blocked.groupBy(key, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(key, "_blk", F.max("_bmax").over(earlier).alias("_pmax"))
    if seed is not None:
        prefix = prefix.join(seed, key, "left").select(
            key, "_blk", F.greatest(F.col("_pmax"), F.col("seed_max")).alias("_pmax")
        )
    inside = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = blocked.withColumn("_imax", F.max(value).over(inside))
    joined = rows.join(prefix, [key, "_blk"], "left")
    return joined.withColumn(out, F.greatest(F.col("_imax"), F.col("_pmax"))).drop("_blk", "_imax", "_pmax")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")
