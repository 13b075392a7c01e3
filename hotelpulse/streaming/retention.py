"""Keep stream outputs from growing on disk.

Streams write what changed and never touch what is there, so each batch leaves results that newer
ones replace. :func:`drop_replaced` removes those, whichever start of a stream wrote them, and keeps
what the current results need: a count that last changed long ago stays. It leaves checkpoints
alone and looks into them, so that a batch which may run again still finds what it starts from.

Only what the running process wrote itself is removed. Run it between batches, from the process that
keeps the streams going; readers that started before may have to start again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.streaming import jobs
from hotelpulse.streaming.sinks import ChangelogTable, MonthVersions, SnapshotTable, committed_batch

Table = ChangelogTable | MonthVersions | SnapshotTable


def dashboard_tables(out: str, checkpoint: str) -> dict[str, list[tuple[Table, str]]]:
    """The stored tables of each dashboard output, with the checkpoints of their streams."""
    return {name: [(jobs.dashboard_table(out, name), f"{checkpoint}/{name}")] for name in jobs.DASHBOARD_KEYS}


def trending_tables(out: str, checkpoint: str) -> dict[str, list[tuple[Table, str]]]:
    """The stored tables of the trending words."""
    counts, ranks = jobs.trending_tables(out)
    return {"trending_keywords": [(counts, f"{checkpoint}/trending"), (ranks, f"{checkpoint}/trending")]}


def drop_replaced(spark: SparkSession, outputs: dict[str, list[tuple[Table, str]]]) -> list[str]:
    """Remove all that newer results replaced from the outputs; return the removed folders."""
    return [folder for stored in outputs.values() for table, checkpoint in stored for folder in table.drop_replaced(spark, committed_batch(spark, checkpoint))]


def stored_report(spark: SparkSession, outputs: dict[str, list[tuple[Table, str]]], current: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(output, num_rows, total, num_stale): what each output holds now, and how many replaced
    results are still stored. ``current`` has each output's rows and the column to add up."""
    report = None
    for name, (rows, counted) in current.items():
        stale = sum(table.num_stale(spark) for table, _ in outputs[name])
        row = rows.agg(
            F.lit(name).alias("output"),
            F.count(F.lit(1)).alias("num_rows"),
            F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("total"),
            F.lit(stale).cast("bigint").alias("num_stale"),
        )
        report = row if report is None else report.unionByName(row)
    return report
