"""Live reports over several micro-batches and a restart, and the space their outputs take."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hotelpulse import cli, tables
from hotelpulse.functions.text import StopWords
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs
from hotelpulse.streaming.sinks import MonthVersions, SnapshotTable
from tests import oracle


@pytest.fixture(scope="module")
def slices(spark, odd):
    """The topic in three parts, by offset."""
    messages = tables.messages(spark, odd)
    step = messages.agg(F.max("offset")).first()[0] // 3 + 1
    return [messages.where(F.floor(F.col("offset") / step) == i).coalesce(1) for i in range(3)]


@pytest.mark.parametrize("name", sorted(jobs.LIVE_REPORTS))
def test_live_report_survives_restart(spark, odd, slices, name):
    base = tempfile.mkdtemp(prefix="live-")
    folder, out, cp = (os.path.join(base, p) for p in ("topic", "out", "cp"))
    report = jobs.LIVE_REPORTS[name]
    stop = StopWords(tables.stop_words(spark, odd)) if report.counts_words else None
    for parts in (slices[:2], slices[2:]):
        for part in parts:
            part.write.mode("append").parquet(folder)
        source = topic.read_topic_files(spark, folder, max_files_per_trigger=1)
        jobs.drain([jobs.start_live_report(name, source, out, cp, stop)])
    whole = report.aggregate(tables.messages(spark, odd), stop)
    expected = (report.view(whole) if report.view else whole).select(*report.columns)
    oracle.assert_same(oracle.rows(jobs.read_live_report(spark, name, out)), oracle.rows(expected))


def test_publish_and_live_report_commands(spark, sf0001):
    base = tempfile.mkdtemp(prefix="publish-")
    folder, out = os.path.join(base, "topic"), os.path.join(base, "out")
    cli.main(["publish", "--data", sf0001, "--topic-files", folder], spark)
    cli.main(["stream", "kpi-overview", "--topic-files", folder, "--out", out, "--checkpoint", f"{base}/cp", "--once"], spark)
    expected = cli.REPORTS["kpi_overview"](spark, sf0001)
    oracle.assert_same(oracle.rows(jobs.read_live_report(spark, "kpi_overview", out)), oracle.rows(expected))


def test_snapshots_take_bounded_space_and_leave_other_runs_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "t")
    spark.range(1).write.parquet(f"{path}/batch_id=0")  # as another process would
    table = SnapshotTable(path, keep=3)
    for i in range(1, 9):
        table.write(spark.range(i), i)
    assert sorted(os.listdir(path)) == ["batch_id=0", "batch_id=6", "batch_id=7", "batch_id=8"]
    assert table.read(spark).count() == 8
    assert table.read(spark, before=8).count() == 7


def test_month_versions_take_bounded_space(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="months-"), "t")
    may, june = datetime.date(2021, 5, 1), datetime.date(2021, 6, 1)
    rows = lambda n, *months: spark.createDataFrame([("w", n, m) for m in months], "word string, n long, period date")
    table = MonthVersions(path, rows(0, may).schema, keep=2)
    table.write(rows(0, may, june), 0, [may, june])
    for i in range(1, 5):
        table.write(rows(i, may), i, [may])
    assert sorted(v for v in os.listdir(f"{path}/period=2021-05-01") if v.startswith("v=")) == ["v=3", "v=4"]
    assert {(r.period, r.n) for r in table.read(spark).collect()} == {(may, 4), (june, 0)}
