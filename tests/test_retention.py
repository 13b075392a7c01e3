"""Removing replaced results keeps the current ones, and streams go on afterwards."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import words
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs, retention, sinks
from tests import oracle


def _size(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def test_replaced_results_go_and_streams_continue(spark, odd):
    base = tempfile.mkdtemp(prefix="retention-")
    out, cp = f"{base}/out", f"{base}/cp"
    messages, stop = tables.messages(spark, odd), StopWords(tables.stop_words(spark, odd))
    stored = retention.dashboard_tables(out, cp) | retention.trending_tables(f"{out}/trending", cp)

    def total_stale() -> int:
        return sum(table.num_stale(spark) for own in stored.values() for table, _ in own)

    for part in range(4):
        messages.where(F.pmod("offset", F.lit(4)) == part).write.mode("append").parquet(f"{base}/topic")
        source = topic.read_topic_files(spark, f"{base}/topic")
        jobs.drain([*jobs.start_review_dashboard(source, stop, out, cp).values(), jobs.start_trending_keywords(source, stop, f"{out}/trending", cp)])
        if part == 2:  # the fourth part arrives after a removal
            assert total_stale() > 0
            before = _size(out)
            assert retention.drop_replaced(spark, stored) and total_stale() == 0 and _size(out) < before
            assert retention.drop_replaced(spark, stored) == []
    retention.drop_replaced(spark, stored)
    assert total_stale() == 0
    reviews = jobs.decode(messages)
    oracle.assert_same(oracle.rows(jobs.read_dashboard(spark, out, "positive_words")), oracle.rows(words.positive_words(reviews, stop)))
    oracle.assert_same(oracle.rows(jobs.read_trending(spark, f"{out}/trending")), oracle.rows(words.trending_keywords(reviews, stop)))


def test_a_batch_that_may_run_again_keeps_its_start(spark):
    base = tempfile.mkdtemp(prefix="retention-")
    table = sinks.SnapshotTable(f"{base}/view")
    for batch in range(3):
        table.write(spark.range(batch + 1), batch)
    os.makedirs(f"{base}/cp/commits")
    for batch in range(2):  # the last batch is not committed
        open(f"{base}/cp/commits/{batch}", "w").close()
    assert sinks.committed_batch(spark, f"{base}/cp") == 1
    table.drop_replaced(spark, 1)
    assert sinks.finished_batches(spark, table.path) == [1, 2] and table.read(spark, before=2).count() == 2


def test_folders_of_other_processes_stay(spark):
    base = tempfile.mkdtemp(prefix="retention-")
    spark.range(3).write.parquet(f"{base}/batch_id=0")  # written past the table
    table = sinks.SnapshotTable(base)
    table.write(spark.range(1), 1)
    assert table.drop_replaced(spark, 1) == [] and os.path.isdir(f"{base}/batch_id=0")


def test_trending_words_leave_no_state_and_few_files(spark, odd):
    base = tempfile.mkdtemp(prefix="trending-")
    stop = StopWords(tables.stop_words(spark, odd))
    jobs.drain([jobs.start_trending_keywords(topic.read_topic_files(spark, tables.messages_path(odd)), stop, f"{base}/out", f"{base}/cp")])
    assert os.path.isdir(f"{base}/cp/trending/commits") and not os.path.exists(f"{base}/cp/trending/state")
    months = [files for d, _, files in os.walk(f"{base}/out/counts") if "period=" in d]
    assert months and all(len([f for f in files if f.endswith(".parquet")]) == 1 for files in months)
