"""Streams over several micro-batches and across a stop and restart."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import scores, words
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs
from hotelpulse.streaming.sinks import SnapshotTable
from tests import oracle


def _write_slices(spark, data_dir, folder, slices, parts=3):
    """Write the topic into ``parts`` files by offset range; only slices listed are written."""
    messages = tables.messages(spark, data_dir)
    top = messages.agg(F.max("offset")).first()[0] + 1
    step = top // parts + 1
    for i in slices:
        chunk = messages.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"slice={i}"))
        time.sleep(1.1)  # distinct modification times keep the files in offset order


def _same(a, b, ordered=False):
    oracle.assert_same(oracle.rows(a), oracle.rows(b), ordered)


def test_dashboard_survives_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="restart-")
    topic_dir, out, cp = (os.path.join(base, p) for p in ("topic", "out", "cp"))
    stop = StopWords(tables.stop_words(spark, sf001))
    _write_slices(spark, sf001, topic_dir, [0, 1])
    source = topic.read_topic_files(spark, topic_dir, max_files_per_trigger=1)
    jobs.drain(list(jobs.start_review_dashboard(source, stop, out, cp).values()))
    _write_slices(spark, sf001, topic_dir, [2])
    source = topic.read_topic_files(spark, topic_dir, max_files_per_trigger=1)
    jobs.drain(list(jobs.start_review_dashboard(source, stop, out, cp).values()))
    decoded = jobs.decode(tables.messages(spark, sf001))
    _same(jobs.read_dashboard(spark, out, "hotel_scores"), scores.hotel_scores(decoded), ordered=True)
    _same(jobs.read_dashboard(spark, out, "positive_words"), words.positive_words(decoded, stop), ordered=True)
    _same(jobs.read_dashboard(spark, out, "seasonal_scores"), scores.seasonal_scores(decoded), ordered=True)


def test_rankings_and_feed_health_over_batches(spark, odd):
    base = tempfile.mkdtemp(prefix="batches-")
    topic_dir = os.path.join(base, "topic")
    stop = StopWords(tables.stop_words(spark, odd))
    _write_slices(spark, odd, topic_dir, [0, 1, 2])
    decoded = jobs.decode(tables.messages(spark, odd))

    out, cp = os.path.join(base, "top"), os.path.join(base, "top_cp")
    jobs.drain([jobs.start_top_words_per_hotel(topic.read_topic_files(spark, topic_dir, 1), stop, out, cp)])
    _same(SnapshotTable(out).read(spark).select("Hotel_Name", "polarity", "rank", "word", "count"), words.top_words_per_hotel(decoded, stop))

    out, cp = os.path.join(base, "late"), os.path.join(base, "late_cp")
    jobs.drain([jobs.start_late_records(topic.read_topic_files(spark, topic_dir, 1), out, cp)])
    streamed = SnapshotTable(out).read(spark).select("partition", "num_records", "num_late", "max_lateness_seconds")
    batch = jobs.late_records(tables.messages(spark, odd)).select("partition", "num_records", "num_late", "max_lateness_seconds")
    _same(streamed, batch)


def test_block_scan_matches_single_block(spark, odd):
    from hotelpulse.operators import scan

    m = tables.messages(spark, odd).select("partition", "offset", "timestamp")
    small = scan.max_before(m, "partition", "offset", "timestamp", block=7)
    whole = scan.max_before(m, "partition", "offset", "timestamp", block=1 << 40)
    _same(small, whole)


def test_changelog_compaction_keeps_the_table(spark):
    from hotelpulse.streaming.sinks import ChangelogTable

    path = os.path.join(tempfile.mkdtemp(prefix="changelog-"), "t")
    table = ChangelogTable(path, ["k"])
    table.write(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v long"), 0)
    table.write(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    assert table.compact(spark) == 1
    table.write(spark.createDataFrame([("b", 5), (None, 3)], "k string, v long"), 2)
    got = {r.k: r.v for r in table.read(spark).collect()}
    assert got == {"a": 2, "b": 5, None: 3}


def test_counts_add_up_without_stream_state_and_a_repeated_batch_changes_nothing(spark):
    from hotelpulse.streaming.sinks import TallyTable

    base = tempfile.mkdtemp(prefix="tally-")
    topic_dir, cp = os.path.join(base, "topic"), os.path.join(base, "cp")
    table = TallyTable(os.path.join(base, "t"), ["k"])
    for rows in (["a", "a", None], ["a", "b"], ["b", None]):
        spark.createDataFrame([(k,) for k in rows], "k string").coalesce(1).write.mode("append").parquet(topic_dir)
        source = spark.readStream.schema("k string").parquet(topic_dir)
        jobs.drain([jobs.start_tally(source, table, cp, jobs.DRAIN, "tally", compact_every=2)])
    expected = {"a": 3, "b": 2, None: 2}
    assert {r.k: r["count"] for r in table.read(spark).collect()} == expected
    assert os.listdir(table.path).count("compacted=1") == 1 and not os.path.exists(os.path.join(cp, "tally", "state"))
    again = spark.createDataFrame([("a", 1), ("b", 1)], "k string, count long")
    table.writer(compact_every=2)(again, 1)  # the batch that was compacted runs again
    assert {r.k: r["count"] for r in table.read(spark).collect()} == expected


def test_landing_writes_each_record_once_across_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="landing-")
    topic_dir, out, cp = (os.path.join(base, p) for p in ("topic", "out", "cp"))
    _write_slices(spark, odd, topic_dir, [0])
    jobs.drain([jobs.start_message_decode(topic.read_topic_files(spark, topic_dir, 1), out, cp)])
    _write_slices(spark, odd, topic_dir, [1, 2])
    jobs.drain([jobs.start_message_decode(topic.read_topic_files(spark, topic_dir, 1), out, cp)])
    landed = spark.read.parquet(out)
    total = tables.messages(spark, odd).count()
    assert landed.count() == total
    assert landed.select("partition", "offset").distinct().count() == total
    _same(landed, jobs.decode(tables.messages(spark, odd)))


def test_trending_keywords_over_batches_and_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="trending-")
    topic_dir, out, cp = (os.path.join(base, p) for p in ("topic", "out", "cp"))
    stop = StopWords(tables.stop_words(spark, sf001))
    _write_slices(spark, sf001, topic_dir, [0, 1])
    jobs.drain([jobs.start_trending_keywords(topic.read_topic_files(spark, topic_dir, 1), stop, out, cp)])
    _write_slices(spark, sf001, topic_dir, [2])
    jobs.drain([jobs.start_trending_keywords(topic.read_topic_files(spark, topic_dir, 1), stop, out, cp)])
    expected = words.trending_keywords(jobs.decode(tables.messages(spark, sf001)), stop)
    _same(jobs.read_trending(spark, out), expected)


def test_dashboard_compacting_every_batch_keeps_results(spark, odd):
    base = tempfile.mkdtemp(prefix="compacting-")
    topic_dir, out, cp = (os.path.join(base, p) for p in ("topic", "out", "cp"))
    stop = StopWords(tables.stop_words(spark, odd))
    _write_slices(spark, odd, topic_dir, [0, 1, 2])
    source = topic.read_topic_files(spark, topic_dir, max_files_per_trigger=1)
    jobs.drain(list(jobs.start_review_dashboard(source, stop, out, cp, compact_every=2).values()))
    assert any(name.startswith("compacted=") for name in os.listdir(os.path.join(out, "hotel_scores")))
    decoded = jobs.decode(tables.messages(spark, odd))
    _same(jobs.read_dashboard(spark, out, "hotel_scores"), scores.hotel_scores(decoded), ordered=True)
    _same(jobs.read_dashboard(spark, out, "negative_words"), words.negative_words(decoded, stop), ordered=True)


def test_changelog_retires_only_its_own_redundant_folders(spark):
    from hotelpulse.streaming.sinks import ChangelogTable

    path = os.path.join(tempfile.mkdtemp(prefix="retire-"), "t")
    # a folder from an earlier run, which this instance must never remove
    spark.createDataFrame([("z", 9)], "k string, v long").write.parquet(os.path.join(path, "batch_id=0"))
    table = ChangelogTable(path, ["k"])
    write = table.writer(compact_every=1)
    for i, rows in enumerate([[("a", 1)], [("b", 2)], [("a", 3)]], start=1):
        write(spark.createDataFrame(rows, "k string, v long"), i)
    names = sorted(os.listdir(path))
    # after compacting at 3, everything up to the previous compaction (2) is redundant
    assert "batch_id=0" in names
    assert not {"batch_id=1", "batch_id=2", "compacted=1"} & set(names)
    assert {"batch_id=3", "compacted=2", "compacted=3"} <= set(names)
    assert {r.k: r.v for r in table.read(spark).collect()} == {"a": 3, "b": 2, "z": 9}
