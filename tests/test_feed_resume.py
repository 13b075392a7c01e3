"""Publishing again after a break sends only what is missing, at offsets that go on."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.plans import exports
from hotelpulse.sources import topic


def test_a_broken_off_run_is_made_up_for(spark, odd):
    path = f"{tempfile.mkdtemp(prefix='resume-')}/topic"
    messages = exports.feed_messages(tables.reviews(spark, odd))
    steps = topic.publish_missing(messages, path, steps=4)
    next(steps), next(steps)
    steps.close()
    first = {tuple(r) for r in spark.read.parquet(path).select("partition", "offset", "value", "timestamp").collect()}
    assert 0 < len(first) < messages.count()
    list(topic.publish_missing(messages, path, steps=4))
    held = spark.read.parquet(path)
    records = {tuple(r) for r in held.select("partition", "offset", "value", "timestamp").collect()}
    assert first < records and len(records) == messages.count()
    assert list(topic.publish_missing(messages, path)) == list(range(8)) and held.count() == spark.read.parquet(path).count()

    got = {r.value: (r.num_records, r.num_clashes) for r in exports.published_values(spark, path).collect()}
    wanted = {r.value: (r["count"], 0) for r in messages.groupBy("value").count().collect()}
    assert got == wanted and max(n for n, _ in wanted.values()) > 1
    ends = held.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("last"), F.count_distinct("offset").alias("different"))
    assert all(r.n == r.last + 1 == r.different for r in ends.collect())


def test_only_steps_that_broke_off_halfway_compare_values(spark, monkeypatch):
    path = f"{tempfile.mkdtemp(prefix='resume-')}/topic"
    values = spark.createDataFrame([(str(i % 30),) for i in range(50)] + [(None,), (None,)], "value string")
    compared, lacking = [], topic._lacking
    monkeypatch.setattr(topic, "_lacking", lambda *rows: compared.append(rows) or lacking(*rows))
    steps = topic.publish_missing(values, path, steps=3)
    next(steps)
    steps.close()
    list(topic.publish_missing(values, path, steps=3))
    assert not compared and spark.read.parquet(path).count() == 52

    path = f"{path}-halfway"
    topic.publish_files(spark.createDataFrame([("0",), ("7",), (None,)], "value string"), path)  # "0" is wanted twice
    for _ in range(2):
        list(topic.publish_missing(values, path, steps=1))
    assert len(compared) == 1
    got = {r.value: (r.num_records, r.num_clashes) for r in exports.published_values(spark, path).collect()}
    assert got == {r.value: (r["count"], 0) for r in values.groupBy("value").count().collect()}
