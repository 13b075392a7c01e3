"""The merged review table against distinct rows of both sources, over batches and a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import quality
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs, merge
from tests import oracle


def test_merged_table_holds_each_review_once(spark, odd):
    base = tempfile.mkdtemp(prefix="merge-")
    folder, out, cp = (os.path.join(base, p) for p in ("topic", "out", "cp"))
    reviews, messages, stop = tables.reviews(spark, odd), tables.messages(spark, odd), StopWords(tables.stop_words(spark, odd))
    stored = reviews.limit(reviews.count() // 2).cache()
    merge.store_reviews(stored, stop, out)
    for part in (messages.where("offset % 2 = 0"), messages.where("offset % 3 != 1"), messages):  # many come again
        part.coalesce(1).write.mode("append").parquet(folder)
        source = topic.read_topic_files(spark, folder, max_files_per_trigger=1)
        jobs.drain([merge.start_review_merge(source, stop, out, cp)])
    got = merge.read_merged(spark, out).select(*merge.COLUMNS, "source")

    valid = jobs.quarantine_split(messages).where("kind = 'valid'")
    both = quality.clean_reviews(stored, stop).withColumn("source", F.lit("table")).unionByName(
        quality.clean_reviews(valid, stop).withColumn("source", F.lit("topic"))
    )
    expected = both.groupBy(*merge.COLUMNS).agg(F.min("source").alias("source"))
    assert got.where("source = 'topic'").count() > 0
    oracle.assert_same(oracle.rows(got), oracle.rows(expected))
