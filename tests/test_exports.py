"""File-writing jobs: exact CSV and JSON round trips, the feed, the batch report set."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import exports, quality, scores, words
from hotelpulse.sources import files
from hotelpulse.streaming import jobs
from tests import oracle


def same(a, b, ordered=False):
    oracle.assert_same(oracle.rows(a), oracle.rows(b), ordered)


def test_csv_roundtrip_is_exact(spark, odd):
    reviews = tables.reviews(spark, odd)
    back = exports.review_csv_roundtrip_job(spark, odd)
    assert back.exceptAll(reviews).count() == 0
    assert reviews.exceptAll(back).count() == 0


def test_csv_roundtrip_edge_cells(spark):
    # made-up cells that stress quoting: padding, quotes, newlines, empty vs NULL, non-ASCII
    cells = [' padded ', 'say "hi"', 'line\nbreak', '', None, 'café, 很好', '"', ',', ' ']
    rows = [tuple(cells[(i + j) % len(cells)] for j in range(17)) for i in range(len(cells))]
    df = spark.createDataFrame(rows, tables.REVIEW_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "r")
    back = exports.csv_roundtrip(df, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_feed_decodes_back_to_rows(spark, odd):
    reviews = tables.reviews(spark, odd)
    values = exports.review_feed_publish_job(spark, odd)
    assert values.count() == reviews.count()
    decoded = jobs.decode(values.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                                        F.current_timestamp().alias("timestamp"), F.col("value").cast("binary").alias("value")))
    back = decoded.select(*tables.REVIEW_COLUMNS)
    assert back.exceptAll(reviews).count() == 0 and reviews.exceptAll(back).count() == 0
    first = json.loads(values.first().value)
    assert list(first.keys()) == list(tables.REVIEW_COLUMNS)


def test_document_export_round_trip(spark, sf001):
    got = exports.review_document_export_job(spark, sf001)
    expected = quality.clean_reviews_job(spark, sf001)
    same(got, expected)


def test_batch_report_writes_four_reports(spark, sf001):
    out = tempfile.mkdtemp(prefix="reports-")
    reviews = tables.reviews(spark, sf001)
    stop = StopWords(tables.stop_words(spark, sf001))
    for _ in range(2):  # a rerun replaces the earlier output
        paths = exports.write_batch_reports(reviews, stop, out)
    assert sorted(paths) == sorted(exports.REPORTS)
    written = files.read_csv(spark, paths["positive_words"])
    assert written.count() == words.positive_words(reviews, stop).count()
    same(exports.batch_review_report_job(spark, sf001), scores.hotel_scores(reviews), ordered=True)
