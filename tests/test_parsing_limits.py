"""Values and sizes beyond the usual ones come through whole."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hotelpulse import cli, tables, workspace
from hotelpulse.functions import parse
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import exports, learning, scores
from hotelpulse.sources import files, topic
from hotelpulse.streaming import jobs
from tests import oracle


def test_long_numbers_are_kept(spark):
    df = spark.createDataFrame([("123456789012", "7.123456789"), ("7.5\n", "-0.00000001"), ("1e3", "9" * 400)], "s string, x string")
    got = df.select(parse.score("s").cast("double").alias("s"), parse.number("x").alias("x")).collect()
    assert [r.s for r in got] == [123456789012.0, None, None]
    assert [r.x for r in got] == [7.123456789, -0.00000001, None]


def test_leaderboards_longer_than_fifty(spark):
    changed = spark.range(200).select(F.lit("positive").alias("polarity"), F.lit("h").alias("Hotel_Name"), F.col("id").cast("string").alias("word"), F.col("id").alias("count"))
    assert jobs.merge_top(None, changed, ["polarity"], {"positive": 80, "negative": 5}).count() == 80


def test_csv_columns_are_found_by_name(spark, odd):
    reviews = tables.reviews(spark, odd)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "r")
    files.write_csv(reviews.select(*reversed(reviews.columns)), path)
    back = files.read_review_csv(spark, path)
    assert back.columns == reviews.columns and back.exceptAll(reviews).isEmpty() and reviews.exceptAll(back).isEmpty()
    out = tempfile.mkdtemp(prefix="reports-")
    rows = exports.csv_batch_report(spark, path, StopWords(tables.stop_words(spark, odd)), out)
    got = rows.where("report = 'hotel_scores'").select("Hotel_Name", "avg_score", F.col("count").alias("num_reviews"))
    oracle.assert_same(oracle.rows(got), oracle.rows(scores.hotel_scores(reviews)))


def test_published_feed_can_be_streamed(spark, sf0001):
    reviews = tables.reviews(spark, sf0001)
    base = tempfile.mkdtemp(prefix="feed-")
    topic.publish_files(exports.feed_messages(reviews), f"{base}/topic")
    source = topic.read_topic_files(spark, f"{base}/topic")
    queries = jobs.start_review_dashboard(source, StopWords(tables.stop_words(spark, sf0001)), f"{base}/out", f"{base}/cp")
    jobs.drain(list(queries.values()))
    oracle.assert_same(oracle.rows(jobs.read_dashboard(spark, f"{base}/out", "hotel_scores")), oracle.rows(scores.hotel_scores(reviews)), ordered=True)


def test_hotels_in_one_place_form_one_region(spark):
    rows = [(f"h{i}", "a", "48.1", "16.3") for i in range(5)]
    got = learning.hotel_geo_clusters(spark.createDataFrame(rows, "Hotel_Name string, Hotel_Address string, lat string, lng string"))
    assert {r.cluster for r in got.collect()} == {0}


def test_stream_command_asks_for_stop_words(spark):
    with pytest.raises(SystemExit):
        cli.main(["stream", "dashboard", "--topic-files", "t", "--out", "o", "--checkpoint", "c", "--once"], spark)


def test_reruns_share_a_stable_folder(spark, sf0001):
    exports.batch_review_report_job(spark, sf0001)
    exports.batch_review_report_job(spark, sf0001)
    folder = workspace.stable(spark, "batch_review_report", sf0001)
    assert sorted(os.listdir(folder.removeprefix("file:"))) == sorted(exports.REPORTS)
