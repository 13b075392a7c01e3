"""Jobs of several streams give what the batch reports give over the same rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import exports, scores, words
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs, services
from tests import oracle


def test_feed_replay_equals_the_batch_reports(spark, odd):
    reviews, stop = tables.reviews(spark, odd), StopWords(tables.stop_words(spark, odd))
    expected = exports.in_one_table(
        {
            "hotel_scores": scores.hotel_scores(reviews),
            "positive_words": words.positive_words(reviews, stop),
            "negative_words": words.negative_words(reviews, stop),
            "seasonal_scores": scores.seasonal_scores(reviews),
        }
    )
    oracle.assert_same(oracle.rows(services.review_feed_replay_job(spark, odd)), oracle.rows(expected))


def test_streams_of_a_service_survive_a_restart(spark, odd):
    base = tempfile.mkdtemp(prefix="service-")
    folder, out, cp = (os.path.join(base, p) for p in ("topic", "out", "cp"))
    messages, stop = tables.messages(spark, odd), StopWords(tables.stop_words(spark, odd))
    early = F.coalesce(F.col("offset") % 2 == 0, F.lit(False))
    for part in (early, ~early):
        messages.where(part).write.mode("append").parquet(folder)
        source = topic.read_topic_files(spark, folder)
        jobs.drain(services.start_live_reports(source, stop, f"{out}/live", f"{cp}/live"))
        jobs.drain(services.start_hotel_scorecard(source, stop, f"{out}/card", f"{cp}/card"))
    expected = words.hotel_scorecard(jobs.decode(messages), stop)
    oracle.assert_same(oracle.rows(services.read_hotel_scorecard(spark, f"{out}/card")), oracle.rows(expected))
    totals = {r.report: (r.num_rows, r.total) for r in services.live_report_totals(spark, f"{out}/live").collect()}
    assert set(totals) == set(jobs.LIVE_REPORTS)
    assert totals["kpi_overview"] == (1, messages.count())
    assert totals["message_rate"][1] == messages.where("timestamp is not null").count()
    assert totals["word_counts"][1] == words.positive_words(jobs.decode(messages), stop).agg(F.sum("count")).first()[0]
