"""Plan shapes of the main reports, and laws that tie reports together."""

from __future__ import annotations

from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import scores, trends, words
from tests import oracle


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_report_plan(spark, sf0001):
    reviews = tables.reviews(spark, sf0001)
    stop = StopWords(tables.stop_words(spark, sf0001))
    for df in (
        scores.hotel_scores(reviews),
        scores.kpi_overview(reviews),
        words.positive_words(reviews, stop),
        words.top_words_per_hotel(reviews, stop),
        words.trending_keywords(reviews, stop),
        trends.rating_drop_alerts(reviews),
    ):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark, sf0001):
    reviews = tables.reviews(spark, sf0001)
    text = plan(scores.hotel_scores(reviews))
    assert "ReadSchema: struct<Hotel_Name:string,Reviewer_Score:string>" in text


def test_top_k_plans_limit_early(spark, sf0001):
    reviews = tables.reviews(spark, sf0001)
    stop = StopWords(tables.stop_words(spark, sf0001))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        per_group = plan(words.top_words_per_hotel(reviews, stop))
        overall = plan(words.top_keywords(reviews, stop, words.POSITIVE))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert per_group.count("WindowGroupLimit") >= 2
    assert "TakeOrderedAndProject" in overall


def test_aggregates_are_partial_before_shuffle(spark, sf0001):
    reviews = tables.reviews(spark, sf0001)
    stop = StopWords(tables.stop_words(spark, sf0001))
    text = plan(words.positive_words(reviews, stop))
    assert "partial_count" in text


def test_word_laws(spark, sf001):
    reviews = tables.reviews(spark, sf001)
    stop = StopWords(tables.stop_words(spark, sf001))
    summed = words.positive_words(reviews, stop).groupBy("word").agg(F.sum("count").alias("n"))
    freq = words.word_frequency(reviews, stop).where(F.col("positive_count") > 0).select("word", "positive_count")
    oracle.assert_same(oracle.rows(summed), oracle.rows(freq))


def test_volume_and_season_laws(spark, sf001):
    reviews = tables.reviews(spark, sf001)
    per_hotel = trends.hotel_monthly_volume(reviews).groupBy("period").agg(F.sum("num_reviews").alias("n"))
    oracle.assert_same(oracle.rows(per_hotel), oracle.rows(trends.review_volume(reviews)))
    total = scores.hotel_scores(reviews).agg(F.sum("num_reviews")).first()[0]
    assert total == reviews.count()


def test_repartitioning_changes_nothing(spark, odd):
    reviews = tables.reviews(spark, odd)
    shuffled = reviews.repartition(7, F.rand(seed=3))
    for build in (scores.hotel_scores, scores.seasonal_scores, trends.rating_trend, scores.kpi_overview):
        a = sorted(oracle.rows(build(reviews)), key=oracle._key)
        b = sorted(oracle.rows(build(shuffled)), key=oracle._key)
        assert a == b
