"""Hand-worked cases for the core analyses on a few odd rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hotelpulse.functions import parse
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import scores, trends, words

ROWS = [
    ("Alpha", "8/3/2017", "9.0", "Great staff, GREAT view!", "Not clean"),
    ("Alpha", "08/15/2016", "7.0", "The café and wi-fi", None),
    ("Alpha", "2/30/2017", "unrated", None, "didn't sleep"),
    ("Beta", "12/1/2015", None, "it was very", "room_12 24h noise"),
    (None, "2017-08-03", "5.5", "great", "..."),
]
SCHEMA = "Hotel_Name string, Review_Date string, Reviewer_Score string, Positive_Review string, Negative_Review string"


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def stop(spark):
    return StopWords(spark.createDataFrame([(w,) for w in "the and it was very not no a i".split()], "word string"))


def test_hotel_scores(reviews):
    got = [tuple(r) for r in scores.hotel_scores(reviews).collect()]
    assert got == [("Alpha", 8.0, 3), (None, 5.5, 1), ("Beta", None, 1)]


def test_negative_words(reviews, stop):
    got = [tuple(r) for r in words.negative_words(reviews, stop).collect()]
    assert got == [
        ("Alpha", "clean", 1),
        ("Alpha", "didn", 1),
        ("Alpha", "sleep", 1),
        ("Alpha", "t", 1),
        ("Beta", "24h", 1),
        ("Beta", "noise", 1),
        ("Beta", "room_12", 1),
    ]


def test_seasonal_scores(reviews):
    got = [tuple(r) for r in scores.seasonal_scores(reviews).collect()]
    assert got == [(None, None, 5.5, 1), ("Alpha", None, None, 1), ("Alpha", 8, 8.0, 2), ("Beta", 12, None, 1)]


def test_seasonal_counts_sum_to_hotel_counts(reviews):
    per_hotel = {r.Hotel_Name: r.num_reviews for r in scores.hotel_scores(reviews).collect()}
    summed = scores.seasonal_scores(reviews).groupBy("Hotel_Name").agg(F.sum("monthly_num_reviews").alias("n"))
    assert {r.Hotel_Name: r.n for r in summed.collect()} == per_hotel


@pytest.mark.parametrize(
    "text,expected",
    [
        ("8/3/2021", "2021-08-03"),
        ("08/03/2021", "2021-08-03"),
        ("12/31/2023", "2023-12-31"),
        ("2/29/2020", "2020-02-29"),
        ("2/29/2021", None),
        ("2/30/2021", None),
        ("4/32/2020", None),
        ("2021-08-03", None),
        ("8/3/21", None),
        (" 8/3/2021", None),
        ("8/3/2021 ", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_dates(spark, text, expected):
    got = spark.createDataFrame([(text,)], "d string").select(parse.review_date("d").cast("string")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("7.9", 7.9),
        (" 8.1 ", 8.1),
        ("85", 85.0),
        ("10", 10.0),
        ("7,5", None),
        ("unrated", None),
        ("", None),
        (None, None),
        ("NaN", None),
        ("Infinity", None),
        ("1e1", None),
        ("7.5d", None),
    ],
)
def test_strict_scores(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse.number("s")).first()[0]
    assert got == expected


def test_trend_does_not_bridge_gaps(spark):
    rows = [("H", "1/5/2020", "8.0"), ("H", "2/5/2020", "7.0"), ("H", "4/5/2020", "9.0"), ("H", "5/5/2020", "unrated")]
    df = spark.createDataFrame(rows, "Hotel_Name string, Review_Date string, Reviewer_Score string")
    got = {str(r.period): r.change for r in trends.rating_trend(df).collect()}
    assert got == {"2020-01-01": None, "2020-02-01": -1.0, "2020-04-01": None, "2020-05-01": None}
