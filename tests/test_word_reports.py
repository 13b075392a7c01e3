"""Word reports against their SQL statements, plus the tokenizer's rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hotelpulse.functions.text import StopWords
from hotelpulse.plans import words
from tests import oracle

CASES = [
    (words.positive_words_job, words.POSITIVE_WORDS_SQL, True),
    (words.negative_words_job, words.NEGATIVE_WORDS_SQL, True),
    (words.top_words_per_hotel_job, words.TOP_WORDS_PER_HOTEL_SQL, False),
    (words.top_positive_keywords_job, words.TOP_POSITIVE_KEYWORDS_SQL, True),
    (words.top_negative_keywords_job, words.TOP_NEGATIVE_KEYWORDS_SQL, True),
    (words.word_frequency_job, words.WORD_FREQUENCY_SQL, False),
    (words.trending_keywords_job, words.TRENDING_KEYWORDS_SQL, False),
    (words.word_score_association_job, words.WORD_SCORE_ASSOCIATION_SQL, False),
    (words.hotel_vocabulary_size_job, words.HOTEL_VOCABULARY_SIZE_SQL, False),
    (words.hotel_issue_keywords_job, words.HOTEL_ISSUE_KEYWORDS_SQL, False),
    (words.hotel_scorecard_job, words.HOTEL_SCORECARD_SQL, False),
]


@pytest.mark.parametrize("job,query,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, query, ordered):
    data_dir = request.getfixturevalue(folder)
    oracle.check(job(spark, data_dir), data_dir, query, ordered=ordered)


def test_tokenizer_rules(spark):
    stop = StopWords(spark.createDataFrame([("not",), ("the",), ("had",), ("had",)], "word string"))
    df = spark.createDataFrame(
        [("Not clean",), ("The café and wi-fi",), ("didn't sleep",), ("room_12 24h noise",), ("很好",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(stop.words_of("t")).collect()]
    assert got == [["clean"], ["caf", "and", "wi", "fi"], ["didn", "t", "sleep"], ["room_12", "24h", "noise"], [], []]


def test_hand_worked_counts(spark):
    rows = [
        ("Alpha", "Great staff, GREAT view!", "Not clean"),
        ("Alpha", "The café and wi-fi", None),
        (None, "great", "..."),
        ("Beta", "it was very", "room_12 24h noise"),
    ]
    reviews = spark.createDataFrame(rows, "Hotel_Name string, Positive_Review string, Negative_Review string")
    stop = StopWords(spark.createDataFrame([(w,) for w in "the and it was very not".split()], "word string"))
    got = [tuple(r) for r in words.positive_words(reviews, stop).collect()]
    assert got == [
        (None, "great", 1),
        ("Alpha", "great", 2),
        ("Alpha", "caf", 1),
        ("Alpha", "fi", 1),
        ("Alpha", "staff", 1),
        ("Alpha", "view", 1),
        ("Alpha", "wi", 1),
    ]
    vocab = {r.Hotel_Name: (r.distinct_words, r.total_words) for r in words.hotel_vocabulary_size(reviews, stop).collect()}
    assert vocab == {"Alpha": (7, 8), None: (1, 1), "Beta": (3, 3)}


def test_oversized_stop_list_is_refused_in_expressions_only(spark):
    big = StopWords(spark.range(30).select(F.col("id").cast("string").alias("word")), limit=10)
    with pytest.raises(ValueError):
        big.words_of("Positive_Review")
    reviews = spark.createDataFrame([("Alpha", "29 rooms, 30 beds")], "Hotel_Name string, Positive_Review string")
    assert sorted(r.word for r in words.positive_words(reviews, big).collect()) == ["30", "beds", "rooms"]
