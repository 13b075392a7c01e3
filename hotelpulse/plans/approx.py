"""Approximate reports with bounded error and small, fixed memory per group.

Each uses a mergeable sketch aggregate built into Spark: partial sketches are
built on every task and merged after the shuffle, so memory per group does
not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions import parse
from hotelpulse.functions.text import StopWords, explode_words, tokens

# Frequent-items sketch size; its count error is below 3.5 / size of all occurrences.
TOP_K_TRACKED = 8192
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy of the group.
QUANTILE_ACCURACY = 1000


def approx_top_keywords(reviews: DataFrame, stop: StopWords, n: int = 20, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Approximately the ``n`` most frequent positive words with estimated counts."""
    words = explode_words(reviews, "Positive_Review", stop)
    top = words.agg(F.expr(f"approx_top_k(word, {int(n)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("bigint"))


def approx_top_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_keywords(tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir)))


def approx_hotel_median_score(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median score per hotel (one of its scores) and its exact number of scores."""
    scored = reviews.select("Hotel_Name", parse.number("Reviewer_Score").alias("score"))
    return scored.groupBy("Hotel_Name").agg(
        F.count("score").alias("num_scored"),
        F.percentile_approx("score", 0.5, accuracy).alias("median_score"),
    )


def approx_hotel_median_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_hotel_median_score(tables.reviews(spark, data_dir))


def approx_distinct_words_per_hotel(reviews: DataFrame, stop: StopWords, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct words per hotel over both texts; exactly 0 without words."""
    all_tokens = F.concat(tokens("Positive_Review"), tokens("Negative_Review"))
    exploded = reviews.select("Hotel_Name", F.explode_outer(all_tokens).alias("token"))
    word = F.when(~stop.is_stop(F.col("token")), F.col("token"))
    return exploded.groupBy("Hotel_Name").agg(F.approx_count_distinct(word, rsd).alias("approx_distinct_words"))


def approx_distinct_words_per_hotel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words_per_hotel(tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir)))
