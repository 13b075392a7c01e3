"""Word reports over the positive and negative review texts.

Texts are tokenized inside generated code (lower-case, runs of a-z 0-9 _,
stop words dropped as an inline hash set) and exploded to one row per
occurrence. Every report then aggregates partially per task before its
shuffle; the shuffle key always includes the word, so the hotel that holds a
third of all rows spreads over as many reducers as it has distinct words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.functions import parse
from hotelpulse.functions.text import StopWords, explode_words, tokens
from hotelpulse.operators import ranking, series, stats
from hotelpulse.plans import sql

POSITIVE = "Positive_Review"
NEGATIVE = "Negative_Review"


def _load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, StopWords]:
    return tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir))


def polarity_words(reviews: DataFrame, stop: StopWords, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per word occurrence in either text, with its polarity, from one scan."""
    both = F.array(
        F.struct(F.lit("positive").alias("polarity"), tokens(POSITIVE).alias("words")),
        F.struct(F.lit("negative").alias("polarity"), tokens(NEGATIVE).alias("words")),
    )
    sides = reviews.select(*keep, F.inline(both))
    exploded = sides.select(*keep, "polarity", F.explode("words").alias("word"))
    return stop.drop_from(exploded)


# ---------------------------------------------------------------- per hotel

def word_count_table(reviews: DataFrame, stop: StopWords, text: str) -> DataFrame:
    """Occurrences of each word in ``text`` per hotel, unordered (also on a stream)."""
    return (
        explode_words(reviews, text, stop, keep=["Hotel_Name"])
        .groupBy("Hotel_Name", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def order_word_counts(table: DataFrame) -> DataFrame:
    return table.orderBy(F.col("Hotel_Name").asc_nulls_first(), F.col("count").desc(), F.col("word").asc())


def word_counts(reviews: DataFrame, stop: StopWords, text: str) -> DataFrame:
    """Occurrences of each word in ``text`` per hotel, ordered by hotel, count desc, word."""
    return order_word_counts(word_count_table(reviews, stop, text))


def positive_words(reviews: DataFrame, stop: StopWords) -> DataFrame:
    return word_counts(reviews, stop, POSITIVE)


def negative_words(reviews: DataFrame, stop: StopWords) -> DataFrame:
    return word_counts(reviews, stop, NEGATIVE)


def positive_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_words(*_load(spark, data_dir))


def negative_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_words(*_load(spark, data_dir))


def _word_counts_sql(text: str) -> str:
    return f"""
SELECT Hotel_Name, word, count(*) AS count
FROM (SELECT Hotel_Name, unnest({sql.words(text)}) AS word FROM hotel_reviews)
WHERE word NOT IN {sql.STOP}
GROUP BY Hotel_Name, word
ORDER BY Hotel_Name ASC NULLS FIRST, count DESC, word
"""


POSITIVE_WORDS_SQL = _word_counts_sql(POSITIVE)
NEGATIVE_WORDS_SQL = _word_counts_sql(NEGATIVE)

_POLARITY_WORDS_SQL = f"""
SELECT Hotel_Name, 'positive' AS polarity, unnest({sql.words(POSITIVE)}) AS word, rid, d, s FROM r
UNION ALL
SELECT Hotel_Name, 'negative' AS polarity, unnest({sql.words(NEGATIVE)}) AS word, rid, d, s FROM r
"""

_ROWS_SQL = f"""
SELECT row_number() OVER () AS rid, Hotel_Name, Positive_Review, Negative_Review,
       {sql.DATE} AS d, {sql.SCORE} AS s
FROM hotel_reviews
"""


def top_words_per_hotel(reviews: DataFrame, stop: StopWords, k: int = 5) -> DataFrame:
    """The ``k`` most frequent positive and negative words of every hotel."""
    counts = (
        polarity_words(reviews, stop, ["Hotel_Name"])
        .groupBy("Hotel_Name", "polarity", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    top = ranking.top_k_per_group(counts, ["Hotel_Name", "polarity"], [F.col("count").desc(), F.col("word")], k)
    return top.select("Hotel_Name", "polarity", F.col("rank").cast("int"), "word", "count")


def top_words_per_hotel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_per_hotel(*_load(spark, data_dir))


TOP_WORDS_PER_HOTEL_SQL = f"""
WITH r AS ({_ROWS_SQL}), w AS ({_POLARITY_WORDS_SQL}),
c AS (SELECT Hotel_Name, polarity, word, count(*) AS count FROM w WHERE word NOT IN {sql.STOP} GROUP BY ALL)
SELECT Hotel_Name, polarity, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY Hotel_Name, polarity ORDER BY count DESC, word) AS rank FROM c)
WHERE rank <= 5
"""


# ---------------------------------------------------------------- across hotels

def top_keywords(reviews: DataFrame, stop: StopWords, text: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words of ``text`` over all hotels, ties by word."""
    counts = explode_words(reviews, text, stop).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    top = ranking.top_n(counts, [F.col("count").desc(), F.col("word")], n)
    return top.select(F.col("rank").cast("int"), "word", "count")


def top_positive_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, stop = _load(spark, data_dir)
    return top_keywords(reviews, stop, POSITIVE)


def top_negative_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, stop = _load(spark, data_dir)
    return top_keywords(reviews, stop, NEGATIVE)


def _top_keywords_sql(text: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest({sql.words(text)}) AS word FROM hotel_reviews)
      WHERE word NOT IN {sql.STOP} GROUP BY word)
ORDER BY count DESC, word LIMIT 20
"""


TOP_POSITIVE_KEYWORDS_SQL = _top_keywords_sql(POSITIVE)
TOP_NEGATIVE_KEYWORDS_SQL = _top_keywords_sql(NEGATIVE)


def word_frequency(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Occurrences of every word in positive texts, negative texts and both."""
    return (
        polarity_words(reviews, stop)
        .groupBy("word")
        .agg(
            F.count_if(F.col("polarity") == "positive").alias("positive_count"),
            F.count_if(F.col("polarity") == "negative").alias("negative_count"),
        )
        .withColumn("total_count", F.col("positive_count") + F.col("negative_count"))
    )


def word_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_frequency(*_load(spark, data_dir))


WORD_FREQUENCY_SQL = f"""
WITH r AS ({_ROWS_SQL}), w AS ({_POLARITY_WORDS_SQL})
SELECT word, count(*) FILTER (WHERE polarity = 'positive') AS positive_count,
       count(*) FILTER (WHERE polarity = 'negative') AS negative_count, count(*) AS total_count
FROM w WHERE word NOT IN {sql.STOP} GROUP BY word
"""


def trending_keywords(reviews: DataFrame, stop: StopWords, k: int = 5) -> DataFrame:
    """Per month and polarity, the ``k`` words whose count rose most over the month before."""
    dated = reviews.withColumn("period", parse.month_start(parse.review_date())).where(F.col("period").isNotNull())
    monthly = (
        polarity_words(dated, stop, ["period"])
        .groupBy("polarity", "word", "period")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("midx", parse.month_index(F.col("period")))
    )
    return trending_from_counts(monthly, k)


def trending_from_counts(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Rank rises from (polarity, word, period, midx, count) rows."""
    before = F.coalesce(series.previous_month(F.col("count"), ["polarity", "word"], "midx"), F.lit(0))
    rises = monthly.withColumn("rise", F.col("count") - before).where(F.col("rise") > 0)
    top = ranking.top_k_per_group(rises, ["period", "polarity"], [F.col("rise").desc(), F.col("word")], k)
    return top.select("period", "polarity", F.col("rank").cast("int"), "word", "count", F.col("rise").cast("bigint"))


def trending_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_keywords(*_load(spark, data_dir))


TRENDING_KEYWORDS_SQL = f"""
WITH r AS ({_ROWS_SQL}), w AS ({_POLARITY_WORDS_SQL}),
c AS (SELECT polarity, word, CAST(date_trunc('month', d) AS DATE) AS period, year(d) * 12 + month(d) - 1 AS midx,
             count(*) AS count
      FROM w WHERE d IS NOT NULL AND word NOT IN {sql.STOP} GROUP BY ALL),
x AS (SELECT *, count - coalesce(max(count) OVER (PARTITION BY polarity, word ORDER BY midx
                                                  RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS rise FROM c)
SELECT period, polarity, CAST(rank AS INTEGER) AS rank, word, count, CAST(rise AS BIGINT) AS rise FROM (
  SELECT *, row_number() OVER (PARTITION BY period, polarity ORDER BY rise DESC, word) AS rank FROM x WHERE rise > 0)
WHERE rank <= 5
"""


def word_score_association(reviews: DataFrame, stop: StopWords, min_reviews: int = 20) -> DataFrame:
    """Mean score of the reviews whose text of each polarity contains each word."""
    both = F.array(
        F.struct(F.lit("positive").alias("polarity"), F.array_distinct(tokens(POSITIVE)).alias("words")),
        F.struct(F.lit("negative").alias("polarity"), F.array_distinct(tokens(NEGATIVE)).alias("words")),
    )
    sides = reviews.select(parse.score().alias("score"), F.inline(both))
    per_word = (
        stop.drop_from(sides.select("score", "polarity", F.explode("words").alias("word")))
        .groupBy("polarity", "word")
        .agg(F.count(F.lit(1)).alias("num_reviews"), stats.mean("score").alias("avg_score"))
    )
    return per_word.where(F.col("num_reviews") >= min_reviews)


def word_score_association_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_score_association(*_load(spark, data_dir))


WORD_SCORE_ASSOCIATION_SQL = f"""
WITH r AS ({_ROWS_SQL}), w AS ({_POLARITY_WORDS_SQL}),
u AS (SELECT DISTINCT rid, polarity, word, s FROM w WHERE word NOT IN {sql.STOP})
SELECT polarity, word, count(*) AS num_reviews, {sql.mean('s')} AS avg_score
FROM u GROUP BY polarity, word HAVING count(*) >= 20
"""


def hotel_vocabulary_size(reviews: DataFrame, stop: StopWords) -> DataFrame:
    """Distinct words and word occurrences per hotel over both texts; 0 without words.

    ``explode_outer`` keeps a NULL row for a review without tokens and stop
    words become NULL, so every hotel survives to the second aggregate
    without a join back, and NULLs are not counted.
    """
    all_tokens = F.concat(tokens(POSITIVE), tokens(NEGATIVE))
    exploded = reviews.select("Hotel_Name", F.explode_outer(all_tokens).alias("token"))
    per_word = (
        exploded.select("Hotel_Name", F.when(~stop.is_stop(F.col("token")), F.col("token")).alias("word"))
        .groupBy("Hotel_Name", "word")
        .agg(F.count("word").alias("n"))
    )
    return per_word.groupBy("Hotel_Name").agg(
        F.count("word").alias("distinct_words"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_words")
    )


def hotel_vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_vocabulary_size(*_load(spark, data_dir))


HOTEL_VOCABULARY_SIZE_SQL = f"""
WITH r AS ({_ROWS_SQL}), w AS ({_POLARITY_WORDS_SQL}),
h AS (SELECT DISTINCT Hotel_Name FROM hotel_reviews),
c AS (SELECT Hotel_Name, count(DISTINCT word) AS distinct_words, count(*) AS total_words
      FROM w WHERE word NOT IN {sql.STOP} GROUP BY Hotel_Name)
SELECT h.Hotel_Name, coalesce(distinct_words, 0) AS distinct_words, coalesce(total_words, 0) AS total_words
FROM h LEFT JOIN c ON h.Hotel_Name IS NOT DISTINCT FROM c.Hotel_Name
"""


def hotel_issue_keywords(reviews: DataFrame, stop: StopWords, min_count: int = 10, min_lift: float = 3.0) -> DataFrame:
    """Complaint words a hotel's guests use far more often than guests of all hotels.

    lift = (hotel_count / hotel_total) / (overall_count / overall_total). The
    totals are sums over the (hotel, word) counts, which are stored once.
    """
    named = reviews.where(F.col("Hotel_Name").isNotNull())
    counts = (
        explode_words(named, NEGATIVE, stop, keep=["Hotel_Name"])
        .groupBy("Hotel_Name", "word")
        .agg(F.count(F.lit(1)).alias("hotel_count"))
    )
    counts = workspace.stored(counts, "hotel_issue_keywords")
    overall_total = counts.agg(F.sum("hotel_count")).first()[0] or 0
    with_totals = counts.select(
        "Hotel_Name",
        "word",
        "hotel_count",
        F.sum("hotel_count").over(Window.partitionBy("Hotel_Name")).alias("hotel_total"),
        F.sum("hotel_count").over(Window.partitionBy("word")).alias("overall_count"),
    )
    lift = (F.col("hotel_count") / F.col("hotel_total")) / (F.col("overall_count") / F.lit(overall_total))
    return (
        with_totals.where(F.col("hotel_count") >= min_count)
        .withColumn("lift", lift)
        .where(F.col("lift") >= min_lift)
        .select("Hotel_Name", "word", "hotel_count", "lift")
    )


def hotel_issue_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_issue_keywords(*_load(spark, data_dir))


HOTEL_ISSUE_KEYWORDS_SQL = f"""
WITH w AS (SELECT Hotel_Name, unnest({sql.words(NEGATIVE)}) AS word FROM hotel_reviews WHERE Hotel_Name IS NOT NULL),
c AS (SELECT Hotel_Name, word, count(*) AS hotel_count FROM w WHERE word NOT IN {sql.STOP} GROUP BY ALL),
t AS (SELECT *, sum(hotel_count) OVER (PARTITION BY Hotel_Name) AS hotel_total,
             sum(hotel_count) OVER (PARTITION BY word) AS overall_count,
             sum(hotel_count) OVER () AS overall_total FROM c)
SELECT Hotel_Name, word, hotel_count,
       (CAST(hotel_count AS DOUBLE) / hotel_total) / (CAST(overall_count AS DOUBLE) / overall_total) AS lift
FROM t
WHERE hotel_count >= 10
  AND (CAST(hotel_count AS DOUBLE) / hotel_total) / (CAST(overall_count AS DOUBLE) / overall_total) >= 3
"""


def hotel_figures(reviews: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Volume, mean score, satisfaction and date range of each named hotel."""
    named = reviews.where(F.col("Hotel_Name").isNotNull())
    return (
        named.select("Hotel_Name", parse.score().alias("score"), parse.review_date().alias("d"))
        .groupBy("Hotel_Name")
        .agg(
            F.count(F.lit(1)).alias("num_reviews"),
            stats.mean("score").alias("avg_score"),
            stats.satisfaction("score", threshold).alias("satisfaction_index"),
            F.min("d").alias("first_review"),
            F.max("d").alias("last_review"),
        )
    )


def hotel_scorecard(reviews: DataFrame, stop: StopWords, threshold: float = 8.0) -> DataFrame:
    """One row per named hotel: volume, mean, satisfaction, date range and top words.

    The top word per polarity is ``min_by(word, (-count, word))``: the most
    frequent word, ties to the first in ascending order, in one aggregate.
    """
    named = reviews.where(F.col("Hotel_Name").isNotNull())
    figures = hotel_figures(named, threshold)
    counts = (
        polarity_words(named, stop, ["Hotel_Name"])
        .groupBy("Hotel_Name", "polarity", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = F.struct(-F.col("count"), F.col("word"))
    top = counts.groupBy("Hotel_Name").agg(
        F.min_by(F.when(F.col("polarity") == "positive", F.col("word")), F.when(F.col("polarity") == "positive", order)).alias("top_positive_word"),
        F.min_by(F.when(F.col("polarity") == "negative", F.col("word")), F.when(F.col("polarity") == "negative", order)).alias("top_negative_word"),
    )
    return figures.join(top, "Hotel_Name", "left").select(
        "Hotel_Name",
        "num_reviews",
        "avg_score",
        "satisfaction_index",
        "first_review",
        "last_review",
        "top_positive_word",
        "top_negative_word",
    )


def hotel_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_scorecard(*_load(spark, data_dir))


HOTEL_SCORECARD_SQL = f"""
WITH r AS ({_ROWS_SQL}), w AS ({_POLARITY_WORDS_SQL}),
f AS (SELECT Hotel_Name, count(*) AS num_reviews, {sql.mean('s')} AS avg_score,
             CASE WHEN count(s) > 0 THEN 100.0 * count(*) FILTER (WHERE s >= 8) / count(s) END AS satisfaction_index,
             min(d) AS first_review, max(d) AS last_review
      FROM r WHERE Hotel_Name IS NOT NULL GROUP BY Hotel_Name),
c AS (SELECT Hotel_Name, polarity, word, count(*) AS count FROM w
      WHERE Hotel_Name IS NOT NULL AND word NOT IN {sql.STOP} GROUP BY ALL),
t AS (SELECT Hotel_Name, polarity, word FROM (
        SELECT *, row_number() OVER (PARTITION BY Hotel_Name, polarity ORDER BY count DESC, word) AS rn FROM c)
      WHERE rn = 1)
SELECT f.*, p.word AS top_positive_word, n.word AS top_negative_word
FROM f LEFT JOIN t p ON p.Hotel_Name = f.Hotel_Name AND p.polarity = 'positive'
       LEFT JOIN t n ON n.Hotel_Name = f.Hotel_Name AND n.polarity = 'negative'
"""
