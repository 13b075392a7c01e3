"""Keyword search over reviews: every logged request answered with its top reviews.

The search runs as an inverted-index join rather than a scan per request:
reviews are exploded to (review, word, occurrences), request terms to
(request, term), and the two meet in one equi-join on the word. A review
matches a request when it holds every term; its hits are the occurrences of
the terms. Terms and candidates are stored first, so Spark knows their sizes
and sends them to the reviews if they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.functions.text import StopWords, tokens
from hotelpulse.operators import ranking
from hotelpulse.plans import sql

RESULT_COLUMNS = ("Hotel_Name", "Review_Date", "Positive_Review", "Negative_Review")


def request_terms(requests: DataFrame, stop: StopWords) -> DataFrame:
    """(request_id, term, n_terms): each request's distinct non-stop words."""
    one = requests.groupBy("request_id").agg(F.first("terms", ignorenulls=True).alias("terms"))
    terms = one.select("request_id", F.array_distinct(stop.words_of("terms")).alias("t"))
    return terms.where(F.size("t") > 0).select(
        "request_id", F.explode("t").alias("term"), F.size("t").alias("n_terms")
    )


def search_reviews(reviews: DataFrame, requests: DataFrame, stop: StopWords, n: int = 20) -> DataFrame:
    """For every request, the ``n`` matching reviews with most hits, rank 1..n.

    Ties go to Hotel_Name, Review_Date, Positive_Review, Negative_Review
    ascending with NULL first; a review stored twice is two results.

    Reviews may bring their own ``review_id``; it must not change from one
    read to the next.

    Plan: review tokens meet the stored term table map-side, so only
    occurrences of searched words leave their task; the per-(request, review)
    aggregate then runs over matches only. Per request, the reviews whose hit
    count ties or beats the ``n``-th best are the only candidates that need
    their text columns, which are joined back for the final tie-break.
    """
    review_id = F.col("review_id") if "review_id" in reviews.columns else F.monotonically_increasing_id()
    ids = reviews.select(review_id.alias("review_id"), *RESULT_COLUMNS)
    terms = workspace.stored(request_terms(requests, stop), "search")
    occurrences = ids.select(
        "review_id", F.explode(F.concat(tokens("Positive_Review"), tokens("Negative_Review"))).alias("word")
    )
    matched = complete_matches(occurrences.withColumn("hits", F.lit(1)), terms)
    return best_matches(matched, ids, RESULT_COLUMNS, n)


def complete_matches(occurrences: DataFrame, terms: DataFrame, found: Column | None = None) -> DataFrame:
    """(request_id, review_id, hits): the reviews that hold every term of a request, from rows
    (review_id, word, hits). ``found`` counts the different terms of a review's rows, if there is
    a cheaper way than to collect them."""
    found = F.size(F.collect_set("term")) if found is None else found
    return (
        occurrences.join(terms, occurrences.word == terms.term)
        .groupBy("request_id", "review_id", "n_terms")
        .agg(found.alias("found"), F.sum("hits").cast("bigint").alias("hits"))
        .where(F.col("found") == F.col("n_terms"))
        .select("request_id", "review_id", "hits")
    )


def best_matches(matched: DataFrame, reviews: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Per request the ``n`` matches with most hits, with those columns, which also break ties."""
    # per request, the hit count of its n-th best review; every review at or
    # above it (ties included) is a candidate. A filter, not a window, so a
    # request matching millions of tied reviews keeps them spread over tasks.
    best = ranking.top_k_per_group(matched.select("request_id", "hits"), ["request_id"], [F.col("hits").desc()], n)
    cut = best.groupBy("request_id").agg(F.min("hits").alias("cut"))
    candidates = matched.join(cut, "request_id").where(F.col("hits") >= F.col("cut"))
    candidates = workspace.stored(candidates.select("request_id", "review_id", "hits"), "search")
    order = [F.col("hits").desc()] + [F.col(c).asc_nulls_first() for c in columns]
    top = ranking.top_k_per_group(candidates.join(reviews, "review_id"), ["request_id"], order, n)
    return top.select("request_id", F.col("rank").cast("int"), "hits", *columns)


def review_search_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_reviews(
        tables.numbered_reviews(spark, data_dir),
        tables.search_requests(spark, data_dir),
        StopWords(tables.stop_words(spark, data_dir)),
    )


REVIEW_SEARCH_BATCH_SQL = f"""
WITH req AS (SELECT request_id, any_value(terms) AS terms FROM search_requests GROUP BY request_id),
t AS (SELECT DISTINCT request_id, term FROM (SELECT request_id, unnest({sql.words('terms')}) AS term FROM req)
      WHERE term NOT IN {sql.STOP}),
nt AS (SELECT request_id, count(*) AS n_terms FROM t GROUP BY request_id),
r AS (SELECT row_number() OVER () AS rid, Hotel_Name, Review_Date, Positive_Review, Negative_Review FROM hotel_reviews),
w AS (SELECT rid, word, count(*) AS occ FROM (
        SELECT rid, unnest(list_concat({sql.words('Positive_Review')}, {sql.words('Negative_Review')})) AS word FROM r)
      WHERE word NOT IN {sql.STOP} GROUP BY rid, word),
m AS (SELECT t.request_id, w.rid, count(*) AS found, sum(occ) AS hits FROM t JOIN w ON w.word = t.term
      GROUP BY t.request_id, w.rid),
f AS (SELECT m.request_id, m.rid, m.hits FROM m JOIN nt ON m.request_id = nt.request_id WHERE m.found = nt.n_terms)
SELECT request_id, CAST(rank AS INTEGER) AS rank, CAST(hits AS BIGINT) AS hits, Hotel_Name, Review_Date, Positive_Review, Negative_Review
FROM (SELECT f.request_id, f.hits, r.*, row_number() OVER (PARTITION BY f.request_id ORDER BY f.hits DESC,
        r.Hotel_Name NULLS FIRST, r.Review_Date NULLS FIRST, r.Positive_Review NULLS FIRST, r.Negative_Review NULLS FIRST) AS rank
      FROM f JOIN r ON f.rid = r.rid)
WHERE rank <= 20
"""
