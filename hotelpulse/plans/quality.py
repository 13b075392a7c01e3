"""Data quality, cleaning and the first-slice extract of the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse import tables, workspace
from hotelpulse.functions import parse
from hotelpulse.functions.text import StopWords
from hotelpulse.operators import ranking
from hotelpulse.plans import sql
from hotelpulse.tables import REVIEW_COLUMNS

_ALL = ", ".join(REVIEW_COLUMNS)


def _row_digest():
    """A SHA-256 digest of all 17 columns; a NULL cell differs from an empty one."""
    return F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS)), 256)


def review_duplicates(reviews: DataFrame) -> DataFrame:
    """Rows stored more than once (equal in all 17 columns, NULL equal to NULL), with copies.

    Rows are counted by a hash first. The hashes seen twice are stored, so Spark knows how few they
    are, and only rows that have one of them are moved whole and compared.
    """
    marked = reviews.select(*REVIEW_COLUMNS, F.xxhash64(*REVIEW_COLUMNS).alias("hash"))
    repeated = workspace.stored(marked.groupBy("hash").count().where("count >= 2").select("hash"), "review_duplicates")
    alike = marked.join(repeated, "hash", "left_semi")
    return alike.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def review_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_duplicates(tables.reviews(spark, data_dir))


REVIEW_DUPLICATES_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM hotel_reviews GROUP BY ALL HAVING count(*) >= 2
"""


def _blank(c: str):
    return F.col(c).isNull() | (F.regexp_replace(F.col(c), r"^\s+|\s+$", "") == "")


def review_quality_report(reviews: DataFrame) -> DataFrame:
    """How many rows fail each basic check; one row per check.

    Every check but the last is a function of the row. So rows are counted by
    their digest and the outcomes of those checks, and only digests are moved.
    """
    checks = {
        "total_rows": F.lit(True),
        "missing_hotel": _blank("Hotel_Name"),
        "bad_date": parse.review_date().isNull(),
        "bad_score": parse.score().isNull(),
        "missing_text": _blank("Positive_Review") & _blank("Negative_Review"),
        "missing_coordinates": parse.number("lat").isNull() | parse.number("lng").isNull(),
    }
    outcomes = reviews.select(_row_digest().alias("digest"), *[failed.alias(name) for name, failed in checks.items()])
    grouped = outcomes.groupBy("digest", *checks).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    totals = grouped.agg(
        *[F.coalesce(F.sum(F.when(F.col(name), n)), F.lit(0)).cast("bigint").alias(name) for name in checks],
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
    )
    return totals.unpivot([], [*checks, "repeated_rows"], "check", "num_rows")


def review_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_quality_report(tables.reviews(spark, data_dir))


_BLANK = r"(({c}) IS NULL OR regexp_replace({c}, '^\s+|\s+$', '', 'g') = '')"

REVIEW_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {sql.DATE} AS d, {sql.SCORE} AS s,
                  {sql.decimal_of('lat')} AS la, {sql.decimal_of('lng')} AS lo FROM hotel_reviews),
g AS (SELECT count(*) AS rows, count(DISTINCT ({_ALL})) AS distinct_rows FROM hotel_reviews)
SELECT 'total_rows' AS "check", count(*) AS num_rows FROM r
UNION ALL SELECT 'missing_hotel', count(*) FILTER (WHERE {_BLANK.format(c='Hotel_Name')}) FROM r
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE d IS NULL) FROM r
UNION ALL SELECT 'bad_score', count(*) FILTER (WHERE s IS NULL) FROM r
UNION ALL SELECT 'missing_text', count(*) FILTER (WHERE {_BLANK.format(c='Positive_Review')} AND {_BLANK.format(c='Negative_Review')}) FROM r
UNION ALL SELECT 'missing_coordinates', count(*) FILTER (WHERE la IS NULL OR lo IS NULL) FROM r
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM hotel_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_reviews))
"""


# Columns and types of a cleaned review (also the shape of an exported document).
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("hotel_name", T.StringType()),
        T.StructField("hotel_address", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("reviewer_score", T.DoubleType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("positive_review", T.StringType()),
        T.StructField("negative_review", T.StringType()),
        T.StructField("positive_words", T.IntegerType()),
        T.StructField("negative_words", T.IntegerType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)


def clean_reviews(reviews: DataFrame, stop: StopWords, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned, typed and enriched reviews; one output row per input row.

    Texts have white-space runs collapsed and ends trimmed, blank or NaN
    becomes NULL; the date, score and coordinates are parsed strictly; tags
    become a list and each text gets its word count.
    """
    texts = {c: parse.clean_text(c) for c in ("Positive_Review", "Negative_Review")}
    # Each text is cleaned once here; below it is output and its words are counted.
    return reviews.withColumns(texts).select(
        *keep,
        parse.clean_text("Hotel_Name").alias("hotel_name"),
        parse.clean_text("Hotel_Address").alias("hotel_address"),
        parse.review_date().alias("review_date"),
        parse.number("Reviewer_Score").alias("reviewer_score"),
        parse.clean_text("Reviewer_Nationality").alias("nationality"),
        F.col("Positive_Review").alias("positive_review"),
        F.col("Negative_Review").alias("negative_review"),
        stop.count_words("Positive_Review").alias("positive_words"),
        stop.count_words("Negative_Review").alias("negative_words"),
        parse.tags().alias("tags"),
        parse.number("lat").alias("lat"),
        parse.number("lng").alias("lng"),
    )


def clean_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_reviews(tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir)))


_CLEAN = r"CASE WHEN trim(regexp_replace({c}, '\s+', ' ', 'g'), ' ') NOT IN ('', 'NaN', '\"NaN\"') THEN trim(regexp_replace({c}, '\s+', ' ', 'g'), ' ') END"


CLEAN_REVIEWS_SQL = f"""
WITH stop AS (SELECT list(DISTINCT word) AS words FROM stop_words WHERE word IS NOT NULL),
c AS (
  SELECT {_CLEAN.format(c='Hotel_Name')} AS hotel_name,
         {_CLEAN.format(c='Hotel_Address')} AS hotel_address,
         {sql.DATE} AS review_date,
         CAST({sql.SCORE} AS DOUBLE) AS reviewer_score,
         {_CLEAN.format(c='Reviewer_Nationality')} AS nationality,
         {_CLEAN.format(c='Positive_Review')} AS positive_review,
         {_CLEAN.format(c='Negative_Review')} AS negative_review,
         CASE WHEN Tags IS NOT NULL THEN
           list_filter(list_transform(regexp_extract_all(Tags, '''([^'']*)''', 1), lambda x: trim(x, ' ')), lambda x: x <> '')
         END AS tags,
         {sql.number_of('lat')} AS lat,
         {sql.number_of('lng')} AS lng
  FROM hotel_reviews
)
SELECT hotel_name, hotel_address, review_date, reviewer_score, nationality, positive_review, negative_review,
       CAST(coalesce(len(list_filter({sql.words('positive_review')}, lambda x: NOT list_contains(stop.words, x))), 0) AS INTEGER) AS positive_words,
       CAST(coalesce(len(list_filter({sql.words('negative_review')}, lambda x: NOT list_contains(stop.words, x))), 0) AS INTEGER) AS negative_words,
       tags, lat, lng
FROM c, stop
"""


def first_reviews(reviews: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` earliest dated reviews, ties broken by the 17 columns (NULL first).

    ``orderBy().limit()`` keeps only ``n`` rows per task before one merge, so
    the slice never needs a full sort of the table.
    """
    dated = reviews.withColumn("review_date", parse.review_date()).where(F.col("review_date").isNotNull())
    order = [F.col("review_date").asc()] + [F.col(c).asc_nulls_first() for c in REVIEW_COLUMNS]
    top = ranking.top_n(dated, order, n)
    return top.select(
        F.col("rank").cast("int"), "review_date", "Hotel_Name", "Reviewer_Score", "Positive_Review", "Negative_Review"
    )


def first_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_reviews(tables.reviews(spark, data_dir))


FIRST_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY d, {', '.join(c + ' NULLS FIRST' for c in REVIEW_COLUMNS)}) AS INTEGER) AS rank,
       d AS review_date, Hotel_Name, Reviewer_Score, Positive_Review, Negative_Review
FROM (SELECT *, {sql.DATE} AS d FROM hotel_reviews) WHERE d IS NOT NULL
ORDER BY rank LIMIT 1000
"""
