"""Score reports: means and counts per hotel, month, place and reviewer.

Grouping is by the exact stored text (no trimming or case folding) and NULL
forms its own group. Counts include unscored rows; means use only rows whose
score parses (see :mod:`hotelpulse.functions.parse`). Every aggregate is
computed partially on each task before the shuffle, so a hotel holding a third
of all rows still arrives at its reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions import parse
from hotelpulse.operators import ranking, stats
from hotelpulse.plans import sql


def _scored(reviews: DataFrame, *keep: str) -> DataFrame:
    return reviews.select(*keep, parse.score().alias("score"))


# ---------------------------------------------------------------- per hotel

def hotel_score_table(reviews: DataFrame) -> DataFrame:
    """Mean score and review count per hotel, unordered (also usable on a stream)."""
    return (
        _scored(reviews, "Hotel_Name")
        .groupBy("Hotel_Name")
        .agg(stats.mean("score").alias("avg_score"), F.count(F.lit(1)).alias("num_reviews"))
    )


def order_hotel_scores(table: DataFrame) -> DataFrame:
    return table.orderBy(F.col("avg_score").desc_nulls_last(), F.col("Hotel_Name").asc_nulls_first())


def hotel_scores(reviews: DataFrame) -> DataFrame:
    """Mean score and review count per hotel, best first (NULL means last)."""
    return order_hotel_scores(hotel_score_table(reviews))


def hotel_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_scores(tables.reviews(spark, data_dir))


HOTEL_SCORES_SQL = f"""
SELECT Hotel_Name, {sql.mean('s')} AS avg_score, count(*) AS num_reviews
FROM (SELECT Hotel_Name, {sql.SCORE} AS s FROM hotel_reviews)
GROUP BY Hotel_Name
ORDER BY avg_score DESC NULLS LAST, Hotel_Name ASC NULLS FIRST
"""


def seasonal_score_table(reviews: DataFrame) -> DataFrame:
    """Mean score and count per hotel and month of year, unordered (also on a stream)."""
    return (
        reviews.select("Hotel_Name", F.month(parse.review_date()).alias("month"), parse.score().alias("score"))
        .groupBy("Hotel_Name", "month")
        .agg(stats.mean("score").alias("monthly_avg_score"), F.count(F.lit(1)).alias("monthly_num_reviews"))
    )


def order_seasonal_scores(table: DataFrame) -> DataFrame:
    return table.orderBy(F.col("Hotel_Name").asc_nulls_first(), F.col("month").asc_nulls_first())


def seasonal_scores(reviews: DataFrame) -> DataFrame:
    """Mean score and count per hotel and month of year, all years pooled."""
    return order_seasonal_scores(seasonal_score_table(reviews))


def seasonal_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_scores(tables.reviews(spark, data_dir))


SEASONAL_SCORES_SQL = f"""
SELECT Hotel_Name, CAST(month(d) AS INTEGER) AS month, {sql.mean('s')} AS monthly_avg_score,
       count(*) AS monthly_num_reviews
FROM (SELECT Hotel_Name, {sql.DATE} AS d, {sql.SCORE} AS s FROM hotel_reviews)
GROUP BY Hotel_Name, month(d)
ORDER BY Hotel_Name ASC NULLS FIRST, month ASC NULLS FIRST
"""


def most_reviewed_hotels(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` named hotels with most reviews, ties by name, with their mean score."""
    per_hotel = (
        _scored(reviews.where(F.col("Hotel_Name").isNotNull()), "Hotel_Name")
        .groupBy("Hotel_Name")
        .agg(F.count(F.lit(1)).alias("num_reviews"), stats.mean("score").alias("avg_score"))
    )
    top = ranking.top_n(per_hotel, [F.col("num_reviews").desc(), F.col("Hotel_Name").asc()], n)
    return top.select(F.col("rank").cast("int"), "Hotel_Name", "num_reviews", "avg_score")


def most_reviewed_hotels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_reviewed_hotels(tables.reviews(spark, data_dir))


MOST_REVIEWED_HOTELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_reviews DESC, Hotel_Name) AS INTEGER) AS rank,
       Hotel_Name, num_reviews, avg_score
FROM (SELECT Hotel_Name, count(*) AS num_reviews, {sql.mean('s')} AS avg_score
      FROM (SELECT Hotel_Name, {sql.SCORE} AS s FROM hotel_reviews WHERE Hotel_Name IS NOT NULL)
      GROUP BY Hotel_Name)
ORDER BY num_reviews DESC, Hotel_Name
LIMIT 10
"""


def hotel_year_scores(reviews: DataFrame) -> DataFrame:
    """Mean score and count per hotel and calendar year of dated reviews."""
    dated = reviews.select("Hotel_Name", parse.review_date().alias("d"), parse.score().alias("score")).where(
        F.col("d").isNotNull()
    )
    return dated.groupBy("Hotel_Name", F.year("d").alias("year")).agg(
        F.count(F.lit(1)).alias("num_reviews"), stats.mean("score").alias("avg_score")
    )


def hotel_year_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_year_scores(tables.reviews(spark, data_dir))


HOTEL_YEAR_SCORES_SQL = f"""
SELECT Hotel_Name, CAST(year(d) AS INTEGER) AS year, count(*) AS num_reviews, {sql.mean('s')} AS avg_score
FROM (SELECT Hotel_Name, {sql.DATE} AS d, {sql.SCORE} AS s FROM hotel_reviews)
WHERE d IS NOT NULL
GROUP BY Hotel_Name, year(d)
"""


def hotel_score_histogram(reviews: DataFrame) -> DataFrame:
    """Scored reviews per hotel in whole-point buckets (7.9 in 7, 10.0 in 10)."""
    scored = _scored(reviews, "Hotel_Name").where(F.col("score").isNotNull())
    return scored.groupBy("Hotel_Name", F.floor("score").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("num_reviews")
    )


def hotel_score_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_score_histogram(tables.reviews(spark, data_dir))


HOTEL_SCORE_HISTOGRAM_SQL = f"""
SELECT Hotel_Name, CAST(floor(s) AS INTEGER) AS bucket, count(*) AS num_reviews
FROM (SELECT Hotel_Name, {sql.SCORE} AS s FROM hotel_reviews)
WHERE s IS NOT NULL
GROUP BY Hotel_Name, floor(s)
"""


def hotel_stated_vs_computed(reviews: DataFrame) -> DataFrame:
    """The site's stated average per hotel next to the mean of its review scores.

    The stated value is the one on most rows (ties to the smaller), found with
    a deterministic ``mode`` whose per-hotel state is a small value map.
    """
    named = reviews.where(F.col("Hotel_Name").isNotNull()).select(
        "Hotel_Name", parse.decimal("Average_Score").alias("stated"), parse.score().alias("score")
    )
    agg = named.groupBy("Hotel_Name").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.mode("stated", True).cast("double").alias("stated_avg"),
        stats.mean("score").alias("computed_avg"),
    )
    return agg.withColumn("difference", F.col("computed_avg") - F.col("stated_avg"))


def hotel_stated_vs_computed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_stated_vs_computed(tables.reviews(spark, data_dir))


HOTEL_STATED_VS_COMPUTED_SQL = f"""
WITH r AS (
  SELECT Hotel_Name, {sql.decimal_of('Average_Score')} AS stated, {sql.SCORE} AS s
  FROM hotel_reviews WHERE Hotel_Name IS NOT NULL
), modes AS (
  SELECT Hotel_Name, stated FROM (
    SELECT Hotel_Name, stated, row_number() OVER (PARTITION BY Hotel_Name ORDER BY count(*) DESC, stated) AS rn
    FROM r WHERE stated IS NOT NULL GROUP BY Hotel_Name, stated) WHERE rn = 1
), agg AS (
  SELECT Hotel_Name, count(*) AS num_reviews, {sql.mean('s')} AS computed_avg FROM r GROUP BY Hotel_Name
)
SELECT agg.Hotel_Name, num_reviews, CAST(modes.stated AS DOUBLE) AS stated_avg, computed_avg,
       computed_avg - CAST(modes.stated AS DOUBLE) AS difference
FROM agg LEFT JOIN modes ON agg.Hotel_Name = modes.Hotel_Name
"""


# ---------------------------------------------------------------- headline figures

def review_count(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count(F.lit(1)).alias("num_reviews"))


def review_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_count(tables.reviews(spark, data_dir))


REVIEW_COUNT_SQL = "SELECT count(*) AS num_reviews FROM hotel_reviews"


def average_rating(reviews: DataFrame) -> DataFrame:
    s = parse.score()
    return reviews.select(s.alias("score")).agg(stats.mean("score").alias("avg_score"), F.count("score").alias("num_scored"))


def average_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_rating(tables.reviews(spark, data_dir))


AVERAGE_RATING_SQL = f"""
SELECT {sql.mean('s')} AS avg_score, count(s) AS num_scored
FROM (SELECT {sql.SCORE} AS s FROM hotel_reviews)
"""


def satisfaction_index(reviews: DataFrame, threshold: float = 8.0) -> DataFrame:
    return reviews.select(parse.score().alias("score")).agg(
        stats.satisfaction("score", threshold).alias("satisfaction_index")
    )


def satisfaction_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return satisfaction_index(tables.reviews(spark, data_dir))


SATISFACTION_INDEX_SQL = f"""
SELECT CASE WHEN count(s) > 0 THEN 100.0 * count(*) FILTER (WHERE s >= 8) / count(s) END AS satisfaction_index
FROM (SELECT {sql.SCORE} AS s FROM hotel_reviews)
"""


def kpi_overview(reviews: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Total reviews, average rating, satisfaction index and number of hotels, one row.

    The hotel count is taken over a per-hotel partial aggregate, so the
    distinct step shuffles one row per hotel rather than one per review.
    """
    per_hotel = (
        _scored(reviews, "Hotel_Name")
        .groupBy("Hotel_Name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("score").alias("total"),
            F.count("score").alias("scored"),
            F.count_if(F.col("score") >= F.lit(threshold)).alias("satisfied"),
        )
    )
    return per_hotel.agg(
        F.sum("n").alias("num_reviews"),
        stats.ratio_from(F.sum("total"), F.sum("scored")).alias("avg_score"),
        F.when(F.sum("scored") > 0, F.lit(100.0) * F.sum("satisfied") / F.sum("scored")).alias("satisfaction_index"),
        F.count("Hotel_Name").alias("num_hotels"),
    ).select(
        F.coalesce(F.col("num_reviews"), F.lit(0)).cast("bigint").alias("num_reviews"),
        "avg_score",
        "satisfaction_index",
        "num_hotels",
    )


def kpi_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_overview(tables.reviews(spark, data_dir))


KPI_OVERVIEW_SQL = f"""
SELECT count(*) AS num_reviews, {sql.mean('s')} AS avg_score,
       CASE WHEN count(s) > 0 THEN 100.0 * count(*) FILTER (WHERE s >= 8) / count(s) END AS satisfaction_index,
       count(DISTINCT Hotel_Name) AS num_hotels
FROM (SELECT Hotel_Name, {sql.SCORE} AS s FROM hotel_reviews)
"""


# ---------------------------------------------------------------- place and people

def geo_distribution(reviews: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Review count and mean score per grid cell of hotel location."""
    located = reviews.select(
        parse.number("lat").alias("lat"), parse.number("lng").alias("lng"), parse.score().alias("score")
    ).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return located.groupBy(
        F.floor(F.col("lat") / F.lit(degrees)).cast("bigint").alias("lat_cell"),
        F.floor(F.col("lng") / F.lit(degrees)).cast("bigint").alias("lng_cell"),
    ).agg(F.count(F.lit(1)).alias("num_reviews"), stats.mean("score").alias("avg_score"))


def geo_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_distribution(tables.reviews(spark, data_dir))


GEO_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(lat) AS BIGINT) AS lat_cell, CAST(floor(lng) AS BIGINT) AS lng_cell,
       count(*) AS num_reviews, {sql.mean('s')} AS avg_score
FROM (SELECT {sql.number_of('lat')} AS lat, {sql.number_of('lng')} AS lng,
             {sql.SCORE} AS s FROM hotel_reviews)
WHERE lat IS NOT NULL AND lng IS NOT NULL
GROUP BY 1, 2
"""


def nationality_scores(reviews: DataFrame) -> DataFrame:
    """Review count and mean score per reviewer nationality (trimmed, case kept)."""
    return (
        reviews.select(parse.nationality().alias("nationality"), parse.score().alias("score"))
        .groupBy("nationality")
        .agg(F.count(F.lit(1)).alias("num_reviews"), stats.mean("score").alias("avg_score"))
    )


def nationality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nationality_scores(tables.reviews(spark, data_dir))


NATIONALITY_SQL = r"nullif(regexp_replace(Reviewer_Nationality, '^\s+|\s+$', '', 'g'), '')"

NATIONALITY_SCORES_SQL = f"""
SELECT nationality, count(*) AS num_reviews, {sql.mean('s')} AS avg_score
FROM (SELECT {NATIONALITY_SQL} AS nationality, {sql.SCORE} AS s FROM hotel_reviews)
GROUP BY nationality
"""


def nationality_hotel_mix(reviews: DataFrame) -> DataFrame:
    """Reviews per hotel and nationality with the share of the hotel's reviews.

    The share divides by a window over the already aggregated (hotel,
    nationality) rows, so no second pass over reviews is needed.
    """
    counts = reviews.select("Hotel_Name", parse.nationality().alias("nationality")).groupBy(
        "Hotel_Name", "nationality"
    ).agg(F.count(F.lit(1)).alias("num_reviews"))
    total = F.sum("num_reviews").over(Window.partitionBy("Hotel_Name"))
    return counts.withColumn("share", F.col("num_reviews") / total)


def nationality_hotel_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nationality_hotel_mix(tables.reviews(spark, data_dir))


NATIONALITY_HOTEL_MIX_SQL = f"""
SELECT Hotel_Name, nationality, count(*) AS num_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY Hotel_Name) AS share
FROM (SELECT Hotel_Name, {NATIONALITY_SQL} AS nationality FROM hotel_reviews)
GROUP BY Hotel_Name, nationality
"""


def tag_scores(reviews: DataFrame) -> DataFrame:
    """Review count and mean score per review tag (trip type, party, room, stay)."""
    tagged = reviews.select(F.explode(F.array_distinct(parse.tags())).alias("tag"), parse.score().alias("score"))
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("num_reviews"), stats.mean("score").alias("avg_score"))


def tag_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_scores(tables.reviews(spark, data_dir))


TAG_SCORES_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, Tags, {sql.SCORE} AS s FROM hotel_reviews),
t AS (
  SELECT DISTINCT rid, trim(tag, ' ') AS tag, s
  FROM (SELECT rid, s, unnest(regexp_extract_all(Tags, '''([^'']*)''', 1)) AS tag FROM r)
  WHERE trim(tag, ' ') <> ''
)
SELECT tag, count(*) AS num_reviews, {sql.mean('s')} AS avg_score FROM t GROUP BY tag
"""
