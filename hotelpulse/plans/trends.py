"""Reports over calendar months: volume, rating trends and drop alerts.

Reviews are first reduced to one row per (group, month) with exact partial
sums; the month-to-month windows then run over those few rows, never over
reviews. Frames are by month number, so a month without reviews is a gap
that no comparison bridges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions import parse
from hotelpulse.operators import series, stats
from hotelpulse.plans import sql


def monthly(reviews: DataFrame, *keys: str) -> DataFrame:
    """Dated reviews reduced to (keys, period, midx, num_reviews, total, scored)."""
    dated = reviews.select(*keys, parse.review_date().alias("d"), parse.score().alias("score")).where(
        F.col("d").isNotNull()
    )
    return (
        dated.groupBy(*keys, parse.month_start(F.col("d")).alias("period"))
        .agg(
            F.count(F.lit(1)).alias("num_reviews"),
            F.sum("score").alias("total"),
            F.count("score").alias("scored"),
        )
        .withColumn("midx", parse.month_index(F.col("period")))
    )


def review_volume(reviews: DataFrame) -> DataFrame:
    """Reviews per calendar month of review date."""
    dated = reviews.select(parse.review_date().alias("d")).where(F.col("d").isNotNull())
    return dated.groupBy(parse.month_start(F.col("d")).alias("period")).agg(F.count(F.lit(1)).alias("num_reviews"))


def review_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_volume(tables.reviews(spark, data_dir))


REVIEW_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS period, count(*) AS num_reviews
FROM (SELECT {sql.DATE} AS d FROM hotel_reviews) WHERE d IS NOT NULL
GROUP BY 1
"""


def hotel_monthly_volume(reviews: DataFrame) -> DataFrame:
    """Reviews per hotel and calendar month."""
    dated = reviews.select("Hotel_Name", parse.review_date().alias("d")).where(F.col("d").isNotNull())
    return dated.groupBy("Hotel_Name", parse.month_start(F.col("d")).alias("period")).agg(
        F.count(F.lit(1)).alias("num_reviews")
    )


def hotel_monthly_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_monthly_volume(tables.reviews(spark, data_dir))


HOTEL_MONTHLY_VOLUME_SQL = f"""
SELECT Hotel_Name, CAST(date_trunc('month', d) AS DATE) AS period, count(*) AS num_reviews
FROM (SELECT Hotel_Name, {sql.DATE} AS d FROM hotel_reviews) WHERE d IS NOT NULL
GROUP BY 1, 2
"""


def _trend(months: DataFrame, keys: list[str]) -> DataFrame:
    avg = stats.ratio_from(F.col("total"), F.col("scored"))
    with_avg = months.withColumn("avg_score", avg)
    prev = series.previous_month(F.col("avg_score"), keys, "midx")
    return with_avg.withColumn("change", F.col("avg_score") - prev).select(
        *keys, "period", "num_reviews", "avg_score", "change"
    )


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Mean score per calendar month and its change from the month before."""
    return _trend(monthly(reviews), [])


def rating_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_trend(tables.reviews(spark, data_dir))


def _monthly_sql(keys: str) -> str:
    group = f"{keys}, " if keys else ""
    return f"""
SELECT {group}CAST(date_trunc('month', d) AS DATE) AS period,
       year(d) * 12 + month(d) - 1 AS midx, count(*) AS num_reviews, {sql.mean('s')} AS avg_score
FROM (SELECT Hotel_Name, {sql.DATE} AS d, {sql.SCORE} AS s FROM hotel_reviews)
WHERE d IS NOT NULL
GROUP BY {group}period, midx
"""


RATING_TREND_SQL = f"""
WITH m AS ({_monthly_sql('')})
SELECT period, num_reviews, avg_score,
       avg_score - max(avg_score) OVER (ORDER BY midx RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS change
FROM m
"""


def hotel_rating_trend(reviews: DataFrame) -> DataFrame:
    """Mean score per hotel and calendar month, with the change from the hotel's month before."""
    return _trend(monthly(reviews, "Hotel_Name"), ["Hotel_Name"])


def hotel_rating_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_rating_trend(tables.reviews(spark, data_dir))


HOTEL_RATING_TREND_SQL = f"""
WITH m AS ({_monthly_sql('Hotel_Name')})
SELECT Hotel_Name, period, num_reviews, avg_score,
       avg_score - max(avg_score) OVER (PARTITION BY Hotel_Name ORDER BY midx
                                        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS change
FROM m
"""


def rating_drop_alerts(
    reviews: DataFrame, min_month: int = 5, min_baseline: int = 10, threshold: float = 1.0, baseline_months: int = 3
) -> DataFrame:
    """Hotel months whose mean falls ``threshold`` below the hotel's trailing months.

    The baseline pools the scores of the ``baseline_months`` calendar months
    before (exact sums and counts over a value-range frame), so a month with
    many reviews weighs more than a quiet one.
    """
    named = reviews.where(F.col("Hotel_Name").isNotNull())
    months = monthly(named, "Hotel_Name")
    w = series.months_back(["Hotel_Name"], "midx", -baseline_months, -1)
    scored = months.select(
        "Hotel_Name",
        "period",
        stats.ratio_from(F.col("total"), F.col("scored")).alias("month_avg"),
        F.col("scored").alias("month_scored"),
        F.sum("total").over(w).alias("b_total"),
        F.coalesce(F.sum("scored").over(w), F.lit(0)).alias("baseline_scored"),
    ).withColumn("baseline_avg", stats.ratio_from(F.col("b_total"), F.col("baseline_scored")))
    alerts = scored.withColumn("drop", F.col("baseline_avg") - F.col("month_avg")).where(
        (F.col("month_scored") >= min_month)
        & (F.col("baseline_scored") >= min_baseline)
        & (F.col("drop") >= F.lit(threshold))
    )
    return alerts.select(
        "Hotel_Name", "period", "month_avg", "baseline_avg", "drop", "month_scored", F.col("baseline_scored").cast("bigint")
    )


def rating_drop_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_drop_alerts(tables.reviews(spark, data_dir))


RATING_DROP_ALERTS_SQL = f"""
WITH m AS (
  SELECT Hotel_Name, CAST(date_trunc('month', d) AS DATE) AS period, year(d) * 12 + month(d) - 1 AS midx,
         sum(s) AS total, count(s) AS scored
  FROM (SELECT Hotel_Name, {sql.DATE} AS d, {sql.SCORE} AS s FROM hotel_reviews WHERE Hotel_Name IS NOT NULL)
  WHERE d IS NOT NULL GROUP BY 1, 2, 3
), b AS (
  SELECT Hotel_Name, period,
         CASE WHEN scored > 0 THEN CAST(total AS DOUBLE) / scored END AS month_avg, scored AS month_scored,
         sum(total) OVER w AS b_total, coalesce(sum(scored) OVER w, 0) AS baseline_scored
  FROM m WINDOW w AS (PARTITION BY Hotel_Name ORDER BY midx RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)
), c AS (
  SELECT *, CASE WHEN baseline_scored > 0 THEN CAST(b_total AS DOUBLE) / baseline_scored END AS baseline_avg FROM b
)
SELECT Hotel_Name, period, month_avg, baseline_avg, baseline_avg - month_avg AS "drop", month_scored,
       CAST(baseline_scored AS BIGINT) AS baseline_scored
FROM c
WHERE month_scored >= 5 AND baseline_scored >= 10 AND baseline_avg - month_avg >= 1.0
"""
