"""Incidents at a hotel: short periods in which many of its guests complain of the same thing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse import tables
from hotelpulse.functions import parse
from hotelpulse.functions.text import StopWords, tokens
from hotelpulse.plans import sql


def incident_bursts(reviews: DataFrame, stop: StopWords, max_gap: int = 14, min_reviews: int = 5, min_lift: int = 5) -> DataFrame:
    """Bursts of reviews that name a word in their negative text, each at most ``max_gap`` days after the one before.

    ``lift`` compares the word's share of the hotel's reviews during the burst with its share of all of
    them. Reviews are counted by day before anything is put in order, so the windows hold at most one
    row for each day, however busy a hotel is.
    """
    dated = reviews.select("Hotel_Name", parse.review_date().alias("day"), "Negative_Review").where("Hotel_Name is not null and day is not null")
    named = stop.drop_from(dated.select("Hotel_Name", "day", F.explode(F.array_distinct(tokens("Negative_Review"))).alias("word")))
    daily = named.groupBy("Hotel_Name", "word", "day").agg(F.count(F.lit(1)).alias("n"))

    in_order = Window.partitionBy("Hotel_Name", "word").orderBy("day")
    opens = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > max_gap, F.lit(True))
    bursts = (
        daily.select("*", opens.cast("int").alias("opens"), F.sum("n").over(Window.partitionBy("Hotel_Name", "word")).alias("of_word"))
        .withColumn("burst", F.sum("opens").over(in_order))
        .groupBy("Hotel_Name", "word", "burst", "of_word")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("num_reviews"))
        .where(F.col("num_reviews") >= min_reviews)
    )

    # A burst starts and ends on days with reviews, so running totals at both give all reviews between.
    so_far = F.sum("n").over(Window.partitionBy("Hotel_Name").orderBy("day"))
    of_hotel = F.sum("n").over(Window.partitionBy("Hotel_Name"))
    totals = dated.groupBy("Hotel_Name", "day").agg(F.count(F.lit(1)).alias("n")).select("Hotel_Name", "day", "n", so_far.alias("so_far"), of_hotel.alias("of_hotel"))
    before = totals.select("Hotel_Name", F.col("day").alias("first_day"), (F.col("so_far") - F.col("n")).alias("before"), "of_hotel")
    upto = totals.select("Hotel_Name", F.col("day").alias("last_day"), F.col("so_far").alias("upto"))
    found = bursts.join(before, ["Hotel_Name", "first_day"]).join(upto, ["Hotel_Name", "last_day"]).withColumn("all_reviews", F.col("upto") - F.col("before"))

    whole = {c: F.col(c).cast("decimal(18,0)") for c in ("num_reviews", "of_hotel", "all_reviews", "of_word")}
    return found.where(whole["num_reviews"] * whole["of_hotel"] >= whole["all_reviews"] * whole["of_word"] * F.lit(min_lift)).select(
        "Hotel_Name",
        "word",
        "first_day",
        "last_day",
        "num_reviews",
        "all_reviews",
        ((F.col("num_reviews") / F.col("all_reviews")) / (F.col("of_word") / F.col("of_hotel"))).alias("lift"),
    )


def hotel_incident_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_bursts(tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir)))


HOTEL_INCIDENT_BURSTS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS id, * FROM (SELECT Hotel_Name, {sql.DATE} AS d, Negative_Review FROM hotel_reviews)
           WHERE Hotel_Name IS NOT NULL AND d IS NOT NULL),
w AS (SELECT DISTINCT id, Hotel_Name, d, word FROM (SELECT id, Hotel_Name, d, unnest({sql.words('Negative_Review')}) AS word FROM r)
      WHERE word NOT IN {sql.STOP}),
g AS (SELECT *, d - lag(d) OVER (PARTITION BY Hotel_Name, word ORDER BY d, id) AS gap FROM w),
b AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 14) OVER (PARTITION BY Hotel_Name, word ORDER BY d, id) AS burst,
             count(*) OVER (PARTITION BY Hotel_Name, word) AS of_word FROM g),
f AS (SELECT Hotel_Name, word, of_word, min(d) AS first_day, max(d) AS last_day, count(*) AS num_reviews
      FROM b GROUP BY Hotel_Name, word, of_word, burst HAVING count(*) >= 5),
a AS (SELECT f.Hotel_Name, word, of_word, first_day, last_day, num_reviews,
             count(*) FILTER (WHERE r.d BETWEEN first_day AND last_day) AS all_reviews, count(*) AS of_hotel
      FROM f JOIN r ON r.Hotel_Name = f.Hotel_Name GROUP BY ALL)
SELECT Hotel_Name, word, first_day, last_day, num_reviews, all_reviews, (num_reviews / all_reviews) / (of_word / of_hotel) AS lift
FROM a WHERE num_reviews * of_hotel >= 5 * all_reviews * of_word
"""
