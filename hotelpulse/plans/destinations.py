"""Where guests of each nationality stay, compared with all guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.functions import parse
from hotelpulse.operators import stats
from hotelpulse.plans import scores, sql


def address_countries(addresses: DataFrame, countries: DataFrame) -> DataFrame:
    """(address, hotel_country): the longest known country (column ``nationality``) that each address ends with.

    An address meets the countries by an equi-join on its last words, as many as the wordiest
    country has. Addresses that end with no country are left out.
    """
    most_words = countries.agg(F.max(F.size(F.split("nationality", " ")))).first()[0] or 0
    words = F.split("address", " ")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(words), F.lit(most_words))), lambda n: F.array_join(F.slice(words, -n, n), " "))
    if not most_words:
        return addresses.select("address", F.lit(None).cast("string").alias("hotel_country")).limit(0)
    return (
        addresses.select("address", F.explode(ends).alias("nationality"))
        .join(countries, "nationality")
        .groupBy("address")
        .agg(F.max_by("nationality", F.length("nationality")).alias("hotel_country"))
    )


def guest_destinations(reviews: DataFrame) -> DataFrame:
    """Reviews and mean score per country of the hotel and nationality of the guest, letter case ignored.

    ``lift`` tells how much more often this nationality stays in the country than guests in general.
    The countries are the nationalities that occur in the reviews; a hotel lies in the one that its
    address ends with.
    """
    visits = workspace.stored(
        reviews.select(
            F.lower(parse.nationality("Hotel_Address")).alias("address"), F.lower(parse.nationality()).alias("nationality"), parse.score().alias("score")
        )
        .groupBy("address", "nationality")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.count("score").alias("scored")),
        "guest_destinations",
    )
    countries = visits.select("nationality").where("nationality is not null").distinct()
    located = address_countries(visits.select("address").where("address is not null").distinct(), countries)
    pairs = visits.join(located, "address", "left").groupBy("hotel_country", "nationality").agg(*[F.sum(c).alias(c) for c in ("n", "total", "scored")])
    num_reviews = visits.agg(F.sum("n")).first()[0] or 0
    of_nationality = F.sum("n").over(Window.partitionBy("nationality"))
    in_country = F.sum("n").over(Window.partitionBy("hotel_country"))
    return pairs.select(
        "hotel_country",
        "nationality",
        F.col("n").alias("num_reviews"),
        stats.ratio_from(F.col("total"), F.col("scored")).alias("avg_score"),
        ((F.col("n") / of_nationality) / (in_country / F.lit(num_reviews))).alias("lift"),
    )


def guest_destinations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return guest_destinations(tables.reviews(spark, data_dir))


GUEST_DESTINATIONS_SQL = rf"""
WITH r AS (SELECT lower({scores.NATIONALITY_SQL}) AS nationality, {sql.SCORE} AS s,
                  lower(regexp_replace(Hotel_Address, '^\s+|\s+$', '', 'g')) AS address FROM hotel_reviews),
c AS (SELECT DISTINCT nationality AS country FROM r WHERE nationality IS NOT NULL),
a AS (SELECT address, arg_max(country, length(country)) AS hotel_country
      FROM (SELECT DISTINCT address FROM r) JOIN c ON address = country OR ends_with(address, ' ' || country) GROUP BY address),
p AS (SELECT hotel_country, nationality, count(*) AS n, {sql.mean('s')} AS avg_score FROM r LEFT JOIN a ON r.address = a.address GROUP BY 1, 2)
SELECT hotel_country, nationality, n AS num_reviews, avg_score,
       (n / sum(n) OVER (PARTITION BY nationality)) / (sum(n) OVER (PARTITION BY hotel_country) / sum(n) OVER ()) AS lift
FROM p
"""
