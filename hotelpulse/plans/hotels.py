"""The hotels behind the reviews: a directory of them, and each one's nearest rivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.functions import parse
from hotelpulse.operators import ranking, stats
from hotelpulse.plans import sql

EARTH_RADIUS_KM = 6371.0

# The search for rivals starts in cells about 600 m wide and widens them fourfold.
FIRST_CELL = 1e-4
WIDER = 4


def _spelling_key(c: str) -> Column:
    """A name or address in lower case with single spaces; empty becomes NULL."""
    t = F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(t != "", t)


def hotel_directory(reviews: DataFrame) -> DataFrame:
    """One row per hotel: spellings that differ in case and white space are one hotel, equal names
    at different addresses are not.

    Rows are first counted by spelling and coordinates on each task, so a hotel with a large part
    of all reviews moves only a few rows.
    """
    lat, lng = parse.number("lat"), parse.number("lng")
    on_earth = lat.between(-90, 90) & lng.between(-180, 180)
    rows = reviews.select(
        _spelling_key("Hotel_Name").alias("name_key"),
        _spelling_key("Hotel_Address").alias("address_key"),
        F.col("Hotel_Name").alias("name"),
        F.col("Hotel_Address").alias("address"),
        F.when(on_earth, F.struct((lat + 0.0).alias("lat"), (lng + 0.0).alias("lng"))).alias("place"),  # no negative zero
        parse.score().alias("score"),
    )
    keys = ["name_key", "address_key"]
    counted = (
        rows.where("name_key is not null and address_key is not null")
        .groupBy(*keys, "name", "address", "place")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.count("score").alias("scored"))
    )

    def most_frequent(value: str) -> DataFrame:
        votes = counted.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("n").alias("votes"))
        first = F.min(F.struct(-F.col("votes"), F.col(value).alias("value")))["value"].alias(value)
        return votes.groupBy(*keys).agg(first, F.count(F.lit(1)).alias(f"{value}_spellings"))

    figures = counted.groupBy(*keys).agg(
        F.sum("n").alias("num_reviews"), stats.ratio_from(F.sum("total"), F.sum("scored")).alias("avg_score")
    )
    return (
        figures.join(most_frequent("name"), keys)
        .join(most_frequent("address"), keys)
        .join(most_frequent("place"), keys, "left")
        .select(
            F.col("name").alias("hotel_name"),
            F.col("address").alias("hotel_address"),
            F.col("name_spellings").alias("num_spellings"),
            "num_reviews",
            "avg_score",
            "place.lat",
            "place.lng",
        )
    )


def hotel_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_directory(tables.reviews(spark, data_dir))


_KEY = r"lower(trim(regexp_replace({c}, '\s+', ' ', 'g'), ' '))"

HOTEL_DIRECTORY_SQL = f"""
WITH p AS (SELECT *, {_KEY.format(c='Hotel_Name')} AS nk, {_KEY.format(c='Hotel_Address')} AS ak, {sql.SCORE} AS s,
                  {sql.number_of('lat')} AS la, {sql.number_of('lng')} AS lo FROM hotel_reviews),
r AS (SELECT * FROM p WHERE nk <> '' AND ak <> ''),
f AS (SELECT nk, ak, count(DISTINCT Hotel_Name) AS num_spellings, count(*) AS num_reviews, {sql.mean('s')} AS avg_score FROM r GROUP BY nk, ak),
n AS (SELECT nk, ak, Hotel_Name AS v, row_number() OVER (PARTITION BY nk, ak ORDER BY count(*) DESC, Hotel_Name) AS i FROM r GROUP BY nk, ak, Hotel_Name),
a AS (SELECT nk, ak, Hotel_Address AS v, row_number() OVER (PARTITION BY nk, ak ORDER BY count(*) DESC, Hotel_Address) AS i FROM r GROUP BY nk, ak, Hotel_Address),
c AS (SELECT nk, ak, la, lo, row_number() OVER (PARTITION BY nk, ak ORDER BY count(*) DESC, la, lo) AS i
      FROM r WHERE la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180 GROUP BY nk, ak, la, lo)
SELECT n.v AS hotel_name, a.v AS hotel_address, num_spellings, num_reviews, avg_score, c.la AS lat, c.lo AS lng
FROM f JOIN n ON n.nk = f.nk AND n.ak = f.ak AND n.i = 1
       JOIN a ON a.nk = f.nk AND a.ak = f.ak AND a.i = 1
       LEFT JOIN c ON c.nk = f.nk AND c.ak = f.ak AND c.i = 1
"""


def distance_km(lat: Column, lng: Column, to_lat: Column, to_lng: Column) -> Column:
    """Great-circle distance by the haversine formula; 0 for equal coordinates."""
    up, across = F.sin(F.radians(to_lat - lat) / 2), F.sin(F.radians(to_lng - lng) / 2)
    h = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * across * across
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(hotels: DataFrame, width: float) -> list[Column]:
    """The cell of each hotel in a grid through the unit sphere, which has no seam at 180 degrees."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return [F.floor(x / width) for x in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def nearest_rivals(hotels: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other hotels of each hotel of a directory, nearest first.

    Hotels meet those in their own and the adjoining cells of a grid. What lies within a cell's
    width of a hotel is surely among these, so a hotel whose ``k``-th rival is that near is done;
    the others look again in wider cells. Of hotels at one spot, all equally far from any other,
    only the first by name can be anyone's rivals, so crowded spots stay cheap.
    """
    hotels = workspace.stored(hotels.where("lat is not null and lng is not null"), "hotel_rivals")
    spots = ranking.top_k_per_group(hotels, ["lat", "lng"], [F.col("hotel_name"), F.col("hotel_address")], k + 1)
    rivals = workspace.stored(spots.select(*[F.col(c).alias(f"rival_{c.removeprefix('hotel_')}") for c in hotels.columns]), "hotel_rivals")
    own = ["hotel_name", "hotel_address"]
    seeking, settled, width = hotels, None, FIRST_CELL
    while True:
        everywhere = width >= 2  # the sphere's diameter: adjoining cells hold all hotels
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        near = seeking
        for axis, cell in zip("xyz", _cells(seeking, width)):
            near = near.withColumn(axis, cell)
        for axis in "xyz":
            near = near.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        there = rivals.withColumnsRenamed({"rival_lat": "lat", "rival_lng": "lng"})
        there = there.select("*", *[c.alias(axis) for axis, c in zip("xyz", _cells(there, width))]).withColumnsRenamed({"lat": "rival_lat", "lng": "rival_lng"})
        pairs = near.join(there, ["x", "y", "z"]).where("hotel_name != rival_name or hotel_address != rival_address")
        pairs = pairs.withColumn("distance_km", distance_km(F.col("lat"), F.col("lng"), F.col("rival_lat"), F.col("rival_lng")))
        order = [F.col("distance_km"), F.col("rival_name"), F.col("rival_address")]
        ranked = ranking.top_k_per_group(pairs, own, order, k)
        # The straight way through the sphere is never longer than the way around.
        reached = F.max(F.when(F.col("rank") == k, F.col("distance_km"))).over(Window.partitionBy(*own)) <= width * EARTH_RADIUS_KM * (1 - 1e-9)
        done = ranked if everywhere else ranked.withColumn("reached", reached).where("reached")
        done = workspace.stored(
            done.select(*own, F.col("rank").cast("int").alias("rank"), "rival_name", "rival_address", "distance_km", "avg_score", "rival_avg_score"),
            "hotel_rivals",
        )
        settled = done if settled is None else settled.unionByName(done)
        seeking = seeking.join(done.select(*own).distinct(), own, "left_anti")
        if everywhere or seeking.isEmpty():
            return settled
        width *= WIDER


def hotel_nearest_rivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_rivals(hotel_directory(tables.reviews(spark, data_dir)))


HOTEL_NEAREST_RIVALS_SQL = f"""
WITH h AS (SELECT * FROM ({HOTEL_DIRECTORY_SQL}) WHERE lat IS NOT NULL),
d AS (SELECT a.hotel_name, a.hotel_address, b.hotel_name AS rival_name, b.hotel_address AS rival_address,
             2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_km,
             a.avg_score, b.avg_score AS rival_avg_score
      FROM h a JOIN h b ON a.hotel_name <> b.hotel_name OR a.hotel_address <> b.hotel_address)
SELECT hotel_name, hotel_address,
       CAST(row_number() OVER (PARTITION BY hotel_name, hotel_address ORDER BY distance_km, rival_name, rival_address) AS INTEGER) AS rank,
       rival_name, rival_address, distance_km, avg_score, rival_avg_score
FROM d QUALIFY rank <= 5
"""
