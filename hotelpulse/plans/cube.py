"""One stored table with the headline figures for every choice of the dashboard's filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import tables, workspace
from hotelpulse.functions import parse
from hotelpulse.operators import stats
from hotelpulse.plans import scores, sql

COLUMNS = ("filtered_by", "Hotel_Name", "period", "nationality", "num_reviews", "avg_score", "satisfaction_index", "num_hotels")
SUMS = ("n", "total", "scored", "satisfied")


def _figures(sums: DataFrame, num_hotels: Column) -> DataFrame:
    return sums.withColumns(
        {
            "num_reviews": F.coalesce("n", F.lit(0)).cast("bigint"),
            "avg_score": stats.ratio_from(F.col("total"), F.col("scored")),
            "satisfaction_index": F.when(F.col("scored") > 0, F.lit(100.0) * F.col("satisfied") / F.col("scored")),
            "num_hotels": num_hotels.cast("bigint"),
        }
    ).select(*COLUMNS)


def dashboard_cube(reviews: DataFrame, threshold: float = 8.0) -> DataFrame:
    """The headline figures for each choice of hotel, month and nationality, from all fixed to none.

    Reviews are reduced to sums per hotel, month and nationality. From these come the filters that
    fix the hotel, and from their rows, one for each hotel, the filters that don't. So hotels are
    counted without a distinct count, and the reviews are read once.
    """
    cells = (
        reviews.select("Hotel_Name", parse.month_start(parse.review_date()).alias("period"), parse.nationality().alias("nationality"), parse.score().alias("score"))
        .groupBy("Hotel_Name", "period", "nationality")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.count("score").alias("scored"), F.count_if(F.col("score") >= F.lit(threshold)).alias("satisfied"))
    )
    sums = [F.sum(c).alias(c) for c in SUMS]
    hotel, month, people = (F.col(c) for c in ("Hotel_Name", "period", "nationality"))
    fixed = F.concat_ws(",", F.when(F.grouping("period") == 0, "period"), F.when(F.grouping("nationality") == 0, "nationality"))
    sets = [[hotel, month, people], [hotel, month], [hotel, people], [hotel]]
    per_hotel = workspace.stored(cells.groupingSets(sets, hotel, month, people).agg(fixed.alias("filtered_by"), *sums), "dashboard_cube")

    one_hotel = per_hotel.withColumn("filtered_by", F.concat_ws(",", F.lit("hotel"), F.when(F.col("filtered_by") != "", F.col("filtered_by"))))
    any_hotel = [*sums, F.count("Hotel_Name").alias("hotels")]
    nobody = F.lit(None).cast("string")
    some = per_hotel.where("filtered_by != ''").groupBy("filtered_by", "period", "nationality").agg(*any_hotel).withColumn("Hotel_Name", nobody)
    everything = per_hotel.where("filtered_by = ''").agg(*any_hotel).withColumns(
        {"filtered_by": F.lit(""), "Hotel_Name": nobody, "period": F.lit(None).cast("date"), "nationality": nobody}
    )
    return (
        _figures(one_hotel, F.when(hotel.isNotNull(), 1).otherwise(0))
        .unionByName(_figures(some, F.col("hotels")))
        .unionByName(_figures(everything, F.col("hotels")))
    )


def write_dashboard_cube(reviews: DataFrame, out: str) -> None:
    """Write the table so that a filter reads little: sorted, Parquet skips the row groups of others."""
    order = ["filtered_by", "Hotel_Name", "period", "nationality"]
    dashboard_cube(reviews).repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(out)


def dashboard_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{workspace.new_run(spark, 'dashboard_cube')}/table"
    write_dashboard_cube(tables.reviews(spark, data_dir), out)
    return spark.read.parquet(out)


DASHBOARD_CUBE_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(Hotel_Name) = 0 THEN 'hotel' END, CASE WHEN grouping(period) = 0 THEN 'period' END,
                 CASE WHEN grouping(nationality) = 0 THEN 'nationality' END) AS filtered_by,
       Hotel_Name, period, nationality, count(*) AS num_reviews, {sql.mean('s')} AS avg_score,
       CASE WHEN count(s) > 0 THEN 100.0 * count(*) FILTER (WHERE s >= 8) / count(s) END AS satisfaction_index,
       count(DISTINCT h) AS num_hotels
FROM (SELECT Hotel_Name, Hotel_Name AS h, CAST(date_trunc('month', {sql.DATE}) AS DATE) AS period,
             {scores.NATIONALITY_SQL} AS nationality, {sql.SCORE} AS s FROM hotel_reviews)
GROUP BY CUBE (Hotel_Name, period, nationality)
"""
