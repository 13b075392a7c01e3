"""An archive of the topic as CSV files, and how the hotel scores stood at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hotelpulse.functions import parse
from hotelpulse.operators import stats
from hotelpulse.sources import files
from hotelpulse.streaming import jobs
from hotelpulse.tables import REVIEW_SCHEMA

ARCHIVE = T.StructType([T.StructField("timestamp", T.TimestampType()), *REVIEW_SCHEMA.fields])
#: Files without a header; times with microseconds and their distance to UTC.
FORMAT = {"header": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def start_archive(source: DataFrame, out: str, checkpoint: str, trigger: dict = jobs.DRAIN) -> StreamingQuery:
    """Append every decoded record with its time to CSV files, each once across restarts."""
    rows = jobs.decode(source).select(*ARCHIVE.fieldNames())
    writer = jobs._writer(rows, "append", checkpoint, trigger, "archive").format("csv").options(**{**files.CSV_WRITE, **FORMAT})
    return writer.option("path", out).start()


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archived records, cell by cell as they were."""
    return spark.read.schema(ARCHIVE).options(**{**files.CSV_READ, **FORMAT}).csv(out)


def daily_hotel_scores(records: DataFrame) -> DataFrame:
    """(day, Hotel_Name, avg_score, num_reviews): for each UTC day with records, every hotel's mean
    score and reviews up to its end, from the hotel's first day on."""
    day = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)) * 86_400)
    scored = records.where(F.col("timestamp").isNotNull()).select(day.alias("day"), "Hotel_Name", parse.score().alias("score"))
    daily = scored.groupBy("day", "Hotel_Name").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.count("score").alias("scored"))
    # A row for each hotel and day since its first, so as many as the result has.
    hotels = daily.groupBy("Hotel_Name").agg(F.min("day").alias("first"))
    calendar = daily.select("day").distinct()  # the days of a topic's life, so never many
    grid = hotels.join(F.broadcast(calendar), F.col("day") >= F.col("first"))
    grid = grid.select("Hotel_Name", "day", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast(daily.schema["total"].dataType).alias("total"), F.lit(0).cast("bigint").alias("scored"))
    both = daily.unionByName(grid).groupBy("Hotel_Name", "day").agg(*[F.sum(c).alias(c) for c in ("n", "total", "scored")])
    so_far = Window.partitionBy("Hotel_Name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    upto = both.select("day", "Hotel_Name", *[F.sum(c).over(so_far).alias(c) for c in ("n", "total", "scored")])
    seconds = F.unix_seconds("day")
    return upto.select(
        F.date_add(F.lit("1970-01-01").cast("date"), (seconds / 86_400).cast("int")).alias("day"),
        "Hotel_Name",
        stats.ratio_from(F.col("total"), F.col("scored")).alias("avg_score"),
        F.col("n").alias("num_reviews"),
    )
