"""Jobs that write files: the batch report set, CSV round trips, the feed and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse import tables, workspace
from hotelpulse.functions import messages as msg
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import quality, scores, words
from hotelpulse.sources import files, topic

HOTEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("Hotel_Name", T.StringType()),
        T.StructField("avg_score", T.DoubleType()),
        T.StructField("num_reviews", T.LongType()),
    ]
)

REPORTS = ("hotel_scores", "positive_words", "negative_words", "seasonal_scores")


def write_batch_reports(reviews: DataFrame, stop: StopWords, out: str) -> dict[str, str]:
    """Write the four reports as CSV folders under ``out``, replacing earlier runs.

    Each report reads only the columns it needs from the review table, so
    the long texts are read once for positive and once for negative words.
    """
    built = {
        "hotel_scores": scores.hotel_scores(reviews),
        "positive_words": words.positive_words(reviews, stop),
        "negative_words": words.negative_words(reviews, stop),
        "seasonal_scores": scores.seasonal_scores(reviews),
    }
    paths = {}
    for name, df in built.items():
        paths[name] = f"{out}/{name}"
        files.write_csv(df, paths[name])
    return paths


def batch_review_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return the hotel-score report as written. The reports of an earlier
    run on the same data are replaced."""
    out = workspace.stable(spark, "batch_review_report", data_dir)
    paths = write_batch_reports(tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir)), out)
    written = files.read_csv(spark, paths["hotel_scores"], HOTEL_SCORES_SCHEMA)
    return scores.order_hotel_scores(written)


def in_one_table(reports: dict[str, DataFrame]) -> DataFrame:
    """The four reports as one table: (report, Hotel_Name, item, count, avg_score). ``item`` is
    the word or the month; hotel scores have none, and words have no score."""
    none = F.lit(None).cast("string")
    columns = {
        "hotel_scores": (none, "num_reviews", "avg_score"),
        "positive_words": (F.col("word"), "count", None),
        "negative_words": (F.col("word"), "count", None),
        "seasonal_scores": (F.col("month"), "monthly_num_reviews", "monthly_avg_score"),
    }
    out = None
    for report, (item, count, mean) in columns.items():
        rows = reports[report].select(
            F.lit(report).alias("report"),
            "Hotel_Name",
            item.cast("string").alias("item"),
            F.col(count).cast("bigint").alias("count"),
            (F.col(mean) if mean else none).cast("double").alias("avg_score"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def read_batch_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All written reports in one table, see :func:`in_one_table`."""
    return in_one_table({name: files.read_csv(spark, path) for name, path in paths.items()})


def csv_batch_report(spark: SparkSession, csv: str, stop: StopWords, out: str) -> DataFrame:
    """The batch job on a review CSV with a header: write the four reports and return their rows."""
    return read_batch_reports(spark, write_batch_reports(files.read_review_csv(spark, csv), stop, out))


def csv_roundtrip(reviews: DataFrame, path: str) -> DataFrame:
    """Write reviews as CSV with a header and read them back, every column as text."""
    files.write_csv(reviews, path)
    return files.read_review_csv(reviews.sparkSession, path)


def review_csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.new_run(spark, "review_csv_roundtrip")
    return csv_roundtrip(tables.reviews(spark, data_dir), f"{out}/reviews")


def feed_messages(reviews: DataFrame) -> DataFrame:
    """One unkeyed JSON message per review row, the 17 columns as keys in table order."""
    return reviews.select(msg.encode_review().alias("value"))


def review_feed_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every review to a file-backed topic and return the messages as written."""
    out = workspace.new_run(spark, "review_feed_publish")
    topic.publish_files(feed_messages(tables.reviews(spark, data_dir)), f"{out}/topic")
    return spark.read.parquet(f"{out}/topic").select(F.col("value").cast("string").alias("value"))


def published_values(spark: SparkSession, path: str) -> DataFrame:
    """(value, num_records, num_clashes): how often a file-backed topic holds each value, and how
    many of those records share their partition and offset with another one."""
    records = spark.read.parquet(path).select(F.col("value").cast("string").alias("value"), "partition", "offset")
    shared = records.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("there")).where("there > 1")
    shared = workspace.stored(shared, "published_values")  # few or none, so the values stay where they are
    return (
        records.join(shared, ["partition", "offset"], "left")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("num_records"), F.count("there").alias("num_clashes"))
    )


DOCUMENT_SCHEMA = quality.DOCUMENT_SCHEMA


def export_documents(reviews: DataFrame, stop: StopWords, path: str) -> DataFrame:
    """Write every cleaned review as one JSON document and return the documents read back."""
    files.write_json(quality.clean_reviews(reviews, stop), path)
    return files.read_json(reviews.sparkSession, path, DOCUMENT_SCHEMA)


def review_document_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = workspace.new_run(spark, "review_document_export")
    return export_documents(tables.reviews(spark, data_dir), StopWords(tables.stop_words(spark, data_dir)), f"{out}/documents")
