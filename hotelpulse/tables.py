"""The tables the jobs read, and how to load them from a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Review rows keep every column as text, exactly as a CSV reader with a header
delivers them; parsing happens in the jobs, so dirty cells never fail a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 17 columns of a scraped review, in file order.
REVIEW_COLUMNS = (
    "Hotel_Address",
    "Additional_Number_of_Scoring",
    "Review_Date",
    "Average_Score",
    "Hotel_Name",
    "Reviewer_Nationality",
    "Negative_Review",
    "Review_Total_Negative_Word_Counts",
    "Total_Number_of_Reviews",
    "Positive_Review",
    "Review_Total_Positive_Word_Counts",
    "Total_Number_of_Reviews_Reviewer_Has_Given",
    "Reviewer_Score",
    "Tags",
    "days_since_review",
    "lat",
    "lng",
)

REVIEW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REVIEW_COLUMNS])

# Columns of a message-broker record, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


def path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table: one row per scraped review, 17 text columns."""
    return spark.read.parquet(path(data_dir, "hotel_reviews")).select(*REVIEW_COLUMNS)


def numbered_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review table with a ``review_id`` that is the same in every read: file and row number."""
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    return spark.read.parquet(path(data_dir, "hotel_reviews")).select(place.alias("review_id"), *REVIEW_COLUMNS)


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list: one lower-case word per row."""
    return spark.read.parquet(path(data_dir, "stop_words"))


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged keyword searches: request_id, terms, requested_at."""
    return spark.read.parquet(path(data_dir, "search_requests"))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review topic as a static table (for batch checks of stream jobs)."""
    return spark.read.parquet(path(data_dir, "review_messages"))


def messages_path(data_dir: str) -> str:
    return path(data_dir, "review_messages")
