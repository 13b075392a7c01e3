"""One review table from two sources: the stored reviews and the topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hotelpulse import tables, workspace
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import quality
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs
from hotelpulse.streaming.sinks import finished_batches

COLUMNS = quality.DOCUMENT_SCHEMA.fieldNames()


def _digest() -> Column:
    """Equal for equal cleaned reviews: NULL equals NULL, and 0.0 equals -0.0."""
    numbers = {f.name for f in quality.DOCUMENT_SCHEMA if f.dataType.typeName() == "double"}
    return F.sha2(F.to_json(F.struct(*[(F.col(c) + 0.0 if c in numbers else F.col(c)).alias(c) for c in COLUMNS])), 256)


def _distinct(cleaned: DataFrame, source: str) -> DataFrame:
    # Dealt out first: else each task would sort its rows whole before it sends them.
    return cleaned.select(*COLUMNS, F.lit(source).alias("source"), _digest().alias("digest")).repartition("digest").dropDuplicates(["digest"])


def _numbered(rows: DataFrame, batch: int) -> DataFrame:
    """With ``batch`` and ``row``, which together name a stored review in 12 bytes."""
    return rows.withColumns({"batch": F.lit(batch), "row": F.monotonically_increasing_id()})


def store_reviews(reviews: DataFrame, stop: StopWords, out: str) -> None:
    """Start the merged table under ``out`` with the distinct cleaned reviews."""
    _numbered(_distinct(quality.clean_reviews(reviews, stop), "table"), 0).write.parquet(f"{out}/table")


def start_review_merge(
    source: DataFrame, stop: StopWords, out: str, checkpoint: str, trigger: dict = jobs.DRAIN, then: Callable[[DataFrame, int], None] | None = None
) -> StreamingQuery:
    """Add each valid review of the topic that the merged table under ``out`` doesn't hold yet.

    A batch is compared with the stored reviews by digest only, and lands in a folder of its own.
    It is compared with older batches alone, so a repeated batch writes the same rows again.
    ``then`` is called with the rows that a batch added, as stored, and its id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        held = read_merged(batch.sparkSession, out, before=batch_id).select("digest")
        folder = f"{out}/topic/batch_id={batch_id}"
        _numbered(_distinct(batch, "topic").join(held, "digest", "left_anti"), batch_id + 1).write.mode("overwrite").parquet(folder)
        if then:
            then(batch.sparkSession.read.schema(held_schema(batch.sparkSession, out)).parquet(folder), batch_id)

    valid = jobs.quarantine_split(source).where("kind = 'valid'")
    return jobs._foreach(quality.clean_reviews(valid, stop), "append", checkpoint, trigger, "merge", write)


def held_schema(spark: SparkSession, out: str) -> StructType:
    """The columns of the merged table."""
    return spark.read.parquet(f"{out}/table").schema


def read_merged(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The merged table with a digest per review; with ``before``, as it was before that batch."""
    batches = [i for i in finished_batches(spark, f"{out}/topic") if before is None or i < before]
    return spark.read.schema(held_schema(spark, out)).parquet(f"{out}/table", *[f"{out}/topic/batch_id={i}" for i in batches])


def review_table_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned review of the review table and the topic, with where it came from."""
    run = workspace.new_run(spark, "review_table_merge")
    stop = StopWords(tables.stop_words(spark, data_dir))
    store_reviews(tables.reviews(spark, data_dir), stop, f"{run}/out")
    source = topic.read_topic_files(spark, tables.messages_path(data_dir))
    jobs.drain([start_review_merge(source, stop, f"{run}/out", f"{run}/checkpoint")])
    return read_merged(spark, f"{run}/out").select(*COLUMNS, "source")
