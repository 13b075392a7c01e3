"""A stored search index over reviews, extended from the topic.

The index is an inverted one: for each word the reviews that hold it, with its number of
occurrences. It is parted by a hash of the word, so a search reads only the parts of its terms, and
no review is read for its words again. Beside it lies the merged review table
(:mod:`hotelpulse.streaming.merge`), which says what reviews there are, each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotelpulse import tables, workspace
from hotelpulse.functions.text import StopWords, tokens, word_counts
from hotelpulse.plans import search
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs, merge
from hotelpulse.streaming.sinks import finished_batches

#: Parts of the index. A search reads at most as many parts as it has different terms.
PARTS = 64
RESULT_COLUMNS = ("hotel_name", "review_date", "positive_review", "negative_review")
_ENTRIES = "word string, row bigint, hits int, part int, batch_id int"


def _part(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def _write_entries(reviews: DataFrame, stop: StopWords, folder: str) -> None:
    """Index reviews of the merged table. A word that very many reviews hold spreads over files.

    Each review is there once, so its words are counted where it lies."""
    words = F.concat(tokens("positive_review"), tokens("negative_review"))
    entries = stop.drop_from(word_counts(reviews.select("row", words.alias("words")), "words")).withColumn("part", _part("word"))
    entries.hint("rebalance", "part").sortWithinPartitions("part", "word").write.mode("overwrite").partitionBy("part").parquet(folder)


def create_index(reviews: DataFrame, stop: StopWords, out: str) -> None:
    """Start an index under ``out`` with the distinct cleaned reviews of the table."""
    merge.store_reviews(reviews, stop, out)
    _write_entries(reviews.sparkSession.read.parquet(f"{out}/table"), stop, f"{out}/words/batch_id=0")


def start_index_updates(source: DataFrame, stop: StopWords, out: str, checkpoint: str, trigger: dict = jobs.DRAIN) -> StreamingQuery:
    """Add each review of the topic that the index lacks. A repeated batch rewrites its own entries."""

    def extend(added: DataFrame, batch_id: int) -> None:
        _write_entries(added, stop, f"{out}/words/batch_id={batch_id + 1}")

    return merge.start_review_merge(source, stop, out, checkpoint, trigger, then=extend)


def search_index(spark: SparkSession, requests: DataFrame, stop: StopWords, out: str, n: int = 20) -> DataFrame:
    """For every request the ``n`` reviews that hold all its terms most often, from the index alone.

    Ties go to hotel name, date, positive and negative text, ascending with NULL first.
    """
    terms = workspace.stored(search.request_terms(requests, stop), "search")
    parts = [row["part"] for row in terms.select(_part("term").alias("part")).distinct().collect()]  # PARTS at most
    folders = [f"{out}/words/batch_id={i}" for i in finished_batches(spark, f"{out}/words")]
    entries = spark.read.schema(_ENTRIES).option("basePath", f"{out}/words").parquet(*folders).where(F.col("part").isin(parts))
    entries = entries.select("word", F.struct(F.col("batch_id").alias("batch"), "row").alias("review_id"), "hits")
    reviews = merge.read_merged(spark, out).select(F.struct("batch", "row").alias("review_id"), *RESULT_COLUMNS)
    matched = search.complete_matches(entries, terms, F.count(F.lit(1)))  # an entry for each word of a review
    return search.best_matches(matched, reviews, RESULT_COLUMNS, n)


def review_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored reviews and those of the topic, then answer every logged search."""
    run = workspace.new_run(spark, "review_search_index")
    stop = StopWords(tables.stop_words(spark, data_dir))
    create_index(tables.reviews(spark, data_dir), stop, f"{run}/index")
    source = topic.read_topic_files(spark, tables.messages_path(data_dir))
    jobs.drain([start_index_updates(source, stop, f"{run}/index", f"{run}/checkpoint")])
    return search_index(spark, tables.search_requests(spark, data_dir), stop, f"{run}/index")
