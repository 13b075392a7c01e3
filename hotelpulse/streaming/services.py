"""Jobs made of several streams: the feed replay, the live reports and the live scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hotelpulse import tables, workspace
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import exports, words
from hotelpulse.sources import topic
from hotelpulse.streaming import jobs
from hotelpulse.streaming.sinks import ChangelogTable, SnapshotTable, make_folder


def replay_reviews(reviews: DataFrame, stop: StopWords, out: str) -> DataFrame:
    """Publish every review to a file-backed topic, run the dashboard job on that topic, and
    return its four outputs in one table (see :func:`exports.in_one_table`)."""
    spark = reviews.sparkSession
    topic.publish_files(exports.feed_messages(reviews), f"{out}/topic")
    source = topic.read_topic_files(spark, f"{out}/topic")
    queries = jobs.start_review_dashboard(source, stop, f"{out}/dashboard", f"{out}/checkpoint")
    jobs.drain(list(queries.values()))
    return exports.in_one_table({name: jobs.read_dashboard(spark, f"{out}/dashboard", name) for name in queries})


def review_feed_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = StopWords(tables.stop_words(spark, data_dir))
    return replay_reviews(tables.reviews(spark, data_dir), stop, workspace.new_run(spark, "review_feed_replay"))


def start_live_reports(source: DataFrame, stop: StopWords, out: str, checkpoint: str, trigger: dict = jobs.DRAIN) -> list[StreamingQuery]:
    """Keep every live report current, each in its own folder and with its own checkpoint, so a
    restart continues each where it stopped.

    The topic is read and decoded once, into a log that all reports read. What the topic holds now
    is in the log before the reports start; with a trigger that runs on, the log goes on as well.
    """
    spark = source.sparkSession
    log = f"{out}/decoded_log"
    make_folder(spark, log)  # a topic without records leaves none
    jobs.drain([jobs.start_decoded_log(source, log, checkpoint)])
    running = [] if "availableNow" in trigger or "once" in trigger else [jobs.start_decoded_log(source, log, checkpoint, trigger)]
    records = spark.readStream.schema(jobs.LOG_SCHEMA).parquet(log)
    return running + [
        jobs.start_live_report(name, records, f"{out}/{name}", f"{checkpoint}/{name}", stop, trigger) for name in jobs.LIVE_REPORTS
    ]


def live_report_totals(spark: SparkSession, out: str) -> DataFrame:
    """What each live report holds: its rows, and the reviews, records or words they count."""
    totals = None
    for name, report in jobs.LIVE_REPORTS.items():
        counted = next(c for c in ("num_reviews", "num_records", "count") if c in report.columns)
        row = jobs.read_live_report(spark, name, f"{out}/{name}").agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("num_rows"),
            F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("total"),
        )
        totals = row if totals is None else totals.unionByName(row)
    return totals


TOP_WORDS = T.StructType([T.StructField(c, T.StringType()) for c in ("polarity", "Hotel_Name", "word")])


def start_hotel_scorecard(source: DataFrame, stop: StopWords, out: str, checkpoint: str, trigger: dict = jobs.DRAIN) -> list[StreamingQuery]:
    """Keep the scorecard of every hotel current: its figures in one stream, its top words in another."""
    figures = words.hotel_figures(jobs.decode(source, jobs.SEASON_FIELDS))
    return [
        jobs.start_changelog(figures, ChangelogTable(f"{out}/figures", ["Hotel_Name"]), checkpoint, trigger, "figures"),
        jobs.start_top_words_per_hotel(source, stop, f"{out}/top_words", checkpoint, 1, trigger),
    ]


def read_hotel_scorecard(spark: SparkSession, out: str) -> DataFrame:
    """The current scorecard, one row per named hotel."""
    top = SnapshotTable(f"{out}/top_words", TOP_WORDS).read(spark)
    per_hotel = top.where("Hotel_Name is not null").groupBy("Hotel_Name").agg(
        *[F.max(F.when(F.col("polarity") == p, F.col("word"))).alias(f"top_{p}_word") for p in ("positive", "negative")]
    )
    figures = ChangelogTable(f"{out}/figures", ["Hotel_Name"]).read(spark)
    return figures.join(per_hotel, "Hotel_Name", "left").select(
        "Hotel_Name", "num_reviews", "avg_score", "satisfaction_index", "first_review", "last_review", "top_positive_word", "top_negative_word"
    )


def stream_hotel_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per hotel, kept current from the review topic."""
    run = workspace.new_run(spark, "stream_hotel_scorecard")
    stop = StopWords(tables.stop_words(spark, data_dir))
    source = topic.read_topic_files(spark, tables.messages_path(data_dir))
    jobs.drain(start_hotel_scorecard(source, stop, f"{run}/out", f"{run}/checkpoint"))
    return read_hotel_scorecard(spark, f"{run}/out")
