"""Command line: run any report, the batch job or a stream job with spark-submit.

    spark-submit --py-files hotelpulse.zip hotelpulse/cli.py report hotel_scores \\
        --data /data/reviews --out /reports/hotel_scores
    python -m hotelpulse batch-report --data /data/reviews --out /reports/latest
    python -m hotelpulse stream dashboard --kafka broker:9092 --stop-words /data/reviews/stop_words.parquet \\
        --out /live/dashboard --checkpoint /checkpoints/dashboard --every 30

Session settings (master, ``spark.checkpoint.dir``, shuffle partitions)
come from spark-submit or the environment, never from this module.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hotelpulse import tables
from hotelpulse.functions.text import StopWords
from hotelpulse.plans import approx, cube, destinations, exports, hotels, incidents, learning, quality, scores, search, topics, trends, words
from hotelpulse.sources import files, topic
from hotelpulse.streaming import alerts, jobs, services

# Batch reports by name; each reads the tables of a data folder.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "hotel_scores": scores.hotel_scores_job,
    "seasonal_scores": scores.seasonal_scores_job,
    "most_reviewed_hotels": scores.most_reviewed_hotels_job,
    "hotel_year_scores": scores.hotel_year_scores_job,
    "hotel_score_histogram": scores.hotel_score_histogram_job,
    "hotel_stated_vs_computed": scores.hotel_stated_vs_computed_job,
    "review_count": scores.review_count_job,
    "average_rating": scores.average_rating_job,
    "satisfaction_index": scores.satisfaction_index_job,
    "kpi_overview": scores.kpi_overview_job,
    "geo_distribution": scores.geo_distribution_job,
    "nationality_scores": scores.nationality_scores_job,
    "nationality_hotel_mix": scores.nationality_hotel_mix_job,
    "tag_scores": scores.tag_scores_job,
    "review_volume": trends.review_volume_job,
    "hotel_monthly_volume": trends.hotel_monthly_volume_job,
    "rating_trend": trends.rating_trend_job,
    "hotel_rating_trend": trends.hotel_rating_trend_job,
    "rating_drop_alerts": trends.rating_drop_alerts_job,
    "positive_words": words.positive_words_job,
    "negative_words": words.negative_words_job,
    "top_words_per_hotel": words.top_words_per_hotel_job,
    "top_positive_keywords": words.top_positive_keywords_job,
    "top_negative_keywords": words.top_negative_keywords_job,
    "word_frequency": words.word_frequency_job,
    "trending_keywords": words.trending_keywords_job,
    "word_score_association": words.word_score_association_job,
    "hotel_vocabulary_size": words.hotel_vocabulary_size_job,
    "hotel_issue_keywords": words.hotel_issue_keywords_job,
    "hotel_scorecard": words.hotel_scorecard_job,
    "hotel_directory": hotels.hotel_directory_job,
    "hotel_nearest_rivals": hotels.hotel_nearest_rivals_job,
    "hotel_incident_bursts": incidents.hotel_incident_bursts_job,
    "guest_destinations": destinations.guest_destinations_job,
    "dashboard_cube": cube.dashboard_cube_job,
    "review_duplicates": quality.review_duplicates_job,
    "review_quality_report": quality.review_quality_report_job,
    "clean_reviews": quality.clean_reviews_job,
    "first_reviews": quality.first_reviews_job,
    "review_search_batch": search.review_search_batch_job,
    "approx_top_keywords": approx.approx_top_keywords_job,
    "approx_hotel_median_score": approx.approx_hotel_median_score_job,
    "approx_distinct_words_per_hotel": approx.approx_distinct_words_per_hotel_job,
    "complaint_topics": topics.complaint_topics_job,
    "sentiment_model": learning.sentiment_model_job,
    "review_sentiment_scoring": learning.review_sentiment_scoring_job,
    "rating_anomaly_detection": learning.rating_anomaly_detection_job,
    "hotel_geo_clusters": learning.hotel_geo_clusters_job,
}

Starter = Callable[[DataFrame, StopWords | None, str, str, dict], list[StreamingQuery]]

# Stream jobs by name; each starts its queries on a message stream.
STREAMS: dict[str, Starter] = {
    "dashboard": lambda s, stop, out, cp, trig: list(jobs.start_review_dashboard(s, stop, out, cp, trig).values()),
    "leaderboards": lambda s, stop, out, cp, trig: [jobs.start_keyword_leaderboards(s, stop, out, cp, trig)],
    "top-words": lambda s, stop, out, cp, trig: [jobs.start_top_words_per_hotel(s, stop, out, cp, trigger=trig)],
    "trending": lambda s, stop, out, cp, trig: [jobs.start_trending_keywords(s, stop, out, cp, trigger=trig)],
    "approx-leaderboard": lambda s, stop, out, cp, trig: [jobs.start_approx_leaderboard(s, stop, out, cp, trigger=trig)],
    "documents": lambda s, stop, out, cp, trig: [jobs.start_review_document_stream(s, stop, out, cp, trig)],
    "land": lambda s, stop, out, cp, trig: [jobs.start_message_decode(s, out, cp, trig)],
    "quarantine": lambda s, stop, out, cp, trig: [jobs.start_invalid_message_quarantine(s, out, cp, trig)],
    "live-reports": services.start_live_reports,
    "scorecard": services.start_hotel_scorecard,
    "satisfaction-alerts": lambda s, stop, out, cp, trig: [alerts.start_satisfaction_alerts(s, out, cp, trig)],
    "late-records": lambda s, stop, out, cp, trig: [jobs.start_late_records(s, out, cp, trig)],
}


def _live(name: str) -> Starter:
    return lambda s, stop, out, cp, trig: [jobs.start_live_report(name, s, out, cp, stop, trig)]


STREAMS |= {name.replace("_", "-"): _live(name) for name in jobs.LIVE_REPORTS}

# Stream jobs that count no words.
WITHOUT_STOP_WORDS = {"land", "quarantine", "late-records", "satisfaction-alerts"} | {
    name.replace("_", "-") for name, report in jobs.LIVE_REPORTS.items() if not report.counts_words
}


def read_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return files.read_review_csv(spark, args.csv) if args.csv else tables.reviews(spark, args.data)


def write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        files.write_csv(df, path)
    elif fmt == "json":
        files.write_json(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hotelpulse", description="Hotel review analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="compute one batch report and write it")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--data", required=True, help="folder with <table>.parquet datasets")
    r.add_argument("--out", required=True)
    r.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")

    b = sub.add_parser("batch-report", help="write hotel scores, word counts and seasonal scores as CSV")
    b.add_argument("--data", required=True, help="folder with stop_words.parquet and, without --csv, hotel_reviews.parquet")
    b.add_argument("--csv", help="review CSV with a header, columns in any order")
    b.add_argument("--out", required=True)

    f = sub.add_parser("publish", help="send every review to the topic as a JSON message")
    reviews = f.add_mutually_exclusive_group(required=True)
    reviews.add_argument("--data", help="folder with hotel_reviews.parquet")
    reviews.add_argument("--csv", help="review CSV with a header, columns in any order")
    target = f.add_mutually_exclusive_group(required=True)
    target.add_argument("--kafka", help="bootstrap servers of the broker")
    target.add_argument("--topic-files", help="folder to add Parquet files with Kafka record columns to")
    f.add_argument("--topic", default=topic.TOPIC)

    s = sub.add_parser("stream", help="run a stream job on the review topic")
    s.add_argument("name", choices=sorted(STREAMS))
    source = s.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the broker")
    source.add_argument("--topic-files", help="folder of Parquet files with Kafka record columns")
    s.add_argument("--topic", default=topic.TOPIC)
    s.add_argument("--stop-words", help="Parquet dataset of stop words (column 'word')")
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    when = s.add_mutually_exclusive_group()
    when.add_argument("--once", action="store_true", help="process what is available, then stop")
    when.add_argument("--every", type=int, default=30, help="trigger interval in seconds")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    if args.command == "stream" and args.name not in WITHOUT_STOP_WORDS and not args.stop_words:
        parser().error(f"stream {args.name} needs --stop-words")
    spark = spark or SparkSession.builder.appName(f"hotelpulse-{args.command}").getOrCreate()
    if args.command == "report":
        write(REPORTS[args.name](spark, args.data), args.out, args.format)
    elif args.command == "batch-report":
        reviews = read_reviews(spark, args)
        exports.write_batch_reports(reviews, StopWords(tables.stop_words(spark, args.data)), args.out)
    elif args.command == "publish":
        messages = exports.feed_messages(read_reviews(spark, args))
        if args.kafka:
            topic.publish(messages, args.kafka, args.topic)
        else:
            topic.publish_files(messages, args.topic_files)
    else:
        source = (
            topic.read_topic(spark, args.kafka, args.topic)
            if args.kafka
            else topic.read_topic_files(spark, args.topic_files)
        )
        stop = StopWords(spark.read.parquet(args.stop_words)) if args.stop_words else None
        trigger = jobs.DRAIN if args.once else {"processingTime": f"{args.every} seconds"}
        queries = STREAMS[args.name](source, stop, args.out, args.checkpoint, trigger)
        if args.once:
            jobs.drain(queries)
        else:
            spark.streams.awaitAnyTermination()
            jobs.raise_failures(queries)


if __name__ == "__main__":
    main()
