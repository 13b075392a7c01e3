"""Stream jobs over the review topic.

Every job decodes the topic the same way (see
:mod:`hotelpulse.functions.messages`) and reuses the batch report's
transformation on the stream, so that after each micro-batch its output
equals the batch report over every record read so far.

Each job has two layers:

* ``start_*(source, ..., out, checkpoint)`` starts the streaming queries on any
  message stream (Kafka or files) and returns them;
* ``*_job(spark, data_dir)`` runs the job over a file-backed topic until it is
  drained and returns the current output as a DataFrame.

State lives in Spark's state store under the checkpoint, so a stopped job
restarts where it left off: Spark replays an unfinished batch with the same
id, and every sink here overwrites that batch's folder, so no record is lost
or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hotelpulse import tables, workspace
from hotelpulse.functions import messages as msg
from hotelpulse.functions import parse
from hotelpulse.functions.text import StopWords, explode_words
from hotelpulse.operators import ranking, scan, stats
from hotelpulse.plans import approx, quality, scores, trends, words
from hotelpulse.sources import topic
from hotelpulse.streaming.sinks import ChangelogTable, MonthVersions, SnapshotTable, TallyTable, finished_batches
from hotelpulse.tables import REVIEW_COLUMNS

DRAIN = {"availableNow": True}
LATE_AFTER_SECONDS = 600


# ---------------------------------------------------------------- decoding

def decode(messages: DataFrame, fields: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """partition, offset, timestamp and the review fields of every record.

    A job that reads few fields names them, so the JSON parser skips the rest. Records of a
    decoded log (see :func:`log_records`) are not parsed again.
    """
    if "value" not in messages.columns:
        return messages.select("partition", "offset", "timestamp", *fields)
    parsed = messages.select("partition", "offset", "timestamp", msg.review_struct(msg.value_text("value"), tuple(fields)).alias("r"))
    return parsed.select("partition", "offset", "timestamp", *[F.col("r").getField(c).alias(c) for c in fields])


def with_payload_facts(messages: DataFrame) -> DataFrame:
    """Messages with ``is_json``, ``num_bytes`` and ``digest`` of their payload; a decoded log has them."""
    if "value" not in messages.columns:
        return messages
    return messages.withColumns(
        {
            "is_json": msg.is_json_object(msg.value_text("value")),
            "num_bytes": F.octet_length("value").cast("bigint"),
            "digest": F.unhex(F.sha2("value", 256)),
        }
    )


LOG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("is_json", T.BooleanType()),
        T.StructField("num_bytes", T.LongType()),
        T.StructField("digest", T.BinaryType()),
    ]
    + [T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS]
)


def log_records(messages: DataFrame) -> DataFrame:
    """Every record decoded, with what reports need to know of its payload instead of the payload."""
    parsed = with_payload_facts(messages).withColumn("r", msg.review_struct(msg.value_text("value")))
    return parsed.select(*LOG_SCHEMA.fieldNames()[:6], *[F.col("r").getField(c).alias(c) for c in REVIEW_COLUMNS])


def start_decoded_log(source: DataFrame, log: str, checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    """Append each record of the topic, decoded, to a log that other streams read (exactly once)."""
    return _writer(log_records(source), "append", checkpoint, trigger, "decoded_log").format("parquet").option("path", log).start()


SCORE_FIELDS = ("Hotel_Name", "Reviewer_Score")
SEASON_FIELDS = ("Hotel_Name", "Review_Date", "Reviewer_Score")
TEXT_FIELDS = ("Hotel_Name", "Positive_Review", "Negative_Review")


def _writer(df: DataFrame, mode: str, checkpoint: str, trigger: dict, name: str):
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{checkpoint}/{name}")
        .trigger(**trigger)
    )


def _foreach(df: DataFrame, mode: str, checkpoint: str, trigger: dict, name: str, fn: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return _writer(df, mode, checkpoint, trigger, name).foreachBatch(fn).start()


# Changelog outputs compact themselves every this many batches, so readers
# merge at most this many batch folders on top of one compacted copy.
COMPACT_EVERY = 100


def start_changelog(df: DataFrame, table: ChangelogTable, checkpoint: str, trigger: dict, name: str, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    return _foreach(df, "update", checkpoint, trigger, name, table.writer(compact_every))


def start_tally(rows: DataFrame, table: TallyTable, checkpoint: str, trigger: dict, name: str, compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Count the rows of a stream by the table's keys, batch by batch and without stream state."""
    add = table.writer(compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        add(batch.groupBy(*table.keys).agg(F.count(F.lit(1)).alias("count")), batch_id)

    return _foreach(rows.select(*table.keys), "append", checkpoint, trigger, name, write)


@contextmanager
def persisted(batch: DataFrame):
    """Keep a micro-batch cached while a sink reads it more than once.

    Without it every action on the batch re-runs the batch's whole plan
    (source read, decoding, aggregation). Lost cache blocks are recomputed
    from the batch's lineage.
    """
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batch
    finally:
        batch.unpersist()


def drain(queries: Sequence[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query has processed all available input; raise its failure.

    A query that still runs after ``timeout_s`` seconds raises a TimeoutError.
    """
    for q in queries:
        if not q.awaitTermination(timeout_s) and timeout_s is not None:
            raise TimeoutError(f"stream {q.id} still runs after {timeout_s} s")
    raise_failures(queries)


def raise_failures(queries: Sequence[StreamingQuery]) -> None:
    """Raise the failure of the first query that failed."""
    for q in queries:
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"stream {q.id} failed: {err}")


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.read_topic_files(spark, tables.messages_path(data_dir))


def _run(spark: SparkSession, job: str) -> tuple[str, str]:
    run = workspace.new_run(spark, job)
    return f"{run}/out", f"{run}/checkpoint"


# ---------------------------------------------------------------- landing the topic

def start_message_decode(source: DataFrame, out: str, checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    """Append every decoded record to a Parquet table (exactly once via the file sink log)."""
    return (
        _writer(decode(source), "append", checkpoint, trigger, "decode")
        .format("parquet")
        .option("path", out)
        .start()
    )


def message_decode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "message_decode")
    drain([start_message_decode(_source(spark, data_dir), out, cp)])
    return spark.read.parquet(out)


def quarantine_split(messages: DataFrame) -> DataFrame:
    """Every record with ``kind`` valid or quarantine; quarantined ones carry a reason.

    'not_json': NULL or not starting with one complete JSON object.
    'no_hotel': no Hotel_Name key, JSON null, or a blank string.
    """
    text = msg.value_text("value")
    fields = msg.as_map(text)
    hotel = fields.getItem("Hotel_Name")
    reason = F.when(fields.isNull(), F.lit("not_json")).when(
        ~F.map_contains_key(fields, "Hotel_Name") | hotel.isNull() | (F.trim(hotel) == ""), F.lit("no_hotel")
    )
    tagged = messages.select("partition", "offset", "timestamp", reason.alias("reason"), text.alias("value_text"))
    parsed = tagged.select("*", msg.review_struct(F.col("value_text")).alias("r"))
    valid = F.col("reason").isNull()
    return parsed.select(
        F.when(valid, "valid").otherwise("quarantine").alias("kind"),
        "partition",
        "offset",
        "timestamp",
        "reason",
        F.when(~valid, F.col("value_text")).alias("value_text"),
        *[F.when(valid, F.col("r").getField(c)).alias(c) for c in REVIEW_COLUMNS],
    )


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS]
)


def start_invalid_message_quarantine(source: DataFrame, out: str, checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    """Route each record to the valid table or the quarantine, in one write per batch.

    Both land in the batch's folder, split by ``kind``; a replayed batch
    rewrites the same folder, so every record is in exactly one of the two.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("kind").parquet(f"{out}/batch_id={batch_id}")

    return _foreach(quarantine_split(source), "append", checkpoint, trigger, "quarantine", write)


def read_quarantine(spark: SparkSession, out: str, kind: str = "quarantine") -> DataFrame:
    """Records of one kind from every finished batch ('valid' or 'quarantine')."""
    ids = finished_batches(spark, out)
    if not ids:
        return spark.createDataFrame([], QUARANTINE_SCHEMA).drop("kind")
    rows = spark.read.option("basePath", out).parquet(*[f"{out}/batch_id={i}" for i in ids])
    return rows.where(F.col("kind") == kind).drop("kind", "batch_id")


def invalid_message_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "invalid_message_quarantine")
    drain([start_invalid_message_quarantine(_source(spark, data_dir), out, cp)])
    return read_quarantine(spark, out).select("partition", "offset", "reason", "value_text")


def topic_fields(messages: DataFrame) -> DataFrame:
    """One row per top-level key of every JSON-object record, value as text."""
    fields = msg.as_map(msg.value_text("value"))
    return messages.select("partition", "offset", F.explode(fields).alias("field", "value"))


def start_review_topic_inspect(source: DataFrame, out: str, checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    return _writer(topic_fields(source), "append", checkpoint, trigger, "inspect").format("parquet").option("path", out).start()


def review_topic_inspect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "review_topic_inspect")
    drain([start_review_topic_inspect(_source(spark, data_dir), out, cp)])
    return spark.read.parquet(out)


DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())] + quality.DOCUMENT_SCHEMA.fields
)


def start_review_document_stream(source: DataFrame, stop: StopWords, out: str, checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    """Append each record, cleaned and typed, as one JSON document (exactly once)."""
    docs = quality.clean_reviews(decode(source), stop, keep=("partition", "offset"))
    return (
        _writer(docs, "append", checkpoint, trigger, "documents")
        .format("json")
        .option("ignoreNullFields", "false")
        .option("path", out)
        .start()
    )


def review_document_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "review_document_stream")
    stop = StopWords(tables.stop_words(spark, data_dir))
    drain([start_review_document_stream(_source(spark, data_dir), stop, out, cp)])
    return spark.read.schema(DOCUMENT_SCHEMA).json(out)


# ---------------------------------------------------------------- the dashboard job

DASHBOARD_KEYS = {
    "hotel_scores": ["Hotel_Name"],
    "positive_words": ["Hotel_Name", "word"],
    "negative_words": ["Hotel_Name", "word"],
    "seasonal_scores": ["Hotel_Name", "month"],
}


def dashboard_table(out: str, name: str) -> ChangelogTable:
    """The stored table of a dashboard output."""
    keys = DASHBOARD_KEYS[name]
    return (TallyTable if "word" in keys else ChangelogTable)(f"{out}/{name}", keys)


def start_review_dashboard(
    source: DataFrame, stop: StopWords, out: str, checkpoint: str, trigger: dict = DRAIN, compact_every: int | None = COMPACT_EVERY
) -> dict[str, StreamingQuery]:
    """Hotel scores, positive and negative word counts and seasonal scores, kept current.

    Four queries, each with its own checkpoint and output, so each can be restarted or rebuilt on
    its own. Scores are update-mode aggregates with a row of state for each hotel or season; words,
    of which there is no end, are counted batch by batch and added up in the stored table.
    """
    outputs = {
        "hotel_scores": (start_changelog, scores.hotel_score_table(decode(source, SCORE_FIELDS))),
        "positive_words": (start_tally, explode_words(decode(source, TEXT_FIELDS), words.POSITIVE, stop, ["Hotel_Name"])),
        "negative_words": (start_tally, explode_words(decode(source, TEXT_FIELDS), words.NEGATIVE, stop, ["Hotel_Name"])),
        "seasonal_scores": (start_changelog, scores.seasonal_score_table(decode(source, SEASON_FIELDS))),
    }
    return {
        name: start(rows, dashboard_table(out, name), checkpoint, trigger, name, compact_every)
        for name, (start, rows) in outputs.items()
    }


def read_dashboard(spark: SparkSession, out: str, name: str) -> DataFrame:
    table = dashboard_table(out, name).read(spark)
    order = {
        "hotel_scores": scores.order_hotel_scores,
        "seasonal_scores": scores.order_seasonal_scores,
        "positive_words": words.order_word_counts,
        "negative_words": words.order_word_counts,
    }[name]
    cols = {
        "hotel_scores": ["Hotel_Name", "avg_score", "num_reviews"],
        "seasonal_scores": ["Hotel_Name", "month", "monthly_avg_score", "monthly_num_reviews"],
    }.get(name, ["Hotel_Name", "word", "count"])
    return order(table.select(*cols))


def review_dashboard_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "review_dashboard_stream")
    stop = StopWords(tables.stop_words(spark, data_dir))
    drain(list(start_review_dashboard(_source(spark, data_dir), stop, out, cp).values()))
    return read_dashboard(spark, out, "hotel_scores")


# ---------------------------------------------------------------- live reports

def hourly_hotel_activity(reviews: DataFrame, watermark: str | None = None) -> DataFrame:
    """Records and mean score per hotel and UTC hour of the record timestamp.

    With no ``watermark`` every record counts in its hour however late it
    arrives, and the state keeps every (hour, hotel). A watermark such as
    "6 hours" lets Spark drop hours that old and ignore records later still.
    """
    if watermark:
        reviews = reviews.withWatermark("timestamp", watermark)
    # whole UTC hours by epoch arithmetic, whatever the session time zone
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    scored = reviews.select(hour.alias("hour_start"), "Hotel_Name", parse.score().alias("score"))
    return scored.groupBy("hour_start", "Hotel_Name").agg(
        F.count(F.lit(1)).alias("num_reviews"), stats.mean("score").alias("avg_score")
    )


def message_rate(messages: DataFrame, minutes: int = 10, watermark: str | None = None) -> DataFrame:
    """Records, undecodable records and payload bytes per window of record time.

    With no ``watermark`` a record stamped long before others still counts in
    its own window, and the state holds one row per window, growing with
    elapsed time. A watermark bounds the state at the cost of ignoring
    records later than it.
    """
    if watermark:
        messages = messages.withWatermark("timestamp", watermark)
    windowed = with_payload_facts(messages).groupBy(F.window("timestamp", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count_if(~F.col("is_json")).alias("num_undecodable"),
        F.sum(F.coalesce("num_bytes", F.lit(0))).cast("bigint").alias("num_bytes"),
    )
    return windowed.select(F.col("w.start").alias("window_start"), "num_records", "num_undecodable", "num_bytes")


def distinct_payloads(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Records with identical value bytes kept once, wherever and whenever they arrive.

    The state keeps one SHA-256 digest per distinct payload rather than the
    payload itself. With a ``watermark`` (e.g. "7 days") a payload re-sent
    within that delay is still dropped and older digests expire, bounding
    the state; without one, digests are kept for good.
    """
    digested = with_payload_facts(messages).where(F.col("digest").isNotNull())
    if watermark:
        return digested.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(["digest"])
    return digested.dropDuplicates(["digest"])


def _per_hotel_figures(reviews: DataFrame, threshold: float = 8.0) -> DataFrame:
    scored = reviews.select("Hotel_Name", parse.score().alias("score"))
    return scored.groupBy("Hotel_Name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("total"),
        F.count("score").alias("scored"),
        F.count_if(F.col("score") >= F.lit(threshold)).alias("satisfied"),
    )


def kpi_from_hotels(per_hotel: DataFrame) -> DataFrame:
    """The headline row from per-hotel partial figures (one row per hotel)."""
    return per_hotel.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_reviews"),
        stats.ratio_from(F.sum("total"), F.sum("scored")).alias("avg_score"),
        F.when(F.sum("scored") > 0, F.lit(100.0) * F.sum("satisfied") / F.sum("scored")).alias("satisfaction_index"),
        F.count("Hotel_Name").alias("num_hotels"),
    )


def trend_from_months(months: DataFrame) -> DataFrame:
    return trends._trend(months, [])


@dataclass(frozen=True)
class LiveReport:
    """A report kept current from the topic.

    ``aggregate`` takes the messages and the stop words. Its result is stored by
    ``keys``, each batch writing only the keys it changed; without keys, the whole
    aggregate, which must be small, is turned into ``view`` after every batch.
    """

    aggregate: Callable[[DataFrame, StopWords | None], DataFrame]
    columns: tuple[str, ...]
    keys: tuple[str, ...] = ()
    view: Callable[[DataFrame], DataFrame] | None = None
    counts_words: bool = False

    def table(self, out: str) -> ChangelogTable | SnapshotTable:
        return ChangelogTable(out, self.keys) if self.keys else SnapshotTable(out)


LIVE_REPORTS = {
    "nationality_scores": LiveReport(
        lambda m, _: scores.nationality_scores(decode(m, ("Reviewer_Nationality", "Reviewer_Score"))),
        ("nationality", "num_reviews", "avg_score"),
        ("nationality",),
    ),
    "review_volume": LiveReport(lambda m, _: trends.review_volume(decode(m, ("Review_Date",))), ("period", "num_reviews"), ("period",)),
    "geo_distribution": LiveReport(
        lambda m, _: scores.geo_distribution(decode(m, ("lat", "lng", "Reviewer_Score"))),
        ("lat_cell", "lng_cell", "num_reviews", "avg_score"),
        ("lat_cell", "lng_cell"),
    ),
    "hourly_hotel_activity": LiveReport(
        lambda m, _: hourly_hotel_activity(decode(m, SCORE_FIELDS)),
        ("hour_start", "Hotel_Name", "num_reviews", "avg_score"),
        ("hour_start", "Hotel_Name"),
    ),
    "message_rate": LiveReport(
        lambda m, _: message_rate(m), ("window_start", "num_records", "num_undecodable", "num_bytes"), ("window_start",)
    ),
    "deduplicated_hotel_scores": LiveReport(
        lambda m, _: scores.hotel_score_table(decode(distinct_payloads(m), SCORE_FIELDS)),
        ("Hotel_Name", "avg_score", "num_reviews"),
        ("Hotel_Name",),
    ),
    "word_counts": LiveReport(
        lambda m, stop: words.word_count_table(decode(m, TEXT_FIELDS), stop, words.POSITIVE),
        ("Hotel_Name", "word", "count"),
        ("Hotel_Name", "word"),
        counts_words=True,
    ),
    # the state is one row per hotel, the view one row
    "kpi_overview": LiveReport(
        lambda m, _: _per_hotel_figures(decode(m, SCORE_FIELDS)),
        ("num_reviews", "avg_score", "satisfaction_index", "num_hotels"),
        view=kpi_from_hotels,
    ),
    "rating_trend": LiveReport(
        lambda m, _: trends.monthly(decode(m, ("Review_Date", "Reviewer_Score"))),
        ("period", "num_reviews", "avg_score", "change"),
        view=trend_from_months,
    ),
}


def start_live_report(
    name: str, source: DataFrame, out: str, checkpoint: str, stop: StopWords | None = None, trigger: dict = DRAIN
) -> StreamingQuery:
    """Keep one of LIVE_REPORTS current under ``out``; read it with :func:`read_live_report`."""
    report = LIVE_REPORTS[name]
    rows, table = report.aggregate(source, stop), report.table(out)
    if report.keys:
        return start_changelog(rows, table, checkpoint, trigger, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(report.view(batch), batch_id)

    return _foreach(rows, "complete", checkpoint, trigger, name, write)


def read_live_report(spark: SparkSession, name: str, out: str) -> DataFrame:
    """The current rows of a live report."""
    report = LIVE_REPORTS[name]
    return report.table(out).read(spark).select(*report.columns)


def _live_report_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    out, cp = _run(spark, f"stream_{name}")
    stop = StopWords(tables.stop_words(spark, data_dir)) if LIVE_REPORTS[name].counts_words else None
    drain([start_live_report(name, _source(spark, data_dir), out, cp, stop)])
    return read_live_report(spark, name, out)


def stream_nationality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean score per nationality, kept current from the topic."""
    return _live_report_job(spark, data_dir, "nationality_scores")


def stream_review_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per month of review date, kept current from the topic."""
    return _live_report_job(spark, data_dir, "review_volume")


def stream_geo_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean score per map cell, kept current from the topic."""
    return _live_report_job(spark, data_dir, "geo_distribution")


def stream_hourly_hotel_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and mean score per hotel and hour of arrival."""
    return _live_report_job(spark, data_dir, "hourly_hotel_activity")


def stream_message_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, undecodable records and bytes per ten minutes."""
    return _live_report_job(spark, data_dir, "message_rate")


def stream_deduplicated_hotel_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel scores that count each distinct payload once."""
    return _live_report_job(spark, data_dir, "deduplicated_hotel_scores")


def stream_word_count_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive word counts per hotel, stored as a table that each batch merges its changes into."""
    return _live_report_job(spark, data_dir, "word_counts")


def stream_kpi_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline row, kept current from the topic."""
    return _live_report_job(spark, data_dir, "kpi_overview")


def stream_rating_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per month and its change, kept current from the topic."""
    return _live_report_job(spark, data_dir, "rating_trend")


# ---------------------------------------------------------------- trending words

def _monthly_words(reviews: DataFrame, stop: StopWords) -> DataFrame:
    dated = reviews.withColumn("period", parse.month_start(parse.review_date())).where(F.col("period").isNotNull())
    return words.polarity_words(dated, stop, ["period"]).select("polarity", "word", "period")


def _months_around(periods: list, before: int, after: int) -> list:
    out = set()
    for p in periods:
        for k in range(-before, after + 1):
            y, m = divmod(p.year * 12 + p.month - 1 + k, 12)
            out.add(p.replace(year=y, month=m + 1, day=1))
    return sorted(out)


MONTH_COUNTS = T.StructType(
    [
        T.StructField("polarity", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("period", T.DateType()),
    ]
)
TRENDING = T.StructType(
    [
        T.StructField("polarity", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("rise", T.LongType()),
        T.StructField("period", T.DateType()),
    ]
)


def trending_tables(out: str) -> tuple[TallyTable, MonthVersions]:
    """The stored counts and rankings of trending words."""
    counts = TallyTable(f"{out}/counts", ["polarity", "word", "period"], MONTH_COUNTS, parted_by=["period"])
    return counts, MonthVersions(f"{out}/rankings", TRENDING)


def start_trending_keywords(
    source: DataFrame, stop: StopWords, out: str, checkpoint: str, k: int = 5, trigger: dict = DRAIN, compact_every: int | None = COMPACT_EVERY
) -> StreamingQuery:
    """Trending words kept current by re-ranking only the months a batch can change.

    Each batch adds its own counts per (polarity, word, month) to a table parted
    by month, so the stream holds no state. A count change in month m moves the
    rises of m and m+1, so only those months are ranked again, from the counts
    of m-1..m+1. A replayed batch replaces its own counts and ranks the same
    months again.
    """
    counts_table, ranks_table = trending_tables(out)
    write_counts = counts_table.writer(compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch.groupBy("polarity", "word", "period").agg(F.count(F.lit(1)).alias("count"))) as changed:
            rank_months(changed, batch_id)

    def rank_months(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        touched = [r.period for r in changed.select("period").distinct().collect()]
        if not touched:
            return
        write_counts(changed.select(*MONTH_COUNTS.fieldNames()), batch_id)
        around = counts_table.read(spark).where(F.col("period").isin(_months_around(touched, 1, 1)))
        rerank = _months_around(touched, 0, 1)
        ranked = words.trending_from_counts(around.withColumn("midx", parse.month_index(F.col("period"))), k)
        # one placeholder row per re-ranked month, so a month whose rankings
        # all lapsed still gets a new (empty) version
        placeholders = spark.createDataFrame([(p,) for p in rerank], "period date").select(
            F.lit(None).cast("string").alias("polarity"),
            F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("word"),
            F.lit(None).cast("long").alias("count"),
            F.lit(None).cast("long").alias("rise"),
            "period",
        )
        fresh_ranks = ranked.where(F.col("period").isin(rerank)).select(*TRENDING.fieldNames())
        ranks_table.write(fresh_ranks.unionByName(placeholders), batch_id, rerank)

    found = _monthly_words(decode(source, ("Review_Date", "Positive_Review", "Negative_Review")), stop)
    return _foreach(found, "append", checkpoint, trigger, "trending", write)


def read_trending(spark: SparkSession, out: str) -> DataFrame:
    ranks = trending_tables(out)[1].read(spark)
    return ranks.where(F.col("rank").isNotNull()).select("period", "polarity", "rank", "word", "count", "rise")


def stream_trending_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending words per month and polarity, kept current from the review topic."""
    out, cp = _run(spark, "stream_trending_keywords")
    stop = StopWords(tables.stop_words(spark, data_dir))
    drain([start_trending_keywords(_source(spark, data_dir), stop, out, cp)])
    return read_trending(spark, out)


# ---------------------------------------------------------------- incremental rankings

def _pair_counts(reviews: DataFrame, stop: StopWords) -> DataFrame:
    return (
        words.polarity_words(reviews, stop, ["Hotel_Name"])
        .groupBy("polarity", "Hotel_Name", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def merge_top(previous: DataFrame | None, changed: DataFrame, group: list[str], k: int | dict[str, int]) -> DataFrame:
    """New top-k per group from the previous top-k and this batch's changed counts.

    Counts only grow, so a pair that was outside the previous top-k and did
    not change cannot enter it: the new ranking needs only these candidates,
    never the full count table. ``k`` may give each polarity its own size.
    """
    cols = ["polarity", "Hotel_Name", "word", "count"]
    candidates = changed.select(*cols)
    if previous is not None:
        candidates = candidates.unionByName(previous.select(*cols))
    best = candidates.groupBy("polarity", "Hotel_Name", "word").agg(F.max("count").alias("count"))
    order = [F.col("count").desc(), F.col("Hotel_Name").asc_nulls_first(), F.col("word").asc()]
    top = ranking.top_k_per_group(best, group, order, k if isinstance(k, int) else max(k.values()))
    if isinstance(k, dict):
        sizes = F.create_map(*[F.lit(x) for size in k.items() for x in size])
        top = top.where(F.col("rank") <= F.try_element_at(sizes, F.col("polarity")))
    return top.withColumn("rank", F.col("rank").cast("int"))


LEADERBOARD_SIZE = {"positive": 50, "negative": 20}


def start_keyword_leaderboards(source: DataFrame, stop: StopWords, out: str, checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    """Live leaderboards of (hotel, word) pairs: 50 positive and 20 negative."""
    snap = SnapshotTable(out)

    def write(changed: DataFrame, batch_id: int) -> None:
        snap.write(merge_top(snap.read(changed.sparkSession, before=batch_id), changed, ["polarity"], LEADERBOARD_SIZE), batch_id)

    return _foreach(_pair_counts(decode(source, TEXT_FIELDS), stop), "update", checkpoint, trigger, "leaderboards", write)


def keyword_leaderboard_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "keyword_leaderboard_stream")
    stop = StopWords(tables.stop_words(spark, data_dir))
    drain([start_keyword_leaderboards(_source(spark, data_dir), stop, out, cp)])
    board = SnapshotTable(out).read(spark)
    return board.where(F.col("polarity") == "positive").select("rank", "Hotel_Name", "word", "count").orderBy("rank")


def start_top_words_per_hotel(source: DataFrame, stop: StopWords, out: str, checkpoint: str, k: int = 5, trigger: dict = DRAIN) -> StreamingQuery:
    """Live top-k positive and negative words of every hotel, updated from changed counts."""
    snap = SnapshotTable(out)

    def write(changed: DataFrame, batch_id: int) -> None:
        snap.write(merge_top(snap.read(changed.sparkSession, before=batch_id), changed, ["Hotel_Name", "polarity"], k), batch_id)

    return _foreach(_pair_counts(decode(source, TEXT_FIELDS), stop), "update", checkpoint, trigger, "top_words", write)


def stream_top_words_per_hotel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "stream_top_words_per_hotel")
    stop = StopWords(tables.stop_words(spark, data_dir))
    drain([start_top_words_per_hotel(_source(spark, data_dir), stop, out, cp)])
    return SnapshotTable(out).read(spark).select("Hotel_Name", "polarity", "rank", "word", "count")


def start_approx_leaderboard(source: DataFrame, stop: StopWords, out: str, checkpoint: str, n: int = 50, tracked: int = approx.TOP_K_TRACKED, trigger: dict = DRAIN) -> StreamingQuery:
    """Approximate live top-n positive (hotel, word) pairs from one frequent-items sketch.

    The streaming state is a single sketch of fixed size, whatever the number
    of distinct pairs; each batch merges into it and re-reads the top n.
    """
    snap = SnapshotTable(out)
    reviews = decode(source, ("Hotel_Name", "Positive_Review"))
    pairs = words.explode_words(reviews, words.POSITIVE, stop, keep=["Hotel_Name"]).select(
        F.to_json(F.array("Hotel_Name", "word")).alias("pair")
    )
    sketch = pairs.agg(F.expr(f"approx_top_k_accumulate(pair, {int(tracked)})").alias("sketch"))

    def write(batch: DataFrame, batch_id: int) -> None:
        top = batch.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(n)})")))
        pair = F.from_json(F.col("item"), "array<string>")
        snap.write(
            top.select(pair[0].alias("Hotel_Name"), pair[1].alias("word"), F.col("count").cast("bigint")), batch_id
        )

    return _foreach(sketch, "complete", checkpoint, trigger, "approx_leaderboard", write)


def approx_stream_keyword_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "approx_stream_keyword_leaderboard")
    stop = StopWords(tables.stop_words(spark, data_dir))
    drain([start_approx_leaderboard(_source(spark, data_dir), stop, out, cp)])
    return SnapshotTable(out).read(spark)


# ---------------------------------------------------------------- feed health

LATE_STATE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("num_records", T.LongType()),
        T.StructField("num_late", T.LongType()),
        T.StructField("max_lateness_seconds", T.LongType()),
        T.StructField("max_ts", T.TimestampType()),
    ]
)


def late_records(messages: DataFrame, previous: DataFrame | None = None, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per partition: records, late records and the largest lateness, merged with ``previous``.

    A record is late when its timestamp is more than ``late_after_seconds``
    before the largest timestamp of any earlier offset in its partition,
    including offsets read in earlier batches (carried in ``previous``).
    """
    seed = None
    if previous is not None:
        seed = previous.select("partition", F.col("max_ts").alias("seed_max"))
    marked = scan.max_before(messages.select("partition", "offset", "timestamp"), "partition", "offset", "timestamp", "earlier_max", seed)
    behind = scan.seconds_between(F.col("earlier_max"), F.col("timestamp"))
    late = (F.unix_micros("earlier_max") - F.unix_micros("timestamp")) > F.lit(late_after_seconds * 1_000_000)
    batch = marked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("num_records"),
        F.count_if(late).alias("num_late"),
        F.max(F.when(late, behind)).alias("max_lateness_seconds"),
        F.max("timestamp").alias("max_ts"),
    )
    if previous is None:
        return batch
    both = batch.unionByName(previous.select(*batch.columns))
    return both.groupBy("partition").agg(
        F.sum("num_records").alias("num_records"),
        F.sum("num_late").alias("num_late"),
        F.max("max_lateness_seconds").alias("max_lateness_seconds"),
        F.max("max_ts").alias("max_ts"),
    )


def start_late_records(source: DataFrame, out: str, checkpoint: str, trigger: dict = DRAIN) -> StreamingQuery:
    """Feed-health counts per partition, carried across batches in a small snapshot.

    Records of a partition arrive in offset order across batches (as a Kafka
    source delivers them), so the running maximum only needs each partition's
    maximum so far.
    """
    snap = SnapshotTable(out, LATE_STATE)

    def write(batch: DataFrame, batch_id: int) -> None:
        previous = snap.read(batch.sparkSession, before=batch_id)
        with persisted(batch) as rows:
            snap.write(late_records(rows, previous), batch_id)

    return _foreach(source.select("partition", "offset", "timestamp"), "append", checkpoint, trigger, "late_records", write)


def stream_late_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out, cp = _run(spark, "stream_late_records")
    drain([start_late_records(_source(spark, data_dir), out, cp)])
    return SnapshotTable(out).read(spark).select("partition", "num_records", "num_late", "max_lateness_seconds")
