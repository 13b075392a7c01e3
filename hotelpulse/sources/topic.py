"""The review topic: a Kafka source and sink, and a file-backed stand-in.

A file-backed topic is a folder (or a single file) of Parquet with the
columns of a Kafka record, so every stream job reads either one unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse import workspace
from hotelpulse.tables import MESSAGE_SCHEMA

TOPIC = "guest-reviews"


def read_topic(spark: SparkSession, servers: str, topic: str = TOPIC, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_topic_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a file-backed topic: Parquet files with Kafka's record columns."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        # a one-file topic is read through a glob that matches only that file
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def publish(values: DataFrame, servers: str, topic: str = TOPIC) -> None:
    """Write a ``value`` column to a Kafka topic as unkeyed messages (needs the connector)."""
    (
        values.select(F.col("value").cast("binary"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def next_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(partition, next): the offset that follows the last one of each partition of a file-backed topic."""
    if not workspace.exists(spark, path):
        return spark.createDataFrame([], "partition int, next bigint")
    held = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return held.groupBy("partition").agg((F.max("offset") + 1).alias("next"))


def publish_files(values: DataFrame, path: str) -> None:
    """Add a ``value`` column to a file-backed topic as unkeyed messages, one topic partition a task.

    Offsets go on where each partition ends. One writer at a time: two would use the same offsets.
    """
    place = F.monotonically_increasing_id()  # the task in the upper bits, the row in the lower 33
    placed = values.select(
        F.shiftright(place, 33).cast("int").alias("partition"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("row"), "value"
    )
    ends = F.broadcast(next_offsets(values.sparkSession, path))  # a row for each topic partition
    placed.join(ends, "partition", "left").select(
        F.lit(TOPIC).alias("topic"),
        "partition",
        (F.col("row") + F.coalesce("next", F.lit(0))).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    ).write.mode("append").option("compression", "zstd").parquet(path)


def _lacking(values: DataFrame, held: DataFrame) -> DataFrame:
    """The values that are held less often than wanted, each as often as it lacks."""
    wanted = values.groupBy("value").agg(F.count(F.lit(1)).alias("wanted"))
    there = held.groupBy(F.col("value").alias("there")).agg(F.count(F.lit(1)).alias("held"))
    lacks = F.col("wanted") - F.coalesce("held", F.lit(0))
    found = wanted.join(there, F.col("value").eqNullSafe(F.col("there")), "left").select("value", lacks.alias("lacks")).where("lacks > 0")
    return found.select("value", F.explode(F.sequence(F.lit(1), F.col("lacks")))).select("value")


def publish_missing(values: DataFrame, path: str, steps: int = 8) -> Iterator[int]:
    """Publish the values that a file-backed topic lacks, in steps; yields after each one.

    A value given three times is to be on the topic three times. What is there counts, whoever put
    it there, so a run that broke off anywhere is made up for by running again, and a run after a
    complete one sends nothing. Nothing happens before the first step is asked for.

    A value belongs to one step. Digests tell which steps are complete and which have not begun;
    only for a step that broke off halfway are values themselves compared.
    """
    spark = values.sparkSession
    step = F.pmod(F.xxhash64("value"), F.lit(steps)).cast("int")
    wanted = values.select(F.col("value").cast("string").alias("value")).withColumn("step", step)
    begun, complete = set(), set()
    if workspace.exists(spark, path):
        held = spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(F.col("value").cast("string").alias("value")).withColumn("step", step)
        digest = F.unhex(F.coalesce(F.md5("value"), F.lit(""))).alias("digest")
        counts = wanted.groupBy("step", digest).agg(F.count(F.lit(1)).alias("wanted"))
        there = held.groupBy("step", digest).agg(F.count(F.lit(1)).alias("held"))
        short = F.col("wanted") > F.coalesce("held", F.lit(0))
        found = counts.join(there, ["step", "digest"], "left").groupBy("step").agg(F.bool_or(short).alias("short"), F.count("held").alias("held")).collect()
        begun, complete = {r["step"] for r in found if r["held"]}, {r["step"] for r in found if not r["short"]}
    if len(complete) < steps:
        wanted = workspace.stored(wanted.where(~F.col("step").isin(*complete)) if complete else wanted, "publish", compression="zstd")
    for i in range(steps):
        due = wanted.where(F.col("step") == i).select("value")
        if i in begun and i not in complete:
            due = workspace.stored(_lacking(due, held.where(F.col("step") == i)), "publish")
        if i not in complete and not due.isEmpty():
            publish_files(due, path)
        yield i
