"""Early warning from the topic: alerts while a hotel's latest guests score it far lower than before.

A hotel's records are put in order of time and cut into hours. Each hour is kept as one row: how many
scores it holds, their sum, its last scores and its runs of records in alarm. A batch writes again only
the hours from a hotel's earliest new record on. So usually it reads the hotel's newest hour, and a
record that comes late is put in its place. Reports join the runs that go on from one hour to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hotelpulse import workspace
from hotelpulse.functions import parse
from hotelpulse.streaming import jobs
from hotelpulse.streaming.sinks import ChangelogTable

LATEST = 10  # scores that count as a hotel's latest
FEWEST_BEFORE = 10
LEAST_DROP = 1

RECORDS = T.StructType(
    [
        T.StructField("Hotel_Name", T.StringType()),
        T.StructField("hour", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("score", T.DecimalType(30, 12)),
        T.StructField("day", T.LongType()),
    ]
)
#: Sums with room for a product with a count of ten digits, so comparisons stay exact.
SUM = "decimal(27,12)"


def scored_records(messages: DataFrame) -> DataFrame:
    """The records that name a hotel and have a score, with the hour and day since 1970."""
    rows = jobs.decode(messages, jobs.SCORE_FIELDS).withColumn("score", parse.score()).where("Hotel_Name is not null and score is not null")
    seconds = F.unix_seconds("timestamp")
    return rows.withColumn("hour", F.floor(seconds / 3600)).withColumn("day", F.floor(seconds / 86_400)).select(*RECORDS.fieldNames())


def _tail(scores: Column) -> Column:
    return F.when(F.size(scores) > LATEST, F.slice(scores, -LATEST, LATEST)).otherwise(scores)


def hour_sums(records: DataFrame) -> DataFrame:
    """(Hotel_Name, hour, n, total, first_at, tail): each hour of a hotel with its last scores in order."""
    hour = Window.partitionBy("Hotel_Name", "hour")
    newest = F.row_number().over(hour.orderBy(*[F.desc(c) for c in ("timestamp", "partition", "offset")]))
    last = F.collect_list(F.when(F.col("newest") <= LATEST, F.struct(-F.col("newest"), "score")))
    return records.withColumn("newest", newest).groupBy("Hotel_Name", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").cast(SUM).alias("total"),
        F.min("timestamp").alias("first_at"),
        F.transform(F.array_sort(last), lambda x: x["score"]).alias("tail"),
    )


def with_runs(records: DataFrame, hours: DataFrame, earlier: DataFrame) -> DataFrame:
    """``hours`` with ``end``, the number of the hotel's scores up to each, and ``runs``, its runs of
    ``records`` in alarm. ``earlier`` holds the hours before them in the same form."""
    columns = ["Hotel_Name", "hour", "n", "total", "first_at", "tail"]
    by_hour = Window.partitionBy("Hotel_Name").orderBy("hour")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    every = earlier.select(*columns, F.lit(False).alias("new")).unionByName(hours.select(*columns, F.lit(True).alias("new")))
    # Each hour holds a score at least, so the last ten scores lie within the last ten hours.
    placed = every.select(
        *columns,
        "new",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).cast(SUM).alias("total_before"),
        _tail(F.flatten(F.collect_list("tail").over(by_hour.rowsBetween(-LATEST, -1)))).alias("tail_before"),
    ).where("new")

    # The scores just before an hour lead its records, so that each record sees its ten latest.
    key = ["Hotel_Name", "hour"]
    lead = placed.select(*key, F.posexplode("tail_before").alias("offset", "score")).select(
        *key, F.lit(0).alias("own"), F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("partition"), F.col("offset").cast("long").alias("offset"), "score"
    )
    rows = records.select(*key, F.lit(1).alias("own"), "timestamp", "partition", "offset", "score").unionByName(lead)
    in_order = Window.partitionBy(*key).orderBy("own", "timestamp", "partition", "offset")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        *key,
        "own",
        "timestamp",
        F.sum("own").over(so_far).alias("place"),
        F.sum(F.when(F.col("own") == 1, F.col("score"))).over(so_far).alias("total_here"),
        F.sum("score").over(in_order.rowsBetween(1 - LATEST, 0)).cast(SUM).alias("recent"),
        F.lead("timestamp").over(in_order).alias("next_at"),
    ).where("own = 1")
    rows = rows.join(placed.select(*key, "n_before", "total_before"), key)
    place = F.col("n_before") + F.col("place")
    rows = rows.withColumns({"place": place, "others": (place - LATEST).cast("decimal(10,0)"), "rest": (F.col("total_before") + F.col("total_here") - F.col("recent")).cast(SUM)})
    # rest / others - recent / LATEST >= LEAST_DROP, without a division
    fell = F.col("rest") * F.lit(LATEST).cast("decimal(10,0)") >= (F.col("recent") + LATEST * LEAST_DROP).cast(SUM) * F.col("others")
    alarmed = rows.where((F.col("others") >= FEWEST_BEFORE) & fell)
    drop = F.col("rest").cast("double") / F.col("others").cast("double") - F.col("recent").cast("double") / LATEST
    # Records in alarm one after another have the same distance between their place and their rank.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*key).orderBy("place"))
    runs = alarmed.select(*key, "place", "timestamp", "next_at", drop.alias("drop"), run.alias("run")).groupBy(*key, "run").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.min("timestamp").alias("opened_at"),
        F.max_by("next_at", "place").alias("closed_at"),
        F.max("drop").alias("largest_drop"),
    )
    found = runs.groupBy(*key).agg(F.collect_list(F.struct("first", "last", "opened_at", "closed_at", "largest_drop")).alias("runs"))
    return placed.join(found, key, "left").select(*columns, (F.col("n_before") + F.col("n")).alias("end"), "runs")


HOURS = T.StructType(
    [
        T.StructField("Hotel_Name", T.StringType()),
        T.StructField("hour", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("total", T.DecimalType(27, 12)),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("tail", T.ArrayType(T.DecimalType(30, 12))),
        T.StructField("end", T.LongType()),
        T.StructField(
            "runs",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("first", T.LongType()),
                        T.StructField("last", T.LongType()),
                        T.StructField("opened_at", T.TimestampType()),
                        T.StructField("closed_at", T.TimestampType()),
                        T.StructField("largest_drop", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)


def _hours(out: str) -> ChangelogTable:
    return ChangelogTable(f"{out}/hours", ["Hotel_Name", "hour"], HOURS)


def start_satisfaction_alerts(source: DataFrame, out: str, checkpoint: str, trigger: dict = jobs.DRAIN) -> StreamingQuery:
    """Keep the alerts under ``out`` current after every batch. A batch that runs again writes the same rows."""
    table, log = _hours(out), f"{out}/records"
    changes = table.writer(jobs.COMPACT_EVERY)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{log}/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy("day").parquet(folder)
        new = spark.read.schema(RECORDS).parquet(folder)
        first_day = new.agg(F.min("day")).first()[0]
        if first_day is None:
            return
        since = new.groupBy("Hotel_Name").agg(F.min("hour").alias("since"))
        with jobs.persisted(since):
            stored = spark.read.schema(T.StructType([*RECORDS.fields, T.StructField("batch_id", T.LongType())])).parquet(log)
            records = stored.where((F.col("batch_id") <= batch_id) & (F.col("day") >= first_day)).join(since, "Hotel_Name").where("hour >= since")
            earlier = table.read(spark).join(since, "Hotel_Name").where("hour < since")
            changes(with_runs(records, hour_sums(records), earlier), batch_id)

    return jobs._foreach(scored_records(source), "append", checkpoint, trigger, "satisfaction_alerts", write)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """(Hotel_Name, alert, opened_at, closed_at, largest_drop): every alert so far; open ones have no ``closed_at``."""
    next_hour = F.lead("first_at").over(Window.partitionBy("Hotel_Name").orderBy("hour"))
    hours = _hours(out).read(spark).select("Hotel_Name", "end", "runs", next_hour.alias("next_at"))
    runs = hours.select("Hotel_Name", "end", "next_at", F.explode("runs").alias("run")).select("Hotel_Name", "end", "next_at", "run.*")
    in_order = Window.partitionBy("Hotel_Name").orderBy("first")
    opens = F.coalesce(F.lag("last").over(in_order) + 1 != F.col("first"), F.lit(True)).cast("int")
    return (
        runs.withColumn("opens", opens)
        .withColumn("alert", F.sum("opens").over(in_order).cast("int"))
        .groupBy("Hotel_Name", "alert")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.max_by(F.when(F.col("last") == F.col("end"), F.col("next_at")).otherwise(F.col("closed_at")), "last").alias("closed_at"),
            F.max("largest_drop").alias("largest_drop"),
        )
    )


def live_satisfaction_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = workspace.new_run(spark, "live_satisfaction_alerts")
    jobs.drain([start_satisfaction_alerts(jobs._source(spark, data_dir), f"{run}/out", f"{run}/checkpoint")])
    return read_alerts(spark, f"{run}/out")
