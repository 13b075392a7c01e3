"""Sinks that keep a stream's current result readable after every micro-batch.

Both write each micro-batch into its own folder named by the batch id and
replace that folder if the batch is retried, so a batch replayed after a
failure leaves the same files (idempotent). Readers only see folders whose
write finished.

* :class:`ChangelogTable` holds keyed results of an update-mode aggregate:
  each batch writes only the keys it changed; the current table is the
  newest row of each key. Writing stays proportional to the change.
* :class:`SnapshotTable` holds a small derived view (a ranking, a trend, a
  headline row) recomputed after each batch; readers take the newest one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


COMPACTED = "compacted"

# Versions of a rewritten view that stay on disk: the current one, the one a
# replayed batch starts from, and some for readers that are still at work.
KEPT_VERSIONS = 10


# Folders that this process wrote, the only ones that it may ever remove. A stream that is stopped
# and started again in one process finds what it wrote before; folders of other processes stay.
_made: set[str] = set()


def _write(df: DataFrame, folder: str, parted_by: Sequence[str] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*parted_by).parquet(folder)
    _made.add(folder)


def _remove(spark: SparkSession, folders: Sequence[str]) -> list[str]:
    """Remove those of the folders that this process wrote; return them."""
    own = [f for f in folders if f in _made]
    for folder in own:
        fs, place = _fs(spark, folder)
        fs.delete(place, True)
        _made.discard(folder)
    return own


def committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that the stream with this checkpoint has finished for good, or -1. A later
    one may run again after a restart."""
    fs, log = _fs(spark, f"{checkpoint}/commits")
    if not fs.exists(log):
        return -1
    names = [status.getPath().getName() for status in fs.listStatus(log)]
    return max((int(name) for name in names if name.isdigit()), default=-1)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it is there."""
    fs, place = _fs(spark, path)
    fs.mkdirs(place)


def finished_batches(spark: SparkSession, path: str, prefix: str = BATCH) -> list[int]:
    """Batch ids under ``path`` whose folder holds a finished write."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


class ChangelogTable:
    """A keyed table kept current by writing each batch's changed keys.

    With ``parted_by``, some of the keys, a filter on those reads only the folders it needs. Such a
    table needs a schema, since a batch without changes leaves no file.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType | None = None, parted_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.parted_by = list(parted_by)
        self._compactions: list[int] = []

    def _store(self, rows: DataFrame, folder: str) -> None:
        """Rows of a folder are brought together, else every task would leave a file in each."""
        _write(rows.hint("rebalance", *self.parted_by) if self.parted_by else rows, folder, self.parted_by)

    def write(self, changed: DataFrame, batch_id: int) -> None:
        self._store(changed, f"{self.path}/{BATCH}={batch_id}")

    def _reader(self, spark: SparkSession, *more: T.StructField) -> DataFrameReader:
        return spark.read.schema(T.StructType([*self.schema.fields, *more])) if self.parted_by else spark.read

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: for each key, its row from the newest batch that wrote it.

        Reading starts from the newest compacted copy, if any, and only merges
        the batches written after it.
        """
        base = finished_batches(spark, self.path, COMPACTED)
        since = base[-1] if base else -1
        ids = [i for i in finished_batches(spark, self.path) if i > since]
        if not base and not ids:
            if self.schema is None:
                raise FileNotFoundError(f"no finished batch under {self.path}")
            return spark.createDataFrame([], self.schema)
        parts = []
        if ids:
            # one scan over every newer batch folder; the folder name gives batch_id
            paths = [f"{self.path}/{BATCH}={i}" for i in ids]
            parts.append(self._reader(spark, T.StructField(BATCH, T.IntegerType())).option("basePath", self.path).parquet(*paths))
        if base:
            compacted = self._reader(spark).parquet(f"{self.path}/{COMPACTED}={since}").withColumn(BATCH, F.lit(since))
            parts.append(compacted.select(*parts[0].columns) if parts else compacted)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return self._merged(rows, [c for c in rows.columns if c not in self.keys and c != BATCH])

    def _merged(self, rows: DataFrame, values: list[str]) -> DataFrame:
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("v"))
        return latest.select(*self.keys, *[F.col("v")[c].alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int | None:
        """Write the current table as one compacted copy; later reads start from it.

        Run it between batches (e.g. from a scheduled job); batch folders stay
        in place but are no longer read. Returns the batch id it covers.
        """
        ids = finished_batches(spark, self.path)
        if not ids:
            return None
        if ids[-1] in finished_batches(spark, self.path, COMPACTED):
            # already compacted up to this batch (e.g. a replayed batch): the
            # copy is complete and is what a read would start from
            return ids[-1]
        self._store(self.read(spark), f"{self.path}/{COMPACTED}={ids[-1]}")
        self._compactions.append(ids[-1])
        return ids[-1]

    def _covered(self, spark: SparkSession, upto: int) -> list[str]:
        """Folders that a reader of the compacted copy ``upto`` doesn't need."""
        batches = [f"{self.path}/{BATCH}={i}" for i in finished_batches(spark, self.path) if i <= upto]
        return batches + [f"{self.path}/{COMPACTED}={i}" for i in finished_batches(spark, self.path, COMPACTED) if i < upto]

    def retire(self, spark: SparkSession) -> list[str]:
        """Remove what neither the newest compacted copy's readers nor those of the one before
        need, as far as this process wrote it. Readers at work are not disturbed."""
        if len(self._compactions) < 2:
            return []
        return _remove(spark, self._covered(spark, self._compactions[-2]))

    def drop_replaced(self, spark: SparkSession, committed: int | None = None) -> list[str]:
        """Keep only the newest value of each key: compact, then remove all that the copy replaces,
        as far as this process wrote it. A batch that runs again writes values that the copy has."""
        newest = self.compact(spark)
        return [] if newest is None else _remove(spark, self._covered(spark, newest))

    def num_stale(self, spark: SparkSession) -> int:
        """Stored values that newer ones replace."""
        folders = [f"{self.path}/{kind}={i}" for kind in (BATCH, COMPACTED) for i in finished_batches(spark, self.path, kind)]
        if not folders:
            return 0
        stored = sum(self._reader(spark).parquet(f).count() for f in folders)
        return stored - self.read(spark).count()

    def writer(self, compact_every: int | None = None, retire: bool = True):
        """A foreachBatch function writing each batch, compacting every ``compact_every`` batches.

        With ``retire``, each compaction also removes what the one before made
        redundant (see :meth:`retire`), so disk use stays bounded within a run.
        """

        def write(changed: DataFrame, batch_id: int) -> None:
            self.write(changed, batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact(changed.sparkSession)
                if retire:
                    self.retire(changed.sparkSession)

        return write


class TallyTable(ChangelogTable):
    """A keyed table of counts to which each batch adds its own.

    A batch writes only what it counted itself, and readers add up. So the stream holds no state,
    however many keys there are, and a batch that runs again replaces its own counts.
    """

    def _merged(self, rows: DataFrame, values: list[str]) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])


class SnapshotTable:
    """A small view rewritten whole after every batch; readers take the newest.

    The newest ``keep`` versions stay on disk. Versions that another process wrote are never removed.
    """

    def __init__(self, path: str, schema: T.StructType | None = None, keep: int = KEPT_VERSIONS):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = max(keep, 2)

    def write(self, view: DataFrame, batch_id: int) -> None:
        _write(view, f"{self.path}/{BATCH}={batch_id}")
        self._keep_newest(view.sparkSession, self.keep, batch_id)

    def _keep_newest(self, spark: SparkSession, keep: int, upto: int) -> list[str]:
        """Of the versions up to that batch, remove all but the newest."""
        ids = [i for i in finished_batches(spark, self.path) if i <= upto]
        return _remove(spark, [f"{self.path}/{BATCH}={i}" for i in ids[:-keep]])

    def drop_replaced(self, spark: SparkSession, committed: int) -> list[str]:
        """Keep only the current version, and what a batch that may run again starts from."""
        return self._keep_newest(spark, 1, committed)

    def num_stale(self, spark: SparkSession) -> int:
        """Stored versions that newer ones replace."""
        return max(0, len(finished_batches(spark, self.path)) - 1)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest finished snapshot (older than ``before`` when given), or None."""
        ids = [i for i in finished_batches(spark, self.path) if before is None or i < before]
        if not ids:
            if self.schema is not None:
                return spark.createDataFrame([], self.schema)
            return None
        return spark.read.parquet(f"{self.path}/{BATCH}={ids[-1]}")


def start_csv_sink(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of plain rows to CSV files with a header (exactly once via the sink log).

    Aggregates go through :class:`ChangelogTable` or :class:`SnapshotTable`
    instead: the file sink accepts only append mode.
    """
    writer = (
        rows.writeStream.outputMode("append")
        .format("csv")
        .option("header", "true")
        .option("escape", '"')
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_console(view: DataFrame, rows: int = 20, mode: str = "complete", trigger: dict | None = None) -> StreamingQuery:
    """Print a streaming result to the driver's console after every batch, cells untruncated."""
    writer = view.writeStream.outputMode(mode).format("console").option("numRows", str(rows)).option("truncate", "false")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


class MonthVersions:
    """A table partitioned by month whose months are rewritten by later batches.

    Batch N writes the months it changed as version N (``period=P/v=N``) and
    never touches older versions, so it can read them while it writes, and a
    replay of batch N rewrites only version N. The current table takes, for
    every month, its newest version. The newest ``keep`` versions of a month
    stay on disk; those that another process wrote are never removed.
    """

    def __init__(self, path: str, schema: T.StructType, keep: int = KEPT_VERSIONS):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keep = max(keep, 2)

    def _versions(self, spark: SparkSession, period) -> list[int]:
        fs, folder = _fs(spark, f"{self.path}/period={period}")
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                found.append(int(name[2:]))
        return sorted(found)

    def _months(self, spark: SparkSession) -> list[str]:
        fs, root = _fs(spark, self.path)
        if not fs.exists(root):
            return []
        return [
            st.getPath().getName()[len("period="):]
            for st in fs.listStatus(root)
            if st.isDirectory() and st.getPath().getName().startswith("period=")
        ]

    def read(self, spark: SparkSession, periods=None, before: int | None = None) -> DataFrame:
        """Newest version of each month (of ``periods``, older than batch ``before``)."""
        wanted = [str(p) for p in periods] if periods is not None else self._months(spark)
        paths = []
        for p in wanted:
            versions = [v for v in self._versions(spark, p) if before is None or v < before]
            if versions:
                paths.append(f"{self.path}/period={p}/v={versions[-1]}")
        if not paths:
            return spark.createDataFrame([], self.schema)
        with_version = T.StructType(self.schema.fields + [T.StructField("v", T.IntegerType())])
        rows = spark.read.schema(with_version).option("basePath", self.path).parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def write(self, df: DataFrame, batch_id: int, periods: Sequence) -> None:
        """Write the months in ``df``, which ``periods`` lists, as version ``batch_id``.

        Rows are brought together by month; Spark splits large months over tasks.
        """
        (
            df.withColumn("v", F.lit(batch_id))
            .hint("rebalance", "period")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "v")
            .parquet(self.path)
        )
        for p in map(str, periods):
            _made.add(f"{self.path}/period={p}/v={batch_id}")
            self._keep_newest(df.sparkSession, p, self.keep, batch_id)

    def _keep_newest(self, spark: SparkSession, period: str, keep: int, upto: int) -> list[str]:
        versions = [v for v in self._versions(spark, period) if v <= upto]
        return _remove(spark, [f"{self.path}/period={period}/v={v}" for v in versions[:-keep]])

    def drop_replaced(self, spark: SparkSession, committed: int) -> list[str]:
        """Keep only the current version of each month, and what a batch that may run again starts from."""
        return [f for p in self._months(spark) for f in self._keep_newest(spark, p, 1, committed)]

    def num_stale(self, spark: SparkSession) -> int:
        """Stored versions of months that newer ones replace."""
        return sum(max(0, len(self._versions(spark, p)) - 1) for p in self._months(spark))
