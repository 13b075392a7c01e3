"""Where jobs keep state: stream checkpoints, written reports and saved models.

Everything goes under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster must be shared storage that survives the loss of any
executor. Only when the setting is absent on a local master (tests, a laptop)
is a fresh temporary folder created and recorded in the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def root(spark: SparkSession) -> str:
    """The shared folder for job state, taken from the session."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster job needs a shared folder for its state"
        )
    local = tempfile.mkdtemp(prefix="hotelpulse-")
    spark.conf.set(CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, unique across runs and jobs."""
    return f"{root(spark)}/{job}/{uuid.uuid4().hex}"


def stable(spark: SparkSession, job: str, key: str) -> str:
    """A folder that one job reuses across runs for the same key (e.g. a model per dataset)."""
    digest = uuid.uuid5(uuid.NAMESPACE_URL, key).hex
    return f"{root(spark)}/{job}/{digest}"


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write a result that is read more than once, and read it back: it is computed once, and
    later steps know its size. ``options`` are those of the Parquet writer."""
    path = f"{new_run(df.sparkSession, job)}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
