"""Session-level helpers: time zone, batch size, working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived lookup table may have before a join stops
# broadcasting it and falls back to a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000
# Whole texts that a task hands to Python at a time; the executor and its Python worker each hold a copy.
TEXTS_PER_BATCH = 1000


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Dates and hours in this library are UTC calendar values.  Date
    expressions are resolved against the session zone when a DataFrame is
    built, so jobs call this before building their plans.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_small_batches(spark: SparkSession) -> SparkSession:
    """Let the session pass ``TEXTS_PER_BATCH`` rows at most to Python at a time; a smaller setting stays.

    Spark reads the setting when a query runs, so it has to outlast the call that
    builds the DataFrame.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_PER_BATCH:
        spark.conf.set(key, str(TEXTS_PER_BATCH))
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder (tests, notebooks).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="payvault-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/payvault/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used where a plan would otherwise recompute non-deterministic expressions
    (partition ids) or grow without bound (iterative algorithms).  A lost
    executor then re-reads the checkpoint instead of recomputing upstream.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back.

    Like :func:`cut_lineage`, for loops: a checkpoint keeps the size estimate of
    the plan behind it, and joins multiply estimates, so after some rounds
    planning alone takes minutes.  A written table has its true size.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has created itself in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it below ``max_rows``.

    The count runs on the (small, derived) lookup itself.  Beyond the bound
    the plain DataFrame is returned and Spark shuffles both sides instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
