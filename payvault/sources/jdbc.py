"""Relational databases over JDBC: append landing batches, extract a day in parallel.

Connection options (url, user, password, driver, TLS settings) always come
from the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.functions.temporal import on_utc_days


def append_jdbc(df: DataFrame, table: str, options: dict[str, str]) -> None:
    """Append ``df`` to ``table``; the database assigns the identity id."""
    writer = df.write.format("jdbc").mode("append").option("dbtable", table)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def landing_batch_for_jdbc(batch: DataFrame) -> DataFrame:
    """Landing rows with the payload map rendered as JSON text."""
    return batch.select("object_id", "object_type", "sent_dttm", F.to_json("payload").alias("payload"))


def jdbc_landing_sink(table: str, options: dict[str, str]):
    """A ``foreachBatch`` function appending each micro-batch over JDBC.

    Delivery is at least once: a batch replayed after a failure between the
    database commit and the checkpoint commit is appended again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(landing_batch_for_jdbc(batch), table, options)

    return write


def read_jdbc_day(
    spark: SparkSession,
    table: str,
    options: dict[str, str],
    day: dt.date,
    object_type: str,
    partitions: int = 8,
) -> DataFrame:
    """One sent day and message type of a landing table, read in ``partitions`` id ranges.

    The id bounds of the day come from a pushed-down aggregate; the day and
    type filters are pushed to the database, so each reader scans only its
    range of that day.  Splitting the range never changes the result.
    """

    def reader():
        r = spark.read.format("jdbc").option("dbtable", table).option("pushDownAggregate", "true")
        for k, v in options.items():
            r = r.option(k, v)
        return r

    wanted = on_utc_days("sent_dttm", day) & (F.col("object_type") == F.lit(object_type))
    bounds = reader().load().where(wanted).agg(F.min("id"), F.max("id")).collect()[0]
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return reader().load().where(F.lit(False)).select("id", "object_id", "sent_dttm", "payload")
    parts = (
        reader()
        .option("partitionColumn", "id")
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, partitions)))
        .load()
    )
    return parts.where(wanted).select("id", "object_id", "sent_dttm", "payload")
