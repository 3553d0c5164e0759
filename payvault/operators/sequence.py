"""Consecutive pairs along a key's ordered events, without one task per key.

``lag`` over a window partitioned by the key puts all of a key's events in
one task.  Here the events are partitioned by (key, bucket) instead - the
bucket is a coarse function of the order, such as the event's day - and the
previous event is taken within the bucket.  Each bucket's first event gets
its predecessor from the last event of the key's previous bucket, found in a
small table of one (first, last) row per (key, bucket).  A key holding a
large share of all events is thus spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(events: DataFrame, key: str, bucket: str, order: list[str], carry: list[str]) -> DataFrame:
    """Every event with its predecessor in (``order``) order within ``key``.

    Returns ``key``, ``bucket``, the ``carry`` columns of the event and
    ``prev_<c>`` for each carry column; events without a predecessor are
    left out.  ``order`` must start with the column ``bucket`` derives from,
    so that bucket order agrees with event order; ``carry`` must include the
    ``order`` columns.
    """
    w = Window.partitionBy(key, bucket).orderBy(*order)
    within = events.select(
        key, bucket, *carry, *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry], F.row_number().over(w).alias("_n")
    ).where(F.col("_n") > 1).drop("_n")

    ends = events.groupBy(key, bucket).agg(
        F.min(F.struct(*order, *[c for c in carry if c not in order])).alias("_first"),
        F.max(F.struct(*order, *[c for c in carry if c not in order])).alias("_last"),
    )
    prev_last = F.lag("_last").over(Window.partitionBy(key).orderBy(bucket))
    crossing = ends.withColumn("_prev", prev_last).where(F.col("_prev").isNotNull()).select(
        key, bucket, *[F.col(f"_first.{c}").alias(c) for c in carry], *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carry]
    )
    return within.unionByName(crossing)
