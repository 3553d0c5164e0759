"""Mergeable summaries for large volumes.

* Distinct counts: Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles: Spark's Greenwald-Khanna summaries (``percentile_approx``);
  the rank error is at most ``1 / accuracy`` of the count.
* Heavy hitters: Spark's frequent-items sketches (``approx_top_k``).  They are
  merged in two steps, so no task receives one from every scan task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches are merged in this many groups before the last merge.
MERGE_GROUPS = 64


def heavy_hitters(values: DataFrame, column: str, min_share: float, tracked: int = 10_000) -> DataFrame:
    """Items of ``column`` with an estimated share of rows >= ``min_share``, with that share.

    Reads the rows once.  Estimates are off by less than ``4 / tracked`` of the rows.
    """
    parts = values.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate({column}, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    # At most 1 / min_share items have that share; twice as many leave room for the error.
    most = min(tracked, int(2 / min_share) + 1)
    # Grouped by a constant, because the last merge fails without any sketch.
    merged = parts.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {most})").alias("top"), F.sum("n").alias("n")
    )
    items = merged.select("n", F.explode("top").alias("found"))
    shares = items.select(F.col("found.item").alias(column), (F.col("found.count") / F.col("n")).alias("share"))
    return shares.where(F.col(column).isNotNull() & (F.col("share") >= min_share))
