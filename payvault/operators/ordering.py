"""Dense positions in a global order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead rows are range-partitioned and sorted on the order key, each
partition is counted, and a row's position is the number of rows in earlier
partitions plus its index within its own.  The per-partition counts are one
row per partition, a size bounded by the partition count, so they are
broadcast.  The tagged rows are checkpointed first: partition ids and row
indexes must not change between the counting job and the final one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payvault.session import cut_lineage, stored


def with_positions(
    df: DataFrame, order_cols: list[str], start: int = 0, name: str = "pos", folder: str | None = None
) -> DataFrame:
    """Add ``name`` = start + 1-based position of each row in the order of ``order_cols``.

    The order columns must identify rows uniquely so that positions do not
    depend on partitioning.  With ``folder`` the tagged rows are kept there
    instead of in a checkpoint, and the caller deletes it after use.
    """
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    tagged = stored(tagged, folder) if folder else cut_lineage(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = counts.select("_part", "_first", before.alias("_before"))
    pos = F.lit(start) + F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, pos.cast("long"))
        .drop("_part", "_row", "_first", "_before")
    )
