"""Connected components of a large undirected graph with DataFrame joins.

Min-label propagation with pointer jumping: every node starts labelled by
itself; each round a node takes the smallest label among itself and its
neighbours, then jumps to its label's label.  Labels only decrease, and the
final label of every node is the smallest node of its component.  Pointer
jumping halves chain lengths, so long paths need far fewer rounds than
plain propagation.  Rounds go on until no label changes.  Each one is written to
the shared work folder, so a lost executor re-reads the last round, and the
round before it is deleted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payvault.session import delete_folder, run_dir, stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component = smallest node reachable."""
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = stored(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{folder}/edges")
    labels = stored(both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")), f"{folder}/0")
    for number in count(1):
        # Smallest label among each node's neighbours.
        offered = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("offer")), "b")
        offered = offered.groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
        stepped = labels.join(offered, "node").select("node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        # Pointer jumping: take the label of the label.
        further = stepped.select(F.col("node").alias("label"), F.col("label").alias("further"))
        jumped = stepped.join(further, "label").select("node", F.least("label", "further").alias("label"), "old")
        jumped = stored(jumped, f"{folder}/{number}")
        delete_folder(spark, f"{folder}/{number - 1}")
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            delete_folder(spark, f"{folder}/edges")
            return labels.withColumnRenamed("label", "component")
