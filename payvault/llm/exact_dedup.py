"""Exact duplicate removal that splits off the most frequent texts.

Two texts are equal when they are identical after deleting ASCII white space;
a null text counts as empty.  Of equal texts the longest original stays, and of
equally long ones the smallest ``doc_id`` (a null id comes last).

A text that fills a large share of the corpus would send all its rows to one
task if documents were only shuffled by digest.  So the work is split:

1. A frequent-items sketch (the Misra-Gries family, Spark's ``approx_top_k``)
   names the candidates for frequent digests in bounded memory.  Sketches are
   merged in two steps, so no task receives one from every scan task.
2. The candidates' exact sizes and surviving rows come from a partial
   aggregate: each task sends one row per candidate.
3. That table has at most ``MAX_FREQUENT`` rows and is broadcast, so copies of
   frequent texts are resolved where they are, without a shuffle.
4. All other digests are shuffled; none of them is large.

Only ids, lengths and digests are moved, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payvault.session import cut_lineage
from payvault.sources.tables import read_table

# Frequent digests resolved by broadcast; also the share of rows (1 in so many) from which a digest counts as frequent.
MAX_FREQUENT = 1000
# Items each sketch tracks: its counts are off by less than a row in 7,500, well below the share above.
SKETCH_ITEMS = 10_000
# Sketches are merged in this many groups before the last merge.
MERGE_GROUPS = 64


def without_white_space(text: Column) -> Column:
    """``text`` without the characters of ``[\\x20\\x09-\\x0D]``; null becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for character in (" ", "\t", "\n", "\x0b", "\f", "\r"):
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as binary."""
    return F.unhex(F.sha2(without_white_space(text), 256))


def _frequent_items(rows: DataFrame, column: str) -> list[int]:
    """Values of a long column that may fill at least one in ``MAX_FREQUENT`` rows."""
    sketches = rows.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate({column}, {SKETCH_ITEMS})").alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    # Grouped by a constant, because the last merge fails without any sketch.
    found = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {SKETCH_ITEMS}), {MAX_FREQUENT})").alias("top"),
        F.sum("n").alias("n"),
    ).first()
    if found is None:
        return []
    least = max(2, found["n"] // MAX_FREQUENT)
    return [item["item"] for item in found["top"] if item["count"] >= least]


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: the group of equal texts it is in and whether it stays.

    Reads ``doc_id`` and ``text`` of ``docs``.  Returns ``doc_id``, ``keep_id``
    (id of the row that stays), ``group_size``, ``kept``, ``text_sha256`` (hex
    digest of the text without white space) and ``n_chars`` (its length with it).  Exactly one row per group is
    kept, also when whole rows repeat.
    """
    rows = cut_lineage(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("item", F.xxhash64("digest"))
    )
    order = F.struct(
        (-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("row")
    )
    candidates = rows.sparkSession.createDataFrame([(i,) for i in _frequent_items(rows, "item")], "item long")
    frequent = (
        rows.join(F.broadcast(candidates), "item", "left_semi")
        .groupBy("digest")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    )
    by_broadcast = rows.join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    by_shuffle = (
        rows.join(F.broadcast(candidates), "item", "left_anti")
        .withColumn("best", F.min(order).over(group))
        .withColumn("group_size", F.count(F.lit(1)).over(group))
    )
    result = [
        F.col("doc_id"),
        F.col("best.doc_id").alias("keep_id"),
        F.col("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("n_chars").cast("long").alias("n_chars"),
    ]
    return by_broadcast.select(result).unionByName(by_shuffle.select(result))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with the longest text of each group of equal ones, all columns unchanged; also where ids repeat."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"), "n_chars")
    keyed = docs.select(
        F.struct("*").alias("document"),
        F.col("doc_id").alias("id"),
        F.lower(F.hex(text_digest(F.col("text")))).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
    )
    same = keyed["id"].eqNullSafe(kept["id"]) & (keyed["digest"] == kept["digest"]) & (keyed["n_chars"] == kept["n_chars"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("document.*")


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return find_copies(read_table(spark, data_dir, "documents"))
