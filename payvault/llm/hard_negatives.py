"""Mines hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Scores are integer inner products, and results are exact.  Anchors are clustered by direction.  No row can
score higher with a member of a cluster than its length and its angle to the cluster's widest member allow, so
for each cluster the rows are sorted by this bound once.  Every member walks the list from the top and stops
when the bound of the next rows falls below what it still needs.

Rows are dealt to blocks, and anchors visit every block.  A task holds one block and a batch of anchors.

Rows take no part if their label or vector is null, if a component is null or not finite, or if the vector is
shorter than others.  Equal scores are ordered by id.  Repeated rows count each time, but as an anchor only once.
An empty table gives no rows, and other columns are not read.  Scores must stay below 2 ** 45.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payvault.session import run_dir, stored

SCALE = 256  # components are multiplied by this and cut to whole numbers
CLUSTERS = 16
# Anchors that the cluster centres are fitted on; all anchors are then dealt to clusters.
CLUSTER_SAMPLE = 10_000
# Rows of a block at most.  Smaller tables get up to SPREAD_BLOCKS blocks of at least SMALL_BLOCK rows.
BLOCK_ROWS = 200_000
SMALL_BLOCK, SPREAD_BLOCKS = 4_096, 64
# Members and rows of a list that are scored at a time.
MEMBERS, STEP = 2_048, 1_024
ANY_SCORE = 1 << 50


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) with whole-numbered components, without rows that can't take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of an Arrow column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def directions(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def fit_centres(vectors: np.ndarray, clusters: int = CLUSTERS, passes: int = 10) -> np.ndarray:
    """Unit vectors that the directions of ``vectors`` gather around (k-means on the sphere)."""
    units = directions(vectors)
    centres = units[np.linspace(0, len(units) - 1, min(clusters, len(units))).astype(int)]
    for _ in range(passes):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres = np.where(filled[:, None], directions(sums), centres)
    return centres


def with_clusters(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each anchor's cluster and its angle to the cluster's centre."""
    schema = anchors.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("angle")).schema

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = directions(matrix(batch.column("vector"))) @ centres.T
            cluster = np.argmax(cosines, axis=1)
            angle = np.arccos(np.clip(cosines.max(axis=1), -1, 1))
            yield pa.record_batch([*batch.columns, pa.array(cluster.astype(np.int32)), pa.array(angle)], schema.names)

    return anchors.mapInArrow(assign, schema)


class Block:
    """Rows of one block, and for each cluster the order in which its members walk them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: np.ndarray, widths: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.centres, self.widths = centres, widths
        self.cluster, self.lists = -1, None

    def walk_list(self, cluster: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows by falling bound on their score with a member of length one, and the bounds.  Members come by cluster."""
        if cluster != self.cluster:
            lengths = np.linalg.norm(self.vectors, axis=1)
            angles = np.arccos(np.clip(directions(self.vectors) @ self.centres[cluster], -1, 1))
            bounds = lengths * np.cos(np.maximum(angles - self.widths[cluster], 0))
            order = np.argsort(-bounds, kind="stable")
            self.cluster, self.lists = cluster, (order, bounds[order])
        return self.lists

    def best(
        self, cluster: int, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
        lows: np.ndarray, highs: np.ndarray, top: int, same_label: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ``top`` rows for each member and each of its score ranges: (member, range, row's id, score).

        A score and the row's place by id make up one number, so that the largest numbers are the result.
        """
        order, bounds = self.walk_list(cluster)
        size, lengths = len(self.ids), np.linalg.norm(vectors, axis=1)
        nothing = np.iinfo(np.int64).min
        found = np.full((*lows.shape, top), nothing)
        walking = np.arange(len(ids))
        for start in range(0, size, STEP):
            # Done: a range whose least useful score lies above all that is left.
            needed = np.maximum(lows[walking], np.where(found[walking, :, 0] == nothing, -ANY_SCORE, found[walking, :, 0] // size))
            reachable = (lengths[walking] * bounds[start] + 0.5)[:, None]
            walking = walking[((reachable >= needed) & (lows[walking] <= highs[walking])).any(axis=1)]
            if not len(walking):
                break
            rows = order[start : start + STEP]
            scores = np.rint(vectors[walking] @ self.vectors[rows].T).astype(np.int64)
            fits = (labels[walking][:, None] == self.labels[rows]) == same_label
            if same_label:
                fits &= ids[walking][:, None] != self.ids[rows]
            numbers = scores * size + (size - 1 - rows)
            for k in range(lows.shape[1]):
                inside = fits & (scores >= lows[walking, k, None]) & (scores <= highs[walking, k, None])
                some = np.flatnonzero(inside.any(axis=1))
                if len(some):
                    members = walking[some]
                    both = np.hstack([found[members, k], np.where(inside[some], numbers[some], nothing)])
                    found[members, k] = np.sort(np.partition(both, both.shape[1] - top, axis=1)[:, -top:], axis=1)
        member, window, place = np.nonzero(found != nothing)
        numbers = found[member, window, place]
        return member, window, self.ids[size - 1 - numbers % size], numbers // size


def best_rows(
    rows: DataFrame, anchors: DataFrame, blocks: int, centres: np.ndarray, widths: np.ndarray, top: int, same_label: bool
) -> DataFrame:
    """The ``top`` rows of the same or another label for each anchor and range: (anchor_id, window, vec_id, score, rank).

    ``anchors`` carry the arrays ``lows`` and ``highs``, the ends of their score ranges.
    """
    no_ranges = F.array().cast("array<long>")
    columns = ["block", "cluster", "vec_id", "label", "vector", "lows", "highs"]
    dealt = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(-1).alias("cluster"),
        "vec_id", "label", "vector", no_ranges.alias("lows"), no_ranges.alias("highs"),
    ).unionByName(anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(*columns))
    names = ["anchor_id", "window", "vec_id", "score"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = -1, [], None
        for batch in batches:
            keys = np.column_stack([batch.column("block").to_numpy(), batch.column("cluster").to_numpy()])
            starts = np.flatnonzero(np.any(np.diff(keys, axis=0, prepend=keys[:1] - 1) != 0, axis=1))
            starts = np.union1d(starts, np.arange(0, len(keys), MEMBERS))
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                part = batch.slice(start, end - start)
                ids, labels, vectors = part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"))
                if keys[start, 0] != number:
                    number, parts, block = keys[start, 0], [], None
                if keys[start, 1] < 0:
                    parts.append((ids, labels, vectors))
                elif parts or block:
                    if block is None:
                        block, parts = Block(*map(np.concatenate, zip(*parts)), centres, widths), []
                    lows, highs = (matrix(part.column(c)) for c in ("lows", "highs"))
                    member, *found = block.best(keys[start, 1], ids, labels, vectors, lows, highs, top, same_label)
                    yield pa.record_batch([pa.array(a) for a in (ids[member], *found)], names)

    partial = (
        dealt.repartition(blocks, "block").sortWithinPartitions("block", "cluster")
        .mapInArrow(search, "anchor_id long, window long, vec_id long, score long")
    )
    by_score = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and positive the closest rows of another label within a range of scores.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores.  A negative scores
    between ``least`` and ``most`` percent of the positive; the first ``negatives`` are returned.  Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    work = run_dir(rows.sparkSession, "hard_negatives")
    vectors = stored(usable_vectors(rows).withColumn("is_anchor", is_anchor), f"{work}/vectors")
    count, anchor_count, dimension = vectors.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    if not anchor_count:
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        )
    vectors = vectors.where(F.size("vector") == dimension)
    blocks = max(math.ceil(count / BLOCK_ROWS), min(SPREAD_BLOCKS, math.ceil(count / SMALL_BLOCK)))

    anchors = vectors.where("is_anchor").dropDuplicates(["vec_id"])
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * CLUSTER_SAMPLE / anchor_count
    sample = anchors.where(share).select("vector").toArrow().column("vector").combine_chunks()
    centres = fit_centres(matrix(sample)) if len(sample) else np.eye(1, dimension)
    anchors = stored(with_clusters(anchors, centres), f"{work}/anchors")
    widths = np.zeros(len(centres))
    for cluster, width in anchors.groupBy("cluster").agg(F.max("angle")).collect():
        widths[cluster] = width

    everything = anchors.withColumns({"lows": F.array(F.lit(-ANY_SCORE)), "highs": F.array(F.lit(ANY_SCORE))})
    found = stored(
        best_rows(vectors, everything, blocks, centres, widths, positives, True).select(
            "anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        f"{work}/positives",
    )
    # Ranges in the order of the positives; anchors with fewer positives get ranges that hold nothing.
    score = [F.max(F.when(F.col("place") == k + 1, F.col("positive_score"))) for k in range(positives)]
    ranges = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array(*[F.coalesce(F.ceil(s * least / 100).cast("long"), F.lit(1)) for s in score]).alias("lows"),
        F.array(*[F.coalesce(F.floor(s * most / 100).cast("long"), F.lit(0)) for s in score]).alias("highs"),
    )
    chosen = best_rows(vectors, anchors.join(ranges, "vec_id"), blocks, centres, widths, negatives, False).select(
        "anchor_id", (F.col("window") + 1).alias("place"), "rank",
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"),
    )
    return chosen.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
