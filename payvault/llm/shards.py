"""Reproducible shuffle of a table into shards of equal row counts.

Rows get a global number in ``doc_id`` order, and a keyed permutation of those
numbers says where each row goes: number ``p`` after the permutation is slot
``p // shards`` of shard ``p % shards``.  Shard sizes thus differ by one row at
most and slots have no gaps.

The permutation is a Feistel network over the smallest even number of bits that
covers all rows, with cycle walking: a value outside the range is permuted again
until it falls inside, which takes fewer than four steps on average.  Nothing is
stored: the place of any row, and the row at any place, can be computed from the
row count and the seed alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.operators.ordering import with_positions
from payvault.sources.tables import read_table

ROUNDS = 6
SHARDS = 24
# Bytes each record takes besides its text.
RECORD_BYTES = 8


def _mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Permutation:
    """A keyed permutation of ``0 .. size - 1`` that needs no memory."""

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self.half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = _mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + _mix(np.array([seed], np.uint64)))

    def _forward(self, values: np.ndarray) -> np.ndarray:
        left, right = values >> self.half, values & self.mask
        for key in self.keys:
            left, right = right, left ^ (_mix(right + key) & self.mask)
        return (left << self.half) | right

    def _backward(self, values: np.ndarray) -> np.ndarray:
        left, right = values >> self.half, values & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ (_mix(left + key) & self.mask), left
        return (left << self.half) | right

    def _walk(self, values, step) -> np.ndarray:
        out = step(np.asarray(values).astype(np.uint64))
        while (outside := np.flatnonzero(out >= self.size)).size:
            out[outside] = step(out[outside])
        return out.astype(np.int64)

    def place(self, numbers) -> np.ndarray:
        """Where the rows with these numbers go."""
        return self._walk(numbers, self._forward)

    def number(self, places) -> np.ndarray:
        """Numbers of the rows at these places: the inverse of :meth:`place`."""
        return self._walk(places, self._backward)


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Shard and slot of every row of ``docs``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus the record
    overhead), ``text_crc32``, ``row_number`` (from 0, in order of id, null ids
    first), ``shard`` and ``slot``.  A null text has no bytes.  Rows that repeat
    are numbered one after the other.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("tie"),
    )
    numbered = with_positions(rows, ["doc_id", "text_crc32", "size", "tie"], start=-1, name="row_number")
    size = numbered.count()

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        permutation = Permutation(size, seed)
        for numbers in batches:
            yield pd.Series(permutation.place(numbers))

    return numbered.withColumn("place", place("row_number")).select(
        "doc_id",
        "size",
        "text_crc32",
        "row_number",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    placed = assign_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
