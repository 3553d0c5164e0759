"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from payvault.llm import hard_negatives as mining
from tests.compare import assert_same_rows, spark_rows

SCHEMA = "vec_id long, label int, embedding array<float>, score int"


def compared(rows):
    usable = [
        (i, label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for i, label, vector, _ in rows
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    ]
    out = []
    for anchor, label, vector in usable:
        if anchor % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            out += [(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fitting, 1)]
    return out


def made_up_rows(count, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, count)] + spread * rng.normal(size=(count, 8))
    vectors[1::9] = vectors[0]  # ties
    rows = [(i, int(rng.integers(0, 4)), [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    rows[3] = (3, None, rows[3][2], 1)
    rows[4] = (4, 1, None, 1)
    rows[5] = (5, 1, [*rows[5][2][:7], None], 1)
    rows[50] = (50, 1, [*rows[5][2][:7], float("nan")], 1)
    rows[6] = (6, 1, [*rows[5][2][:7], float("-inf")], 1)
    rows[7] = (7, 1, [0.0] * 8, 1)
    rows[100] = (100, 1, [0.0] * 8, 1)
    rows[150] = (150, 77, rows[150][2], 1)  # has no positive
    return rows


@pytest.mark.parametrize("spread", [0.1, 3.0])
def test_equal_to_comparing_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(mining, "SMALL_BLOCK", 300)
    monkeypatch.setattr(mining, "STEP", 16)
    monkeypatch.setattr(mining, "MEMBERS", 5)
    rows = made_up_rows(1000, spread)
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(6), F.col("vec_id") % 50 == 0)
    expected = compared(rows)
    assert len(expected) > 50
    assert_same_rows(spark_rows(got), expected)


def test_walk_stops_early_when_clusters_are_narrow():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * np.repeat(np.eye(4), 500, axis=0) + rng.normal(size=(2000, 4)))
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray) and len(key) == mining.STEP:
                seen.append(len(key))
            return super().__getitem__(key)

    block = mining.Block(np.arange(2000), np.zeros(2000, int), vectors, np.eye(4), np.full(4, 0.05))
    block.vectors = block.vectors.view(Counted)
    mining.STEP, step = 100, mining.STEP
    try:
        ends = np.full((1, 1), mining.ANY_SCORE)
        *_, scores = block.best(2, np.array([-1]), np.array([0]), vectors[1000:1001], -ends, ends, 5, True)
    finally:
        mining.STEP = step
    assert sorted(scores) == sorted((vectors @ vectors[1000]).astype(int))[-5:]
    assert sum(seen) <= 600


def test_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.col("vec_id") % 50 == 0).count() == 0
