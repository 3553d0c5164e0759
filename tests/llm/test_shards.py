"""The permutation is one-to-one and invertible; shards are level and gapless."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from payvault.llm.shards import Permutation, assign_shards


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_covers_every_place_once(size):
    p = Permutation(size, seed=5)
    places = p.place(np.arange(size))
    assert sorted(places) == list(range(size))
    assert (p.number(places) == np.arange(size)).all()


def test_order_is_shuffled_and_depends_on_the_seed():
    numbers = np.arange(10_000)
    a, b = Permutation(10_000, 1).place(numbers), Permutation(10_000, 2).place(numbers)
    assert abs(np.corrcoef(numbers, a)[0, 1]) < 0.05 and (a != b).mean() > 0.99


def test_shards_of_odd_rows(spark):
    rows = [(i, f"text {i}", 1) for i in range(200)] + [(7, "text 7", 1)] * 100 + [(None, None, 2), (None, "é", 3), (3, "", 1)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), shards=7).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    want = sorted((str(i), len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == want
    permutation = Permutation(len(rows))
    assert all(permutation.number([r.slot * 7 + r.shard])[0] == r.row_number for r in got)


def test_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
