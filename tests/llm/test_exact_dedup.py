"""Exact duplicates against a plain Python grouping, including frequent texts and odd rows."""

import hashlib
import re

from payvault.llm import exact_dedup

SCHEMA = "doc_id long, text string, digest string, row int"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    return {k: (min(v), len(v)) for k, v in groups.items()}


def check(spark, rows):
    got = exact_dedup.find_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in want.items()}
    kept = {}
    for r in got:
        best, size = by_digest[r.text_sha256]
        assert (r.group_size, r.keep_id) == (size, None if best[1] else best[2])
        kept[r.text_sha256] = kept.get(r.text_sha256, 0) + r.kept
    assert set(kept.values()) <= {1} and len(kept) == len(want)


def test_odd_rows(spark):
    rows = [
        (1, "a b", "x", 1), (2, "ab", "x", 1), (3, " a\tb\n", "x", 1), (4, None, "x", 1), (5, "", None, None),
        (6, " \x0b\f\r", "x", 1), (7, "é b", "x", 1), (8, "éb", "x", 1), (None, "long " * 50_000, "x", 1),
        (9, "ab", "x", 1), (9, "ab", "x", 1), (None, "n", "x", 1), (None, "n", "x", 1),
    ]
    check(spark, rows)


def test_a_text_with_a_third_of_all_rows(spark):
    check(spark, [(i, "same text" if i % 3 == 0 else f"text {i // 5}", "x", 1) for i in range(6000)])


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.find_copies(empty).count() == 0
    assert exact_dedup.drop_copies(empty).count() == 0


def test_dropping_keeps_one_whole_row_per_text(spark):
    rows = [(1, "a b", "d", 1), (2, "ab", "e", 2), (2, "ab", "e", 2), (3, "c", "f", 3), (3, "c", "f", 3), (None, None, "g", 4)]
    got = exact_dedup.drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "digest", "row"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, "a b", "d", 1), (3, "c", "f", 3), (None, None, "g", 4)], key=str)


def test_the_longest_text_stays_where_ids_repeat(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, "a        b"), (2, "a b"), (None, None), (None, "")], "doc_id long, text string")
    assert sorted(r.text or "" for r in exact_dedup.drop_copies(docs).collect()) == ["", "a        b"]
