"""Vectorised word hashing against Python's splitting."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from payvault.llm import words
from payvault.llm.words import WordCache, WordHasher, utf8_bytes

HASHER = WordHasher()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aAbéß \t\n𝄞", max_size=30)), max_size=8))
def test_equal_words_get_equal_hashes(texts):
    hashes, before = HASHER.words(*utf8_bytes(pa.array(texts, pa.string())))
    known = {}
    assert len(before) == len(texts) + 1
    for i, text in enumerate(texts):
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        got = hashes[before[i] : before[i + 1]].tolist()
        assert len(got) == len(own)
        for word, value in zip(own, got):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_long_texts_and_long_words_span_segments(monkeypatch):
    monkeypatch.setattr(words, "SEGMENT", 64)
    hasher = WordHasher()
    texts = ["ab cd " * 500, "x" * 1000 + " ab", "", "cd"]
    hashes, before = hasher.words(*utf8_bytes(pa.array(texts)))
    assert before.tolist() == [0, 1000, 1002, 1002, 1003]
    assert len(np.unique(hashes)) == 3 and hashes[1001] == hashes[0] and hashes[1002] == hashes[1]


def test_sliced_columns():
    column = pa.array(["a b", None, "c d", "a"]).slice(1, 3)
    hashes, before = HASHER.words(*utf8_bytes(column))
    assert before.tolist() == [0, 0, 2, 3] and len(np.unique(hashes)) == 3


def test_full_cache_starts_anew():
    cache = WordCache(str.encode, limit=2)
    assert [cache[w] for w in "abcab"] == [b"a", b"b", b"c", b"a", b"b"] and len(cache) <= 2
