"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from payvault.llm import spelling
from tests.compare import assert_same_rows, spark_rows


def one_apart(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def compared(counts: dict[str, int]) -> list[tuple]:
    form, rows = {}, []
    for word, n in counts.items():
        near = [other for other in counts if one_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
        rows.append((word, form[word], n, len(near)))
    out = []
    for word, best, n, near in rows:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, best, root, n, near, counts[best] if best else None))
    return out


def documents(spark, texts):
    # Further columns, also one named like a result column, are ignored.
    return spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, n int")


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    words = {"aaaaaa", "aaaaaab", "baaaaaa", "éaaaaaa", "ÿÿÿÿÿÿ"}
    while len(words) < 300:
        word = "".join(rng.choice("abé") for _ in range(rng.randint(5, 9)))
        words.update({word, word[:3] + rng.choice("abÀ") + word[3:]})
    counts = Counter({word: rng.choice([3, 5, 6, 30, 40, 200, 1100]) for word in sorted(words)})
    tokens = list(counts.elements())
    rng.shuffle(tokens)
    tokens = [token.upper() if token.isascii() and rng.random() < 0.3 else token for token in tokens]
    texts = [rng.choice([" ", "-", "1", "Œ"]).join(tokens[i::50]) for i in range(50)] + [None, "", "short words only"]
    got = spelling.spelling_variants(documents(spark, texts).repartition(5))
    expected = compared({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})
    assert any(row[1] and row[1] != row[2] for row in expected), "no chain of forms in the test"
    assert_same_rows(spark_rows(got), expected)


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [None, "", "x"])).count() == 0


def test_trie_nodes_stand_for_prefixes():
    words = sorted({"abcdef", "abcdeg", "abcxyz", "abdxyz", "bbcdef", "abcdefg"})
    nodes = {}
    for word, path, _ in spelling.trie_paths(words, "", [], 0):
        assert len(path) == len(word) + 1
        for length, node in enumerate(path):
            assert nodes.setdefault(node, word[:length]) == word[:length]
    assert len(nodes) == len({word[:k] for word in words for k in range(len(word) + 1)})


def test_a_task_hands_on_its_counts_when_it_has_many(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 2)
    docs = documents(spark, ["secret garden walking secret"] * 9).coalesce(1)
    assert_same_rows(spark_rows(spelling.word_counts(docs)), [("secret", 18), ("garden", 9), ("walking", 9)])
