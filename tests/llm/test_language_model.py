"""Scores against the formulas in plain Python, and probabilities that add up. Texts are made up for the tests."""

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from payvault.llm import language_model
from payvault.llm.language_model import PRIOR, EliasFano, score_texts, train


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


@pytest.mark.parametrize("size", [0, 1, 5, 10_000])
@pytest.mark.parametrize("top", [20_000, 1 << 40, (1 << 64) - 1])
def test_sequences_round_trip(size, top):
    values = np.unique(np.random.default_rng(size).integers(0, top, size, np.uint64, endpoint=True))
    assert (EliasFano.unpack(EliasFano.pack(values)) == values).all()


@pytest.mark.parametrize("shard_tokens", [100, 10**9])
def test_scores_equal_the_formulas(spark, tmp_path, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    rng = random.Random(2)
    words = [w + str(i) for i in range(60) for w in ("a", "B")]
    known = [" ".join(rng.choices(words[:100], weights=range(100, 0, -1), k=30)) for _ in range(40)] + [None, ""]
    asked = [*known[:5], "new words only", "a0 new b1", "", None, " \n", "a0 " * 30_000, *known[:1]]
    docs = spark.createDataFrame([(t, 1) for t in known], "text string, shard int")
    totals = train(docs, f"{tmp_path}/model")
    table = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(asked)], "doc_id long, text string, shard int")
    got = {r.doc_id or 0: r for r in score_texts(table, f"{tmp_path}/model", totals).collect()}
    single = Counter(w for t in known for w in tokens(t))
    pairs = Counter(p for t in known for p in zip(["start", *tokens(t)], tokens(t)))
    everything = sum(single.values()) + len(single) + 1
    before = {**single, "start": len(known)}
    assert totals.tokens == sum(single.values()) and len(got) == len(asked)
    for i, text in enumerate(asked):
        own = tokens(text)
        p = [(single[w] + 1) / everything for w in own]
        full = [(pairs[u, w] + PRIOR * q) / (before.get(u, 0) + PRIOR) for u, w, q in zip(["start", *own], own, p)]
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(single[w] > 0 for w in own))
        assert got[i].base_score == pytest.approx(sum(map(log10, p)))
        assert got[i].score == pytest.approx(sum(map(log10, full)), abs=3e-4 * len(own))


def test_a_pair_that_fills_half_of_all_texts_is_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 1000)
    monkeypatch.setattr(language_model, "PORTION", 1000)
    known = ["tick tock " * 50 + " ".join(f"w{i}x{j}" for j in range(100)) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(known)], "doc_id long, text string")
    totals = train(docs, f"{tmp_path}/model")
    sizes = spark.read.parquet(f"{tmp_path}/model").select("tokens")
    assert totals.shards > 10 and sizes.where("tokens > 2000").count() >= 1
    got = {r.doc_id: r for r in score_texts(docs, f"{tmp_path}/model", totals).collect()}
    single, pairs = Counter(w for t in known for w in tokens(t)), Counter()
    for t in known:
        pairs.update(zip(["start", *tokens(t)], tokens(t)))
    everything, before = sum(single.values()) + len(single) + 1, {**single, "start": len(known)}
    own = tokens(known[7])
    full = [
        (pairs[u, w] + PRIOR * (single[w] + 1) / everything) / (before[u] + PRIOR) for u, w in zip(["start", *own], own)
    ]
    assert got[7].score == pytest.approx(sum(map(log10, full)), abs=3e-4 * len(own)) and len(got) == 60


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    totals = train(empty, f"{tmp_path}/model")
    assert score_texts(empty, f"{tmp_path}/model", totals).count() == 0
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert score_texts(one, f"{tmp_path}/model", totals).first().n_known == 0
