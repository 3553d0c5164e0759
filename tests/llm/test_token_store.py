"""Exact round trips of the coder and the store, and damage detection."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from payvault.llm import token_store
from payvault.llm.token_store import CHECKPOINT_ROWS, FrequencyTable, decode_block, encode_block

TEXTS = [
    "Hello, World! It's  two\n\nlines\tand 123 tabs", "", None, " ", "É é ΣΑΣ ß ﬁ 漢字 👩‍👩‍👧", "<|endoftext|> x<|startoftext|>",
    "a b c\x1cd", "word " * 60_000, "́abc ́d", "don't we'll THEY'RE", "x.,!? ΟΔΟΣ, Ünï. İz! a1. (b)! ... ǅ e\u0301t",
]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


@pytest.mark.parametrize("size", [1, 2, 255, 256, 5000, 400_000])
def test_blocks_round_trip_from_every_checkpoint(size):
    rng = np.random.default_rng(size)
    tokens = np.minimum(rng.zipf(1.3, size), 49_999)
    table = FrequencyTable.from_counts(np.bincount(tokens, minlength=50_000))
    lanes, words, checkpoints = encode_block(tokens, table)
    for i in range(len(checkpoints) // 8 // (lanes + 1)):
        assert (decode_block(size, lanes, words, checkpoints, table, i) == tokens[i * CHECKPOINT_ROWS * lanes :]).all()
    if size > 100_000:
        share = np.bincount(tokens) / size
        entropy = -(share[share > 0] * np.log2(share[share > 0])).sum() / 8
        assert len(words) + len(checkpoints) < size * (entropy * 1.1 + 0.1)


def test_one_single_id_fills_the_corpus():
    table = FrequencyTable.from_counts(np.array([0, 0, 900]))
    tokens = np.full(900, 2)
    lanes, words, checkpoints = encode_block(tokens, table)
    assert (decode_block(900, lanes, words, checkpoints, table) == tokens).all()


def test_stored_ids_equal_the_library(spark, definition, tmp_path):
    library = Tokenizer.from_str(definition)
    rows = [(i % 23, TEXTS[i % len(TEXTS)], "x") for i in range(60)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    table = token_store.write_tokens(docs, f"{tmp_path}/store", definition)
    got = token_store.read_tokens(spark, f"{tmp_path}/store", table).collect()
    want = [(d, np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for d, t, _ in rows]
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in got) == sorted((str(d), ids) for d, ids in want)
    got.sort(key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda d: -1 if d is None else d)
    assert [r.start for r in got] == [sum(len(x.ids) // 4 for x in got[:i]) for i in range(len(got))]


def test_a_damaged_block_is_noticed(spark, definition, tmp_path):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    table = token_store.write_tokens(docs, f"{tmp_path}/store", definition)
    blocks = spark.read.parquet(f"{tmp_path}/store").selectExpr("* except (checksum)", "checksum + 1 as checksum")
    blocks.write.parquet(f"{tmp_path}/damaged")
    with pytest.raises(Exception, match="damaged"):
        token_store.read_tokens(spark, f"{tmp_path}/damaged", table).collect()


def test_no_documents(spark, definition, tmp_path):
    table = token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/store", definition)
    assert token_store.read_tokens(spark, f"{tmp_path}/store", table).count() == 0


def test_ids_of_odd_words_equal_the_library(definition):
    """Capitals that change their length in lower case, beside punctuation and other marks."""
    rng = np.random.default_rng(7)
    tokenizer = token_store.TextTokenizer(definition)
    for _ in range(3000):
        text = "".join(rng.choice(list("BELEDİYESİİıßΣσςéÉ.,!?- a1\u0301"), rng.integers(1, 12)))
        expected = tokenizer.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode(text), "<u4")[:-1].tolist() == expected, repr(text)
