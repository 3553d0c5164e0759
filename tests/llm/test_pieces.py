"""Ids and decoded texts equal the library's; spans lead back to the original bytes."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from payvault.llm import pieces
from payvault.llm.pieces import Normaliser, PieceEncoder, encode_pieces

TEXTS = [
    "", " ", "   ", "Hello world", "  two  spaces \n\n and\ttabs ", "ﬁ Ａ① é é 𝄞 漢字 かな", "▁mark ▁▁ x",
    "no break 　wide", "x" * 3000, "emoji 👩‍👩‍👧 <s> </s> <0x41>", "a \u0000 b", "The quick brown fox. " * 2000,
]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_library(model):
    encoder = PieceEncoder(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in TEXTS:
        ids, starts, stops = encoder.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert encoder.decode(ids) == library.decode(ids.tolist())
        # The spans follow each other and cover the text without gaps.
        assert (starts[1:] == stops[:-1]).all() and starts[0] == 0 and stops[-1] == len(text.encode())


def test_a_task_leaves_few_words_behind(spark, model):
    texts = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(1000))) for i in range(60)], "doc_id long, text string")

    def left(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(len(e.words) for e in pieces._ENCODERS.values())]})

    assert encode_pieces(texts.coalesce(1), model).count() == 60
    workers = spark.range(64).repartition(64).mapInArrow(left, "n long")
    assert max(row["n"] for row in workers.collect()) <= pieces.KEPT_WORDS


def test_spans_hold_the_text_of_their_piece(model):
    encoder = PieceEncoder(model)
    text = "The brown fox, naïve and 漢字."
    ids, starts, stops = encoder.encode(text)
    for i, a, b in zip(ids.tolist()[1:-1], starts[1:-1], stops[1:-1]):
        piece = encoder.bare.id_to_piece(i)
        if not piece.startswith("<0x"):
            assert text.encode()[a:b].decode() == piece.replace("▁", " ").removeprefix(" " if a == 0 else "")


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf", "identity"])
@pytest.mark.parametrize("trim", [True, False])
def test_normalisation_equals_the_library(rule, trim):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=trim
    )
    normalise = Normaliser(library.serialized_model_proto())
    for text in TEXTS:
        text = text.replace("\u0000", "")
        got, source = normalise(text)
        assert got == library.normalize(text)
        assert len(source) == len(got.encode()) + 1 and (np.diff(source) >= 0).all() and source[-1] <= len(text.encode())


def test_odd_rows(spark, model):
    rows = [(1, None, 0), (1, None, 0), (None, "a b", 0), (2, "word " * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = {(r.doc_id, len(r.ids) // 4, len(r.decoded)) for r in encode_pieces(docs, model).collect()}
    assert {(a, c) for a, _, c in got} == {(1, 0), (None, 3), (2, 500_000)}
    assert encode_pieces(docs.limit(0), model).count() == 0
