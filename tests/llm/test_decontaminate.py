"""Passages against a plain dynamic program. Documents and edits are made up for the tests."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payvault.llm import decontaminate
from payvault.llm.decontaminate import PassageFinder, closest_end, normalise


def distances(pattern, text):
    """Least distance of the pattern to a stretch ending at each position."""
    row, out = list(range(len(pattern) + 1)), [len(pattern)]
    for c in text:
        new = [0]
        for i, p in enumerate(pattern):
            new.append(min(new[-1] + 1, row[i + 1] + 1, row[i] + (p != c)))
        row = new
        out.append(row[-1])
    return out


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=40), st.integers(0, 12))
def test_closest_end(pattern, text, most):
    by_hand = distances(pattern, text)[1:]
    found = closest_end(pattern, text, most)
    if by_hand and min(by_hand) <= most:
        assert found == (min(by_hand), by_hand.index(min(by_hand)) + 1)
    else:
        assert found is None


def damaged(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        i = rng.randrange(len(text))
        text[i : i + rng.choice([0, 1, 1])] = rng.choice(["", "q", "zz"[:1]])
    return "".join(text)


@pytest.mark.parametrize("seed", range(40))
def test_items_within_the_error_rate_are_found(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abdeghiknorstu", k=rng.randint(2, 9)))
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 40)))) for i in range(8)]
    text = " ".join(damaged(rng, t, rng.randint(0, int(len(t) * 0.13))) if rng.random() < 0.6 else word() for _, t in items)
    want = {i: min(distances(normalise(t), normalise(text))) for i, t in items}
    want = {i: d for i, d in want.items() if d <= int(len(normalise(items[i][1])) * 0.1)}
    assert {i: d for i, d, *_ in PassageFinder(items).find(text)} == want


def test_spans_lead_to_the_original_text():
    found = PassageFinder([(7, "The  quick\nbrown fox jumps")]).find("É  so THE quick   Brown\tfox jumps. End")
    assert found == [(7, 0, 6, 33)]


def test_odd_rows(spark):
    passage = "one passage of a test that has some more words in it"
    docs = spark.createDataFrame(
        [(1, f"x {passage.upper()} y", 1), (1, f"x {passage.upper()} y", 1), (2, None, 1), (3, "", 1), (None, passage, 1),
         (4, "filler " * 100_000 + passage, 1), (5, "clean text", 1)],
        "doc_id long, text string, item_id int",
    )
    items = spark.createDataFrame([(1, passage), (1, passage), (2, None), (3, " "), (None, passage)], "item_id long, text string")
    found = decontaminate.find_passages(docs, items)
    assert sorted(str(r.doc_id) for r in found.collect()) == sorted(["1"] * 6 + ["None"] * 3 + ["4"] * 3)
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 5]
    assert decontaminate.find_passages(docs, items.limit(0)).count() == 0
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0


def test_items_in_several_blocks(spark):
    items = spark.createDataFrame([(i, f"item number {i} with text") for i in range(10)], "item_id long, text string")
    blocks = list(decontaminate.item_blocks(items, block_chars=60))
    assert len(blocks) > 2 and sorted(i for b in blocks for i, _ in b) == list(range(10))
