"""Page texts: exact marginals, held-out accuracy, and pages in any state of repair."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from payvault.llm import page_text
from payvault.llm.page_text import Node, PageModel, PageTree
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def model():
    return page_text.fit_model(page_text.labelled_pages())


def test_messages_give_the_probabilities_of_all_labellings():
    rng = random.Random(2)
    for size in range(1, 9):
        names = [f"f{i}" for i in range(size)]
        nodes = [Node(rng.randrange(i) if i else -1, (name,), rng.choice(["x", None]), False) for i, name in enumerate(names)]
        model = PageModel({name: rng.uniform(-2, 2) for name in names}, tuple(rng.uniform(-2, 2) for _ in range(6)))
        content, everything = [0.0] * size, 0.0
        for labels in itertools.product([0, 1], repeat=size):
            weight = sum(model.weights[name] * label for name, label in zip(names, labels))
            for i in range(1, size):
                parent, child = labels[nodes[i].parent], labels[i]
                both, child_only, parent_only = model.edge(nodes[i])
                weight += both * (parent & child) + child_only * (child & ~parent) + parent_only * (parent & ~child)
            everything += math.exp(weight)
            content = [c + math.exp(weight) * label for c, label in zip(content, labels)]
        odds = model.log_odds(nodes)[0]
        assert [page_text.probability(o) for o in odds] == pytest.approx([c / everything for c in content])


def test_accuracy_on_pages_that_were_not_learnt():
    pages, right, texts = page_text.labelled_pages(), 0, 0
    for fold in range(6):
        model = page_text.fit_model([page for i, page in enumerate(pages) if i % 6 != fold])
        for page in pages[fold::6]:
            nodes = PageTree(page).nodes
            for node, odds in zip(nodes, model.log_odds(nodes)[0]):
                if node.text is not None:
                    texts, right = texts + 1, right + ((odds >= 0) == node.label)
    assert right / texts > 0.85


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t = "</p><p>no text";</script></head><body>
<nav><ul><li><a href="/a">More.</a></li></ul></nav><!-- <p>not shown</p> --><div class="ad">Buy two, get a third one free.</div>
<article><h1>Fish &amp; chips</h1><p><b>Eat
   warm.<br><p>So   said <a href="/x">my aunt</a>&hellip;</article><footer>&copy; example</footer>"""


def test_text_of_a_page_with_missing_end_tags(model):
    assert model.main_text(PAGE) == "Fish & chips\nEat warm.\nSo said my aunt…"


def test_pages_of_any_kind(spark, model):
    long = "word " * 200_000 + "end."
    pages = {
        1: None,
        2: "",
        3: "</p></div></article>",
        4: "<div>" * 3000 + "</div>" * 3000,
        5: f"<article><p>{long}</p></article>",
        6: PAGE,
        7: PAGE,
        8: "<nav>Home</nav>",
    }
    rows = [(i, None, html, "x") for i, html in pages.items()]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model)
    texts = {i: model.main_text(html) for i, html in pages.items()}
    assert texts[5] == long and texts[6] == texts[7] != "" and not any(texts[i] for i in (1, 2, 3, 4, 8))
    assert_same_rows(spark_rows(got), [(i, None, text, len(text)) for i, text in texts.items()])
    assert page_text.page_texts(spark.createDataFrame([], "page_id long, url string, html string"), model).count() == 0
