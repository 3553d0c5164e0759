"""Extracts the main text of web pages with a graphical model over the tree of each page.

Blocks of markup and the runs of text in them are the nodes of a tree.  Each is content or not.  A node's
tag, classes and text speak for one or the other, and so does its parent: what stands in an article is mostly
content, whatever it looks like.  Messages passed up and down the tree (sum-product) give every node the exact
probability of being content under the model, from all evidence on the page.  The weights are learnt from
labelled pages with the same messages; ``labelled_pages.html`` has a few of many layouts.

A null or empty page has no text.  Pages of any length, depth and state of repair are read whole, repeated pages
count each time, and an empty table gives no rows.  Other columns of the pages are not read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payvault.sources.tables import read_table

# Markup within a line of text; it doesn't end a block.  A line break only stands for white space.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never shown as text.
UNSEEN = frozenset("script style title template noscript svg iframe object textarea select".split())
# An element that ends an open one of the same group, as authors leave out end tags.
CLOSED_BY_NEXT = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for tag in group}
# Shares of a text that lie in links, and lengths of texts, from which on a node gets another feature.
LINKED, LENGTHS = 0.5, (15, 40, 100, 250)
CONTENT_FROM = 0.5
# How far up an end tag looks for its start tag; browsers keep no deeper trees than this either.
MAX_UNCLOSED = 512


class Node:
    """One block (with a tag) or one run of text; ``parent`` is its parent's place in the page's list of nodes."""

    __slots__ = ("parent", "features", "text", "label")

    def __init__(self, parent: int, features: tuple[str, ...], text: str | None, label: bool):
        self.parent, self.features, self.text, self.label = parent, features, text, label


def text_features(text: str, linked: int) -> tuple[str, ...]:
    """What a run of text looks like: length, links, and whether it ends like a sentence."""
    return (
        f"length {sum(len(text) >= n for n in LENGTHS)}",
        "mostly links" if linked > LINKED * len(text) else "few links",
        "sentence" if text[-1] in ".!?…\"”»" else "no sentence",
    )


class PageTree(HTMLParser):
    """The nodes of a page in page order, every parent before its children."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, ("page",), None, False)]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.pieces: list[str] = []
        self.linked = self.links = self.unseen = 0
        self.feed(page)
        self.close()
        self.end_text()

    def end_text(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            parent = self.open[-1][1]
            self.nodes.append(Node(parent, text_features(text, self.linked), text, self.nodes[parent].label))
        self.pieces, self.linked = [], 0

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            self.linked += len(data) if self.links else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self.unseen += 1
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.pieces.append(" ")
        elif not self.unseen:
            self.end_text()
            self.links = 0
            if self.open[-1][0] in CLOSED_BY_NEXT.get(tag, ()) or self.open[-1][0] == "p":
                self.open.pop()
            if tag not in VOID:
                self.start_block(tag, {name: value or "" for name, value in attrs})

    def start_block(self, tag: str, attrs: dict[str, str]) -> None:
        parent = self.open[-1][1]
        words = re.findall("[a-z]+", f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".lower())
        label = "data-text" in attrs or (self.nodes[parent].label and "data-other" not in attrs)
        self.nodes.append(Node(parent, (f"<{tag}>", *sorted(set(words))), None, label))
        self.open.append((tag, len(self.nodes) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in INLINE | UNSEEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in UNSEEN:
            self.unseen = max(self.unseen - 1, 0)
        elif tag in INLINE:
            self.links = max(self.links - (tag == "a"), 0)
        elif not self.unseen:
            self.end_text()
            # An end tag closes the blocks left open within its own; one without a start tag closes nothing.
            for depth in range(len(self.open) - 1, max(len(self.open) - 1 - MAX_UNCLOSED, 0), -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break


def log_ratio(child: float, both: float, child_only: float, parent_only: float) -> float:
    """Message along an edge: the log odds that one end gets from the log odds ``child`` of the other.

    The potentials are the log weights of both ends being content and of only one; neither has weight 1.
    """
    top = max(child, 0.0)
    neither_or_child = math.exp(-top) + math.exp(child + child_only - top)
    return math.log(math.exp(parent_only - top) + math.exp(child + both - top)) - math.log(neither_or_child)


class PageModel:
    """Weights of features, and of edges by (both, only the child, only the parent) being content.

    ``edges`` holds the weights of edges to blocks, then those of edges to texts, which follow their parents more closely.
    """

    def __init__(self, weights: dict[str, float] | None = None, edges: tuple[float, ...] = (0.0,) * 6):
        self.weights, self.edges = weights or {}, edges

    def edge(self, child: Node) -> tuple[float, ...]:
        return self.edges[:3] if child.text is None else self.edges[3:]

    def log_odds(self, nodes: list[Node]) -> tuple[list[float], list[float], list[float]]:
        """For each node the log odds of being content, those without its parent, and its parent's without the node."""
        below = [sum(self.weights.get(f, 0.0) for f in node.features) for node in nodes]
        up = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            both, child_only, parent_only = self.edge(nodes[i])
            up[i] = log_ratio(below[i], both, child_only, parent_only)
            below[nodes[i].parent] += up[i]
        total, above = below[:], [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            both, child_only, parent_only = self.edge(nodes[i])
            above[i] = total[nodes[i].parent] - up[i]
            total[i] = below[i] + log_ratio(above[i], both, parent_only, child_only)
        return total, below, above

    def main_text(self, page: str | None) -> str:
        """Texts of the nodes that are more likely content than not, one per line."""
        nodes = PageTree(page or "").nodes
        total, _, _ = self.log_odds(nodes)
        least = math.log(CONTENT_FROM / (1 - CONTENT_FROM))
        return "\n".join(node.text for node, odds in zip(nodes, total) if node.text is not None and odds >= least)


def probability(odds: float) -> float:
    return 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0


def fit_model(pages: list[str], passes: int = 150, rate: float = 0.3, shrink: float = 0.05) -> PageModel:
    """Learn a model from pages whose main text is marked with ``data-text`` (and gaps in it with ``data-other``).

    Climbs the likelihood of the labels.  Its slope is, for every feature and kind of edge, the number of times that
    it occurs with content less the number expected under the model, which the messages give exactly.
    """
    trees = [PageTree(page).nodes for page in pages]
    model = PageModel()
    sizes: dict = {}
    for _ in range(passes):
        slope = {name: -shrink * weight for name, weight in [*model.weights.items(), *enumerate(model.edges)]}
        for nodes in trees:
            total, below, above = model.log_odds(nodes)
            for node, odds in zip(nodes, total):
                for feature in node.features:
                    slope[feature] = slope.get(feature, 0.0) + node.label - probability(odds)
            for i in range(1, len(nodes)):
                both, child_only, parent_only = model.edge(nodes[i])
                states = (above[i] + below[i] + both, below[i] + child_only, above[i] + parent_only, 0.0)
                top = max(states)
                weights = [math.exp(state - top) for state in states]
                child, parent = nodes[i].label, nodes[nodes[i].parent].label
                first = 0 if nodes[i].text is None else 3
                for kind, seen in enumerate((child and parent, child and not parent, parent and not child)):
                    slope[first + kind] += seen - weights[kind] / sum(weights)
        # Each weight has a step of its own, shorter the more it has moved (AdaGrad).
        steps = {}
        for name, value in slope.items():
            sizes[name] = sizes.get(name, 1e-6) + value * value
            steps[name] = rate * value / math.sqrt(sizes[name])
        edges = tuple(weight + steps.pop(kind) for kind, weight in enumerate(model.edges))
        model = PageModel({name: model.weights.get(name, 0.0) + step for name, step in steps.items()}, edges)
    return model


def labelled_pages() -> list[str]:
    """The labelled pages that come with the library."""
    text = resources.files("payvault.llm").joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return text.split("<!-- page -->")[1:]


def page_texts(pages: DataFrame, model: PageModel) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(page.as_py()) for page in batch.column("html")]
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of the table ``pages``, by a model learnt from the library's labelled pages."""
    return page_texts(read_table(spark, data_dir, "pages"), fit_model(labelled_pages()))
