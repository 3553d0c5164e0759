"""Benchmark passages inside documents, also when a few characters differ.

An item counts as found where some stretch of a document is within an edit
distance of ``ERROR_RATE`` times the item's length.  Cut the item into one piece more
than it may have errors, and at least one piece must occur unchanged.  So an
Aho-Corasick automaton of all pieces reads each document once.  Around a piece that
it finds, the same argument is applied to pieces of half the size, of which most
must be there.  Only then is the distance computed, with Myers' bit-parallel
method: one step per character, all rows of the distance matrix in one integer.

Case and white space don't count.  The benchmark is small next to the corpus; it
is sent to the tasks in blocks of at most ``BLOCK_CHARS`` characters, each of which
takes a pass over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payvault.llm.words import text_list
from payvault.session import use_small_batches
from payvault.sources.tables import read_table

ERROR_RATE = 0.1
# Characters of benchmark items whose automaton fits a task's memory many times.
BLOCK_CHARS = 4_000_000
FOUND_SCHEMA = "doc_id long, item_id long, distance int, start long, stop long"

Item = tuple[int | None, str]


def normalise(text: str) -> str:
    return " ".join(text.lower().split())


def original_positions(text: str) -> list[int]:
    """For each character of the normalised text, its position in ``text``."""
    places, gap = [], False
    for i, character in enumerate(text):
        if character.isspace():
            gap = bool(places)
            continue
        if gap:
            places.append(i - 1)
            gap = False
        places.extend([i] * len(character.lower()))
    return places


def closest_end(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """Least distance, up to ``most``, of ``pattern`` to a stretch of ``text``, and the first end of such a stretch."""
    size = len(pattern)
    places: dict[str, int] = {}
    for i, character in enumerate(pattern):
        places[character] = places.get(character, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = every, 0, size, None
    left = len(text)
    for i, character in enumerate(text):
        equal = places.get(character, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, lower = down | (every & ~(diagonal | up)), up & diagonal
        if right & top:
            score += 1
        elif lower & top:
            score -= 1
        if score <= most:
            best, most = (score, i + 1), score - 1
        # Each further character lowers the score by one at most.
        left -= 1
        if score - left > most:
            break
        right, lower = (right << 1) & every, (lower << 1) & every
        up, down = lower | (every & ~(diagonal | down | right)), right & (diagonal | down)
    return best


def _cut(pattern: str, number: int) -> list[tuple[int, str]]:
    """``number`` pieces of equal size, and where each starts."""
    cuts = [i * len(pattern) // number for i in range(number + 1)]
    return [(a, pattern[a:b]) for a, b in zip(cuts, cuts[1:])]


class PassageFinder:
    """Finds items in texts."""

    def __init__(self, items: Iterable[Item], error_rate: float = ERROR_RATE):
        self.items = [(item_id, pattern, int(len(pattern) * error_rate)) for item_id, t in items if (pattern := normalise(t))]
        self.halves = [[p for _, p in _cut(pattern, 2 * (errors + 1))] for _, pattern, errors in self.items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, pattern, errors) in enumerate(self.items):
            for at, piece in _cut(pattern, errors + 1):
                pieces.setdefault(piece, []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def _windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Item number and the stretch of text that may hold it, for each group of nearby hits."""
        starts: dict[int, list[int]] = {}
        for end, (size, owners) in self.automaton.iter(text):
            for number, offset in owners:
                starts.setdefault(number, []).append(end + 1 - size - offset)
        for number, found in starts.items():
            _, pattern, errors = self.items[number]
            found.sort()
            first = last = found[0]
            for start in [*found[1:], None]:
                if start is not None and start - last <= errors:
                    last = start
                    continue
                yield number, max(0, first - errors), last + len(pattern) + errors
                first = last = start

    def find(self, text: str) -> list[tuple[int | None, int, int, int]]:
        """``(item_id, distance, start, stop)`` of each item's closest occurrence, the first of equally close ones."""
        if not self.items:
            return []
        reduced = normalise(text)
        best: dict[int, tuple[int, int, int]] = {}
        for number, a, b in self._windows(reduced):
            _, pattern, errors = self.items[number]
            window = reduced[a:b]
            # Each error spoils one piece at most.
            if sum(map(window.__contains__, self.halves[number])) < len(self.halves[number]) - errors:
                continue
            if number in best:
                errors = best[number][0] - 1
            if found := closest_end(pattern, window, errors):
                best[number] = (found[0], a, a + found[1])
        if not best:
            return []
        places, out = original_positions(text), []
        for number, (distance, a, end) in best.items():
            item_id, pattern, _ = self.items[number]
            # Backwards from its end, the occurrence ends where it starts.
            size = closest_end(pattern[::-1], reduced[a:end][::-1], distance)[1]
            out.append((item_id, distance, places[end - size], places[end - 1] + 1))
        return out


def item_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[Item]]:
    """Items of ``benchmark`` (``item_id``, ``text``) in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits), and ``start`` and ``stop`` (code
    points of the original text) of the closest occurrence.  Null and empty texts
    hold nothing, null and empty items are not looked for, repeated documents are
    reported as often as they occur.
    """
    found = use_small_batches(docs.sparkSession).createDataFrame([], FOUND_SCHEMA)
    for items in item_blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(_reporter(items, error_rate), FOUND_SCHEMA))
    return found


def _reporter(items: list[Item], error_rate: float) -> Callable:
    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, error_rate)
        for batch in batches:
            rows = [
                (doc_id, *hit)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), text_list(batch["text"]))
                for hit in finder.find(text)
            ]
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "distance", "start", "stop"])

    return report


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the rows whose ``text`` holds a benchmark item; all columns unchanged."""
    use_small_batches(docs.sparkSession)
    for items in item_blocks(benchmark):
        docs = docs.mapInArrow(_filter(items, error_rate), docs.schema)
    return docs


def _filter(items: list[Item], error_rate: float) -> Callable:
    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(items, error_rate)
        for batch in batches:
            yield batch.filter(pa.array([not finder.find(text) for text in text_list(batch["text"])], pa.bool_()))

    return clean


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in the documents."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
