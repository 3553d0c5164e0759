"""Bigram language model in sharded, compact tries.

The model interpolates word pairs with single words (Dirichlet smoothing):

    p(word | previous) = (pairs + PRIOR * p(word)) / (count of previous + PRIOR)
    p(word) = (count + 1) / (all tokens + distinct tokens + 1)

A word never seen counts as one unknown word, so the probabilities add up to 1.
In logarithms, the numerator only needs what is known about the word, and the
denominator only what is known about the previous one.  So the model is split by
word, each shard answers for its words alone, and a text's score is the sum of
what the shards say.  No task or machine ever holds the whole model.  Very
frequent words, of which there are few, are split further by their context.

A shard is a trie of two levels, words and the words before them.  Words and the pointers
from each word to its contexts are monotone sequences in Elias-Fano form; a word's contexts
are a sorted range of 32-bit numbers.  A lookup finds the word, follows its pointer and searches
the successor of the context within the word's own range.  Smoothed numerators are quantised
logarithms.  The arrays lie one after the other in a buffer.  Contexts and numerators, which make
up most of it, are read in place; words and pointers are unpacked when a shard is opened.

Texts are read in portions, and a shard that a few pairs make too large for one task is
copied to several, each of which answers a part of the questions.  Texts of any length are
scored whole, and other columns of the documents are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.llm.toxicity import in_fold
from payvault.llm.words import WordHasher, mix64, portions, utf8_bytes
from payvault.session import run_dir, stored
from payvault.sources.tables import read_table

# Weight of single words against pairs, in tokens.
PRIOR = 20.0
# Tokens that a shard is made for; the number of shards grows with the corpus.
SHARD_TOKENS = 2_000_000
# Words that make up one in so many tokens are split by context: at most so many words.
FREQUENT = 1000
# Bytes of text that a task works on at a time.
PORTION = 1 << 20
START, END = np.uint64(1), np.uint64(2)
# Logarithms from -16 to 16 in 16 bits.
STEPS = 2048
# What shards add up for each text, and the form in which they send it.
SUMS = {"n_tokens": np.uint32, "n_known": np.uint32, "base_score": np.float64, "score": np.float64}


class EliasFano:
    """A strictly increasing sequence of 64-bit numbers: high parts in unary, low parts in whole bytes."""

    @staticmethod
    def pack(values: np.ndarray) -> list[np.ndarray]:
        size, top = len(values), int(values[-1]) if len(values) else 0
        width = min(7, -(-max(0, (top // max(1, size)).bit_length()) // 8))
        high = (values >> np.uint64(8 * width)).astype(np.int64)
        bits = np.zeros(int(high[-1]) + size + 1 if size else 1, np.uint8)
        bits[high + np.arange(size)] = 1
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        return [np.array([size, width], np.int64), np.packbits(bits), np.ascontiguousarray(low).reshape(-1)]

    @staticmethod
    def unpack(parts: list[np.ndarray]) -> np.ndarray:
        size, width = (int(x) for x in parts[0])
        high = np.flatnonzero(np.unpackbits(parts[1]))[:size] - np.arange(size)
        low = np.zeros((size, 8), np.uint8)
        low[:, :width] = parts[2].reshape(size, width)
        return (high.astype(np.uint64) << np.uint64(8 * width)) | low.reshape(-1).view("<u8")


def _join(arrays: list[np.ndarray]) -> bytes:
    sizes = np.array([len(arrays), *(a.nbytes for a in arrays)], "<i8")
    return b"".join([sizes.tobytes(), *(a.tobytes() for a in arrays)])


def _split(buffer: bytes | np.memmap, kinds: list) -> list[np.ndarray]:
    sizes = np.frombuffer(buffer, "<i8", int(np.frombuffer(buffer, "<i8", 1)[0]) + 1)[1:]
    starts = 8 * (len(sizes) + 1) + np.cumsum(sizes) - sizes
    return [np.frombuffer(buffer, k, int(n) // np.dtype(k).itemsize, int(a)) for a, n, k in zip(starts, sizes, kinds)]


@dataclass(frozen=True)
class Totals:
    """What all shards share: their number, corpus counts and the counts of frequent words (sorted by word)."""

    shards: int
    tokens: int
    distinct: int
    texts: int
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def single(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.distinct + 1)

    def shard_of(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        spread = np.where(np.isin(words, self.frequent), mix64(words ^ contexts), words)
        return (spread % np.uint64(self.shards)).astype(np.int64)


class Trie:
    """One shard of the model."""

    KINDS = [np.int64, np.uint8, np.uint8, "<i8", np.int64, np.uint8, np.uint8, "<u4", "<u2"]

    def __init__(self, buffer: bytes | np.memmap):
        parts = _split(buffer, self.KINDS)
        self.words, self.counts = EliasFano.unpack(parts[:3]), parts[3]
        # Where each word's contexts begin, and where the last word's end.
        self.begins = EliasFano.unpack(parts[4:7]).astype(np.int64)
        self.contexts, self.codes = parts[7], parts[8]

    @staticmethod
    def build(words: np.ndarray, contexts: np.ndarray, times: np.ndarray, totals: Totals) -> bytes:
        """Shard of these pairs; ``contexts`` are 32-bit hashes."""
        known, place = np.unique(words, return_inverse=True)
        counts = np.bincount(place, times, len(known)).astype(np.int64)
        # A frequent word's pairs lie in several shards, but its count is known.
        shared = np.isin(known, totals.frequent)
        counts[shared] = totals.frequent_counts[np.searchsorted(totals.frequent, known[shared])]
        pairs, back = np.unique((place.astype(np.uint64) << np.uint64(32)) | contexts, return_inverse=True)
        seen = np.bincount(back, times, len(pairs))
        numerators = np.log10(seen + PRIOR * totals.single(counts[(pairs >> np.uint64(32)).astype(np.int64)]))
        codes = np.clip(np.rint((numerators + 16) * STEPS), 0, 65535).astype("<u2")
        begins = np.searchsorted(pairs >> np.uint64(32), np.arange(len(known) + 1, dtype=np.uint64)).astype(np.uint64)
        return _join([*EliasFano.pack(known), counts, *EliasFano.pack(begins), pairs.astype("<u4"), codes])

    def look_up(self, words: np.ndarray, contexts: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word, and the logarithm of its smoothed numerator after its context."""
        place, found = _successor(self.words, words)
        counts = np.where(found, self.counts[place] if len(self.counts) else 0, 0)
        shared = np.isin(words, totals.frequent)
        counts[shared] = totals.frequent_counts[np.searchsorted(totals.frequent, words[shared])]
        numerators = np.log10(PRIOR * totals.single(counts))
        pair = self._context_successor(place[found], contexts[found])
        asked = np.flatnonzero(found)[pair >= 0]
        numerators[asked] = self.codes[pair[pair >= 0]] / STEPS - 16
        return counts, numerators

    def _context_successor(self, place: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Place of each context among those of its word, given by ``place``; -1 if it isn't there."""
        low, high = self.begins[place], self.begins[place + 1]
        end = high.copy()
        while (low < high).any():
            middle = (low + high) // 2
            below = (low < high) & (self.contexts[np.minimum(middle, len(self.contexts) - 1)] < contexts)
            low, high = np.where(below, middle + 1, low), np.where(below | (low == high), high, middle)
        there = low < end
        there[there] = self.contexts[low[there]] == contexts[there]
        return np.where(there, low, -1)


def _successor(level: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first value not below each wanted one, and whether it is equal."""
    place = np.minimum(np.searchsorted(level, wanted), max(0, len(level) - 1))
    return place, level[place] == wanted if len(level) else np.zeros(len(wanted), bool)


_HASHER: list[WordHasher] = []


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the one before it and its text's place: all words of a text, then its end."""
    if not _HASHER:
        _HASHER.append(WordHasher())
    words, before = _HASHER[0].words(*utf8_bytes(column))
    words = np.insert(words, before[1:], END)
    contexts = np.concatenate(([START], words[:-1])) if len(words) else words
    contexts[contexts == END] = START
    return words, contexts, np.repeat(np.arange(len(column)), np.diff(before) + 1)


def count_words(docs: DataFrame) -> Totals:
    """Corpus counts of the training texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, PORTION):
            words, times = np.unique(_tokens(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted, f"{run_dir(docs.sparkSession, 'word_counts')}/words")
    end = F.max(F.when(F.col("word") == int(END), F.col("n")))
    tokens, distinct, texts = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(end, F.lit(0))).first()
    rows = counted.where(F.col("n") * FREQUENT >= tokens).toPandas()
    words = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Totals(max(1, -(-tokens // SHARD_TOKENS)), tokens, distinct, texts, words[order], rows["n"].to_numpy(np.int64)[order])


def _parcels(batch_arrays: list[np.ndarray], shard: np.ndarray, shards: int) -> Iterator[tuple[int, list[bytes]]]:
    """The arrays' parts for each shard."""
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    arrays = [a[order] for a in batch_arrays]
    for i in np.flatnonzero(np.diff(bounds)):
        yield int(i), [a[bounds[i] : bounds[i + 1]].tobytes() for a in arrays]


def train(docs: DataFrame, path: str) -> Totals:
    """Learn from the ``text`` of ``docs``, write the shards to ``path`` and return the totals that readers need.

    Null and empty texts consist of their end.
    """
    totals = count_words(docs)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, PORTION):
            words, contexts, _ = _tokens(batch["text"])
            order = np.lexsort((contexts, words))
            words, contexts = words[order], contexts[order]
            new = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1]))))[: len(words)]
            times = np.diff(np.append(new, len(words))).astype(np.uint32)
            words, contexts = words[new], contexts[new]
            arrays = [words, (contexts >> np.uint64(32)).astype(np.uint32), times]
            rows = [(i, *parts) for i, parts in _parcels(arrays, totals.shard_of(words, contexts), totals.shards)]
            yield _rows(rows, ["shard", "words", "contexts", "times"], [pa.int32(), *[pa.binary()] * 3])

    def build(table: pa.Table) -> pa.Table:
        words, contexts, times = (
            np.frombuffer(b"".join(table[c].to_pylist()), k) for c, k in (("words", np.uint64), ("contexts", np.uint32), ("times", np.uint32))
        )
        trie = Trie.build(words, contexts, times, totals)
        return pa.table({"shard": table["shard"][:1], "tokens": [int(times.sum(dtype=np.int64))], "trie": [trie]})

    parcels = docs.select("text").mapInArrow(deal, "shard int, words binary, contexts binary, times binary")
    parcels.groupBy("shard").applyInArrow(build, "shard int, tokens long, trie binary").write.parquet(path)
    return totals


def _rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def score_texts(docs: DataFrame, path: str, totals: Totals) -> DataFrame:
    """One row per document with the log10 probability of its text.

    Returns ``doc_id``, ``n_tokens`` (the end included), ``n_known`` (tokens seen in
    training), ``base_score`` (by single words alone) and ``score``.  Null and empty
    texts consist of their end; repeated rows stay.
    """
    shards = docs.sparkSession.read.schema("shard int, tokens long, trie binary").parquet(path)
    # Shards of about average size have one copy.  The others hold frequent pairs, so there are few of them.
    number = F.ceil(F.col("tokens") / SHARD_TOKENS).cast("int")
    copies = dict(shards.where(F.col("tokens") > 2 * SHARD_TOKENS).select("shard", number).collect())

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in portions(batches, PORTION):
            words, contexts, texts = _tokens(batch["text"])
            arrays = [words, (contexts >> np.uint64(32)).astype(np.uint32), texts.astype(np.uint32)]
            ids = batch["doc_id"].to_pylist()
            rows = []
            for i, parts in _parcels(arrays, totals.shard_of(words, contexts), totals.shards):
                # A text's id goes with its end, so only one shard gets it.
                ended = np.frombuffer(parts[2], np.uint32)[np.frombuffer(parts[0], np.uint64) == END]
                rows.append((i, int(mix64(np.array([first], np.uint64))[0]) % copies.get(i, 1), first, *parts, [ids[t] for t in ended]))
            first += len(batch)
            names = ["shard", "copy", "first", "words", "contexts", "texts", "doc_ids"]
            yield _rows(rows, names, [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 3, pa.list_(pa.int64())])

    def answer(questions: pa.Table, shards: pa.Table) -> pa.Table:
        empty = np.empty(0, np.uint64)
        trie = Trie(shards["trie"][0].as_py() if len(shards) else Trie.build(empty, empty.astype(np.uint32), empty, totals))
        out = []
        for batch in questions.to_batches(max_chunksize=1):
            row = batch.to_pylist()[0]
            words = np.frombuffer(row["words"], np.uint64)
            counts, numerators = trie.look_up(words, np.frombuffer(row["contexts"], np.uint32), totals)
            # Every word is the context of the token after it, an end of none.
            after = np.where(words == END, 0.0, np.log10(counts + PRIOR))
            used, text = np.unique(np.frombuffer(row["texts"], np.uint32), return_inverse=True)
            sums = (None, counts > 0, np.log10(totals.single(counts)), numerators - after)
            parts = [np.bincount(text, values, len(used)).astype(kind).tobytes() for values, kind in zip(sums, SUMS.values())]
            ended = np.frombuffer(row["texts"], np.uint32)[words == END]
            out.append((row["first"], used.tobytes(), ended.tobytes(), row["doc_ids"], *parts))
        return pa.Table.from_batches([_rows(out, names, kinds)])

    def add(parts: pa.Table) -> pa.Table:
        """Sums of the texts of one portion over the shards' answers."""
        answers = parts.to_pylist()
        texts = [np.frombuffer(part["texts"], np.uint32) for part in answers]
        size = 1 + max(int(used[-1]) for used in texts)
        ids, sums = [None] * size, np.zeros((len(SUMS), size))
        for part, used in zip(answers, texts):
            for place, doc_id in zip(np.frombuffer(part["ended"], np.uint32).tolist(), part["doc_ids"]):
                ids[place] = doc_id
            for k, (name, kind) in enumerate(SUMS.items()):
                sums[k, used] += np.frombuffer(part[name], kind)
        # Each text's first context is its start.
        sums[3] -= np.log10(totals.texts + PRIOR)
        whole = [pa.array(values.astype(np.int64)) for values in sums[:2]]
        return pa.table([pa.array(ids, pa.int64()), *whole, *map(pa.array, sums[2:])], names=["doc_id", *SUMS])

    names = ["first", "texts", "ended", "doc_ids", *SUMS]
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), *[pa.binary()] * len(SUMS)]
    questions = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        ask, "shard int, copy int, first long, words binary, contexts binary, texts binary, doc_ids array<long>"
    )
    number = F.when(F.col("tokens") > 2 * SHARD_TOKENS, number).otherwise(F.lit(1))
    tries = shards.select("shard", F.explode(F.sequence(F.lit(0), number - 1)).alias("copy"), "trie")
    parts = questions.groupBy("shard", "copy").cogroup(tries.groupBy("shard", "copy")).applyInArrow(
        answer, "first long, texts binary, ended binary, doc_ids array<long>, " + ", ".join(f"{name} binary" for name in SUMS)
    )
    return parts.groupBy("first").applyInArrow(
        add, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them; the others are marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out, path = in_fold(F.col("doc_id"), 7, 2), run_dir(spark, "language_model")
    totals = train(docs.where(~held_out), path)
    return score_texts(docs, path, totals).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
