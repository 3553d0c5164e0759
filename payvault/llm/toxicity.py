"""Toxicity scores that see through obfuscated spelling.

Insults are often disguised: ``1d10t``, ``i d i o t``, ``stuuupid``.  A disguise is treated
as a noisy channel.  Each written character may stand for some letters, at a cost;
repeated letters may stand for one, and separators for nothing.  These choices
span a lattice, and the Viterbi algorithm finds the reading with the best sum of
channel costs and of the log-probability under a character trigram model.  Only
words that look disguised are read this way.  Characters that stand one by one may
spell several words; there, the lattice also finds where each word ends.

What a word says about toxicity is learnt from all labelled documents.  It counts
how many texts use it, and near-equal texts share one vote, so the words of a toxic
text with many copies gather no weight.  Word beginnings
count besides whole words, which covers inflected and compound forms.  A
document's score is that of its most telling word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.llm.near_dedup import PORTION, Shingles, WeightedSampler
from payvault.llm.words import portions, text_list
from payvault.operators.components import connected_components
from payvault.session import broadcast_if_small, delete_folder, run_dir, stored, use_small_batches
from payvault.sources.tables import read_table

# Texts without toxicity that every word is credited with, so that few sightings prove little.
DOUBT = 6
# Weight of a word that is as frequent in clean texts as in toxic ones.
NEUTRAL = 0.1
# Word beginnings that count as features, by length.
BEGINNINGS = (3, 5)
# Longer words, with equal characters in a row counted once, are several words, or keys and addresses.
LONGEST_DISGUISE = 30
# The vote of a text; near-equal texts share one.  Whole numbers add up alike in any order.
VOTE = 1 << 32
# Words that a task counts before it passes them on.
COUNTED_WORDS = 400_000

# Letters that a written character may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou",
}
SEPARATORS = "-._*~ "
CHANNEL_COST = 1.0

EDGES = ".,;:!?\"'()[]{}<>|«»"
SPACED_OUT = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
BETWEEN_WORDS = re.compile(r"[-._*~,;:/?&=#\"'()\[\]{}<>«»]+")
TRIPLED = re.compile(r"(.)\1\1")
DOUBLED = re.compile(r"([^\W\d_])\1")
EQUAL = re.compile(r"(.)\1*")
# A word takes two letters of a run of equal ones at most, so two words share no more than four.
SHARED = re.compile(r"(.)\1{4,}")
LOOKS_DISGUISED = re.compile(r"[^\W\d_].*[\d@$!|+€(*\-._~]|[\d@$!|+€(*].*[^\W\d_]|(.)\1\1")


# Readings by their last two letters: cost with the trigram model, cost of the channel alone, and text.
Paths = dict[str, tuple[float, float, str]]
NOTHING_READ: Paths = {"  ": (0.0, 0.0, "")}


def word_hash(word: str) -> int:
    return int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little", signed=True)


class WordNumbers:
    """A number for each word of a large vocabulary, by the words' hashes: 16 bytes a word."""

    def __init__(self, hashes: np.ndarray, numbers: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], numbers[order]

    def get(self, word: str, default: int = 0) -> int:
        value = np.int64(word_hash(word))
        at = self.hashes.searchsorted(value)
        return int(self.numbers[at]) if at < len(self.hashes) and self.hashes[at] == value else default

    def __contains__(self, word: str) -> bool:
        return self.get(word) > 0


def trigrams(words: Iterable[str]) -> Counter:
    """How often each three characters follow each other in ``words``, with two spaces before and one behind each."""
    return Counter(padded[i : i + 3] for padded in (f"  {word} " for word in words) for i in range(len(padded) - 2))


@dataclass
class Spelling:
    """Character trigram model that reads disguised words, and how often each word was seen."""

    trigrams: Counter = field(default_factory=Counter)
    pairs: Counter = field(default_factory=Counter)
    seen: Counter | WordNumbers = field(default_factory=Counter)
    total: int = 0
    new_word: float = 0.0

    def learn(self, words: Iterable[str]) -> None:
        """Learn from running text; a word counts once for the trigrams."""
        seen = Counter(words)
        self.adopt(trigrams(seen), seen, np.fromiter(seen.values(), np.int64))

    def adopt(self, found: Counter, seen: Counter | WordNumbers, numbers: np.ndarray) -> None:
        """Take over the trigrams of all words, and how often each word was seen."""
        self.trigrams, self.seen, self.total = found, seen, int(numbers.sum())
        self.pairs = Counter()
        for trigram, number in found.items():
            self.pairs[trigram[:2]] += number
        # Good-Turing: a word is new as often as words were seen only once.
        self.new_word = -math.log((1 + int((numbers == 1).sum())) / (1 + self.total))

    def cost(self, before: str, letter: str) -> float:
        return -math.log((self.trigrams.get(before + letter, 0) + 0.01) / (self.pairs.get(before, 0) + 1))

    def follow(self, paths: Paths, character: str, length: int) -> Paths:
        """``paths`` continued by ``length`` equal characters."""
        letters = [(c, CHANNEL_COST) for c in DISGUISES.get(character, "")]
        if character.isalpha():
            letters.append((character, 0.0))
        options = [(c * n, k * n + (n < length)) for c, k in letters for n in {1, min(2, length)}]
        if character in SEPARATORS or not options:
            options.append(("", CHANNEL_COST))
        reached: Paths = {}
        for state, (total, channel, text) in paths.items():
            for piece, price in options:
                now, cost = state, total + price
                for letter in piece:
                    cost += self.cost(now, letter)
                    now = now[1] + letter
                if now not in reached or cost < reached[now][0]:
                    reached[now] = cost, channel + price, text + piece
        return reached

    def read(self, written: str) -> str:
        """Most probable word behind ``written``."""
        paths = NOTHING_READ
        for run in EQUAL.finditer(written):
            paths = self.follow(paths, run[1], len(run[0]))
        return min((cost + self.cost(state, " "), text) for state, (cost, _, text) in paths.items())[1]

    def word_cost(self, total: float, channel: float, text: str) -> float:
        """Cost of a whole word in running text: by its frequency if it is known, else letter by letter."""
        number = self.seen.get(text, 0)
        return channel - math.log(number / self.total) if number else total + self.new_word + CHANNEL_COST

    def split(self, written: str) -> list[str]:
        """Most probable words behind characters that were written one by one."""
        written = SHARED.sub(r"\1\1\1\1", written)
        best = [(0.0, 0, ""), *[(math.inf, 0, "")] * len(written)]
        for start in range(len(written)):
            paths = NOTHING_READ
            for run in islice(EQUAL.finditer(written, start), LONGEST_DISGUISE):
                for end in range(run.start() + 1, run.end() + 1):
                    reached = self.follow(paths, run[1], end - run.start())
                    cost, text = min((self.word_cost(*path), path[2]) for path in reached.values())
                    if best[start][0] + cost < best[end][0]:
                        best[end] = best[start][0] + cost, start, text
                paths = reached
        words, end = [], len(written)
        while end:
            _, start, text = best[end]
            # Digits alone are numbers.
            if any(map(str.isalpha, written[start:end])):
                words.append(text)
            end = start
        return words[::-1]


def near_equal(texts: list[str]) -> list[int]:
    """For each text the number of a group of near-equal ones, such as copies with some changed words."""
    shingles = Shingles(pa.array(texts, pa.string()))
    group, first = list(range(len(texts))), {}

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    if len(shingles.ids):
        for i, keys in zip(np.flatnonzero(np.diff(shingles.bounds)).tolist(), WeightedSampler().bands(shingles).tolist()):
            for key in keys:
                group[top(i)] = top(first.setdefault(key, i))
    return [top(i) for i in range(len(texts))]


class WordVotes(defaultdict):
    """For each word: how often it was seen if it has letters only, and the votes of toxic and of clean texts for it."""

    def __init__(self) -> None:
        super().__init__(lambda: [0, 0, 0])

    def add(self, text: str, toxic: int, vote: int) -> None:
        for word, times in Counter(w.strip(EDGES) for w in text.lower().split()).items():
            counts = self[word]
            counts[0] += times * word.isalpha()
            counts[1 if toxic else 2] += vote


def features(word: str) -> list[str]:
    return [word, *[word[:n] + "~" for n in BEGINNINGS if len(word) >= n]]


class ToxicityModel:
    """Weights of words and word beginnings, and the spelling model."""

    def __init__(self) -> None:
        self.spelling = Spelling()
        self.weights: dict[str, float] = {}
        # Words of clean texts that are spelled with a doubled letter.
        self.doubled: set[str] | WordNumbers = set()

    def words(self, text: str) -> Iterator[str]:
        """Words in lower case, and runs of single characters, which may spell further ones."""
        text = text.lower()
        yield from text.split()
        for found in SPACED_OUT.finditer(text):
            yield found[0]

    def restored(self, word: str) -> list[str]:
        """The word without punctuation around it, and what it reads as if it looks disguised; all words that a run of characters spells."""
        single = word.split()
        if len(single) > 1:
            return self.spelling.split("".join(single)) if any(map(str.isalpha, word)) else []
        plain = word.strip(EDGES)
        repeated = TRIPLED.search(plain) or DOUBLED.search(plain) and plain not in self.doubled
        letters_only = plain.isalpha() and word[:1] not in DISGUISES and word[-1:] not in DISGUISES
        if not repeated and letters_only:
            return [plain]
        if sum(1 for _ in islice(EQUAL.finditer(word), LONGEST_DISGUISE + 1)) > LONGEST_DISGUISE:
            parts = [part for part in BETWEEN_WORDS.split(word) if part and part != word]
            return [plain, *(read for part in parts for read in self.restored(part))]
        if not repeated and not LOOKS_DISGUISED.search(word):
            return [plain]
        return [plain, *(self.spelling.read(w) for w in ({plain} if letters_only else {word, plain}))]

    def fit(self, sample: Collection[tuple[str, int]]) -> ToxicityModel:
        """Learn from pairs of text and label (1: toxic) that fit in memory; :func:`fit_model` learns from tables."""
        groups = near_equal([text for text, _ in sample])
        sizes = Counter((group, label) for group, (_, label) in zip(groups, sample))
        words, beginnings, volumes = WordVotes(), defaultdict(lambda: [0, 0]), Counter()
        for group, (text, label) in zip(groups, sample):
            words.add(text, label, VOTE // sizes[group, label])
            volumes[label] += len(text)
        for word, (_, toxic, clean) in words.items():
            for beginning in features(word)[1:]:
                beginnings[beginning][0] += toxic > 0 and not clean
                beginnings[beginning][1] += clean > 0
        self.spelling.learn(w for text, _ in sample for w in (x.strip(EDGES) for x in text.lower().split()) if w.isalpha())
        self.doubled = {word for word, (_, _, clean) in words.items() if clean and DOUBLED.search(word)}
        self.learn_weights(((word, toxic / VOTE, clean / VOTE) for word, (_, toxic, clean) in words.items()), volumes)
        self.learn_weights(((beginning, *numbers) for beginning, numbers in beginnings.items()), volumes)
        return self

    def learn_weights(self, evidence: Iterable[tuple[str, float, float]], volumes: dict[int, int]) -> None:
        """Weights of features, each with what speaks for and against it; ``volumes``: characters of texts by label."""
        scale = (1 / NEUTRAL - 1) * volumes.get(1, 0) / max(1, volumes.get(0, 0))
        for feature, number, against in evidence:
            if number > DOUBT:
                self.weights[feature] = number / (number + scale * against + DOUBT)

    def weigh(self, word: str) -> float:
        return max([self.weights[f] for w in self.restored(word) for f in features(w) if f in self.weights], default=0.0)


class Scorer(dict):
    """Scores texts with a model and remembers the weight of each word, up to a bound."""

    def __init__(self, model: ToxicityModel, limit: int = 600_000):
        super().__init__()
        self.model, self.limit = model, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.model.weigh(word)
        return value

    def score(self, text: str) -> float:
        return max(map(self.__getitem__, self.model.words(text)), default=0.0)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``fold`` when divided by ``folds``; a null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def text_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of texts, of which near-equal ones share some."""
    sampler = WeightedSampler()
    for batch in portions(batches, PORTION):
        shingles = Shingles(batch["text"])
        if len(shingles.ids):
            keys = sampler.bands(shingles)
            nodes = batch["node"].to_numpy()[np.diff(shingles.bounds) > 0]
            columns = [pa.array(np.repeat(nodes, keys.shape[1])), pa.array(keys.reshape(-1))]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "key"])


def shared_votes(texts: DataFrame, folder: str) -> DataFrame:
    """``(node, toxic, sharing)``: how many near-equal texts of the same label share a vote, where these are several.

    Beyond the texts' keys, nothing but numbers is shuffled.
    """
    keys = stored(texts.select("node", "text").mapInArrow(text_keys, "node long, key long"), f"{folder}/keys")
    firsts = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    links = keys.join(firsts, "key").where("node != first").select("node", "first")
    groups = connected_components(links, "node", "first")
    counts = texts.groupBy("node", "toxic").agg(F.count(F.lit(1)).alias("n")).join(groups, "node", "left")
    members = counts.select("node", "toxic", "n", F.coalesce("component", "node").alias("component"))
    sizes = members.groupBy("component", "toxic").agg(F.sum("n").alias("sharing")).where("sharing > 1")
    return members.join(sizes, ["component", "toxic"]).select("node", "toxic", "sharing")


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:class:`WordVotes` of texts as rows."""
    words = WordVotes()

    def rows() -> pa.RecordBatch:
        times, toxic, clean = (pa.array(column, pa.int64()) for column in zip(*words.values()))
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), times, toxic, clean], names=["word", "times", "toxic", "clean"])

    for batch in batches:
        for text, toxic, vote in zip(*(batch[name].to_pylist() for name in ("text", "toxic", "vote"))):
            words.add(text, toxic, vote)
            if len(words) >= COUNTED_WORDS:
                yield rows()
                words.clear()
    if words:
        yield rows()


def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = Counter()
    for batch in batches:
        found.update(trigrams(batch["word"].to_pylist()))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["trigram", "n"])


def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of words, how often each was seen, and whether clean texts spell it with a doubled letter (1 or 0)."""
    for batch in batches:
        words, clean = batch["word"].to_pylist(), batch["clean"].to_pylist()
        doubled = pa.array([int(votes > 0 and DOUBLED.search(word) is not None) for word, votes in zip(words, clean)], pa.int64())
        hashes = pa.array(map(word_hash, words), pa.int64())
        yield pa.RecordBatch.from_arrays([hashes, batch["times"], doubled], names=["hash", "times", "doubled"])


def fit_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from all labelled texts of ``docs`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``toxic``).

    Rows without id, text or label teach nothing.  Without labels every text scores 0.  Texts are counted where they
    lie; only the model comes to the driver, which grows with the vocabulary.
    """
    spark = use_small_batches(docs.sparkSession)
    folder = run_dir(spark, "toxicity")
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").where(F.length("text") > 0).join(broadcast_if_small(marks), "doc_id")
    texts = stored(texts.select("text", "toxic", F.xxhash64("text").alias("node")), f"{folder}/texts")
    votes = texts.join(broadcast_if_small(shared_votes(texts, folder)), ["node", "toxic"], "left")
    votes = votes.select("text", "toxic", F.expr(f"{VOTE} div coalesce(sharing, 1)").alias("vote"))
    words = votes.mapInArrow(count_words, "word string, times long, toxic long, clean long")
    words = stored(words.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("times", "toxic", "clean"))), f"{folder}/words")

    model = ToxicityModel()
    volumes = {row["toxic"]: row["n"] for row in texts.groupBy("toxic").agg(F.sum(F.length("text")).alias("n")).collect()}
    evidence = [words.select("word", F.col("toxic") / VOTE, F.col("clean") / VOTE).toDF("feature", "number", "against")]
    for size in BEGINNINGS:
        beginnings = words.where(F.length("word") >= size).groupBy(F.concat(F.substring("word", 1, size), F.lit("~")).alias("feature"))
        evidence.append(beginnings.agg(F.expr("count_if(toxic > 0 and clean = 0)").alias("number"), F.expr("count_if(clean > 0)").alias("against")))
    for rows in evidence:
        model.learn_weights(zip(*rows.where(F.col("number") > DOUBT).toArrow().to_pydict().values()), volumes)

    letters = words.where("times > 0").select("word").mapInArrow(count_trigrams, "trigram string, n long")
    found = letters.groupBy("trigram").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    known = words.mapInArrow(hash_words, "hash long, times long, doubled long").where("times > 0 or doubled > 0").toArrow()
    hashes, times, doubled = (known[name].to_numpy() for name in ("hash", "times", "doubled"))
    model.spelling.adopt(Counter(dict(zip(found["trigram"], found["n"]))), WordNumbers(hashes[times > 0], times[times > 0]), times[times > 0])
    model.doubled = WordNumbers(hashes[doubled > 0], doubled[doubled > 0])
    delete_folder(spark, folder)
    return model


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` of every row; null and empty texts score 0."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            scores = pa.array([scorer.score(text) for text in text_list(batch["text"])], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], names=["doc_id", "score"])

    use_small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``docs`` without rows that score ``least`` or more; all columns unchanged."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            yield batch.filter(pa.array([scorer.score(text) < least for text in text_list(batch["text"])], pa.bool_()))

    use_small_batches(docs.sparkSession)
    return docs.mapInArrow(clean, docs.schema)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labelled ones; the others are marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit_model(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
