"""Groups spelling variants: words one letter apart from a much more frequent word.

Near words are found without comparing words.  Every word is a path in two tries, one of the
words and one of the reversed words, so a pair of numbers (node of a prefix, node of a suffix)
names a word with a gap between the two.  Two words that agree in a pair with one letter
skipped in each differ by a replaced letter; if one skips a letter and the other nothing, by an
inserted one.  The pairs are exact, so no distance is computed.

Nulls count as empty texts, texts of any length are read whole, repeated documents count again,
an empty table gives no rows, and other columns of the documents are not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payvault.llm.words import text_list
from payvault.session import run_dir, stored

LETTERS = "a-zÀ-ÿ"  # after A-Z have been lower-cased
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
MIN_LETTERS = 6
MIN_OCCURRENCES = 5
FORM_FACTOR = 5  # how many times more frequent than its variants a form is
# Distinct words that a task counts before it hands them on; bounds its memory.
COUNTED_WORDS = 200_000
# The first letters of a word decide which task numbers its nodes.  A letter takes eight bits of a node's number.
SHARD_LETTERS = 3
SHARD_SHIFT = 63 - 8 * SHARD_LETTERS


def lower_letters(text: str) -> str:
    """``text`` with A-Z lower-cased and nothing else changed."""
    return text.encode().translate(LOWER).decode()


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """(word, n) of all longest runs of letters in ``text`` that are long and frequent enough."""
    words = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in text_list(batch.column(0)):
                counts.update(words.findall(lower_letters(text)))
                if len(counts) > COUNTED_WORDS:
                    yield counted(counts)
                    counts = Counter()
        yield counted(counts)

    partial = docs.select("text").mapInArrow(count, "word string, n bigint")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences)


def trie_paths(words: list[str], previous: str, path: list[int], last: int) -> Iterator[tuple[str, list[int], int]]:
    """Number the trie nodes of sorted words: a word keeps the nodes that it shares with the one before.

    Nodes of one or two letters are numbered by these letters, deeper ones by the first three letters and a count.
    ``previous``, ``path`` and ``last`` carry the state from one call to the next.
    """
    for word in words:
        shared = 0
        for a, b in zip(word, previous):
            if a != b:
                break
            shared += 1
        if shared < SHARD_LETTERS:
            head = list(word[:SHARD_LETTERS].encode("latin-1"))
            last = int.from_bytes(bytes(head), "big") << SHARD_SHIFT
            path = [int.from_bytes(bytes(head[:k]), "big") for k in range(SHARD_LETTERS)] + [last]
            shared = SHARD_LETTERS
        fresh = len(word) - shared
        path = path[: shared + 1] + list(range(last + 1, last + fresh + 1))
        last, previous = last + fresh, word
        yield word, path, last


def with_nodes(words: DataFrame, spelled: Column, name: str) -> DataFrame:
    """Add the array ``name``: the trie nodes along ``spelled``, from the empty prefix to the whole word.

    Words with the same first letters are numbered by one task, in sorted order.  It only remembers the word before.
    """
    keyed = words.withColumn("_spelled", spelled)
    schema = words.withColumn(name, F.array(F.lit(0).cast("long"))).schema

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, path, last = "", [], 0
        for batch in batches:
            nodes = []
            for previous, path, last in trie_paths(batch.column("_spelled").to_pylist(), previous, path, last):
                nodes.append(path)
            columns = [batch.column(c) for c in schema.names[:-1]] + [pa.array(nodes, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, schema.names)

    return (
        keyed.repartition(F.substring("_spelled", 1, SHARD_LETTERS)).sortWithinPartitions("_spelled").mapInArrow(number, schema)
    )


def node_pairs(words: DataFrame) -> DataFrame:
    """(word, n, prefix, suffix, skips, ends_run): every gap in a word, with no letter or one letter skipped.

    Of equal letters in a row each can be skipped with the same result, so ``ends_run`` marks the last of them.
    """
    paths = with_nodes(with_nodes(words, F.col("word"), "prefixes"), F.reverse("word"), "suffixes")
    size = F.length("word")

    def gap(at: Column, skipped: int) -> Column:
        ends_run = F.substring("word", at + 1, F.lit(1)) != F.substring("word", at + 2, F.lit(1))
        return F.struct(
            F.get("prefixes", at).alias("prefix"),
            F.get("suffixes", size - at - skipped).alias("suffix"),
            F.lit(skipped == 1).alias("skips"),
            ends_run.alias("ends_run"),
        )

    gaps = F.concat(
        F.transform(F.sequence(F.lit(0), size), lambda i: gap(i, 0)),
        F.transform(F.sequence(F.lit(0), size - 1), lambda i: gap(i, 1)),
    )
    return paths.select("word", "n", F.explode(gaps).alias("gap")).select("word", "n", "gap.*")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best): how many words are one letter away, and the most frequent of them.

    Words that share a pair differ in the skipped letter alone, so there are no more of them than letters.
    """
    member = F.struct((-F.col("n")).alias("rank"), "word", "skips", "ends_run")
    groups = (
        node_pairs(words).groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(member)).alias("members"))
        .where(F.size("members") > 1)
        .select("members", F.explode("members").alias("me"))
    )
    # Both skip a letter: it was replaced.  Only one does: it was inserted there.
    def is_near(other: Column) -> Column:
        me = F.col("me")
        inserted = (me["skips"] & me["ends_run"] & ~other["skips"]) | (other["skips"] & other["ends_run"] & ~me["skips"])
        return (other["word"] != me["word"]) & ((me["skips"] & other["skips"]) | inserted)

    found = groups.select(
        "me.word", (-F.col("me.rank")).alias("n"), F.filter("members", is_near).alias("near")
    ).select(
        "word", "n", F.size("near").cast("long").alias("n_near"), F.struct(F.get("near", F.lit(0))["rank"].alias("rank"), F.get("near", F.lit(0))["word"].alias("word")).alias("best")
    ).where(F.col("n_near") > 0)
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rank:bigint,word:string>").alias("best"))
    return found.unionByName(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )


def follow(links: DataFrame, work: str) -> DataFrame:
    """(word, root) from (word, root) links: each round doubles the number of links followed, until none leads on.

    Every link leads to a word several times as frequent, so there are few rounds.
    """
    links = stored(links, f"{work}/0")
    for number in range(1, 64):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            break
        joined = links.join(onward, "root", "left")
        links = stored(joined.select("word", F.coalesce("next", "root").alias("root")), f"{work}/{number}")
    return links


def spelling_variants(docs: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """All words of ``docs`` with the form that each is a variant of.

    Columns: word, form (the most frequent near word, ties to the smallest, if it is ``factor`` times as frequent;
    else null), root (the last of a chain of forms, or the word itself), n, n_near and form_n.
    """
    work = run_dir(docs.sparkSession, "spelling")
    near = near_words(stored(word_counts(docs), f"{work}/words"))
    has_form = -F.col("best.rank") >= factor * F.col("n")
    found = stored(
        near.select(
            "word",
            F.when(has_form, F.col("best.word")).alias("form"),
            "n",
            "n_near",
            F.when(has_form, -F.col("best.rank")).alias("form_n"),
        ),
        f"{work}/forms",
    )
    roots = follow(found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), f"{work}/roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
