"""Token ids of a corpus in compressed, checksummed blocks that decode in parallel.

Ids are entropy coded with a range asymmetric numeral system (rANS).  One static
frequency table, counted over the whole corpus, serves all blocks, so any block
can be decoded alone.  Within a block the tokens are dealt to ``LANES`` interleaved
coders whose states advance together as arrays.  Every ``CHECKPOINT_ROWS`` steps the
states and the position in the stream are stored, so a reader can also start in
the middle of a block.  A checksum guards each block.

A store is a Parquet table of blocks, written and committed by Spark: it works on
any file system, and a lost executor's blocks are simply written again.  Rows are
in document order: ``first`` counts the ids before a block within its ``part``.
"""

from __future__ import annotations

import os
import unicodedata
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payvault.llm.files import read_file
from payvault.llm.words import WordCache, text_list
from payvault.session import delete_folder, run_dir
from payvault.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Frequencies of all ids add up to 2 ** SCALE.
SCALE = 20
LANES = 4096
CHECKPOINT_ROWS = 256
# A block ends with the document that fills it.
BLOCK_TOKENS = 1 << 20

BLOCK_SCHEMA = (
    "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "lanes int, words binary, checkpoints binary, checksum long"
)


class FrequencyTable:
    """Integer frequencies of at least 1 for every id, adding up to ``2 ** SCALE``, and where each id's range starts."""

    def __init__(self, share: np.ndarray):
        self.share = share
        self.before = np.cumsum(share) - share
        self.owner = np.repeat(np.arange(len(share), dtype=np.uint32), share.astype(np.int64))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        size = len(counts)
        if not 1 < size <= 1 << (SCALE - 1):
            raise ValueError(f"a vocabulary of {size} ids does not fit the scale")
        spare = (1 << SCALE) - size
        counts = np.asarray(counts, np.float64)
        share = np.floor(counts / max(1.0, counts.sum()) * spare).astype(np.uint64) + np.uint64(1)
        share[np.argmax(share)] += np.uint64((1 << SCALE) - int(share.sum()))
        return cls(share)


LOW, WORD, SHIFT = np.uint64(1 << 32), np.uint64(32), np.uint64(SCALE)


def encode_block(tokens: np.ndarray, table: FrequencyTable) -> tuple[int, bytes, bytes]:
    """Lane count, stream of 32-bit words and checkpoints for a block of ids.

    Coding runs from the last row of lanes to the first, because a decoder takes
    back what was coded last.
    """
    lanes = int(np.clip(len(tokens) // CHECKPOINT_ROWS, 1, LANES))
    rows = -(-len(tokens) // lanes)
    grid = np.zeros(rows * lanes, np.int64)
    grid[: len(tokens)] = tokens
    share, before = table.share[grid].reshape(rows, lanes), table.before[grid].reshape(rows, lanes)
    limit = share << np.uint64(64 - SCALE)
    state = np.full(lanes, LOW, np.uint64)
    words, written, checkpoints = [], 0, []
    for row in range(rows - 1, -1, -1):
        full = np.flatnonzero(state >= limit[row])
        words.append(state[full].astype(np.uint32))
        written += len(full)
        state[full] >>= WORD
        quotient = state // share[row]
        state = (quotient << SHIFT) + (state - quotient * share[row]) + before[row]
        if row % CHECKPOINT_ROWS == 0:
            checkpoints.append(np.concatenate(([np.uint64(written)], state)))
    checkpoints.reverse()
    for checkpoint in checkpoints:
        # Words still to come at a checkpoint, as a position from the start of the stream.
        checkpoint[0] = written - int(checkpoint[0])
    words.reverse()
    return lanes, np.concatenate(words).astype("<u4").tobytes(), np.concatenate(checkpoints).astype("<u8").tobytes()


def decode_block(
    n_tokens: int, lanes: int, words: bytes, checkpoints: bytes, table: FrequencyTable, first_checkpoint: int = 0
) -> np.ndarray:
    """Ids of a block from one of its checkpoints on."""
    stream = np.frombuffer(words, "<u4").astype(np.uint64)
    entry = np.frombuffer(checkpoints, "<u8").reshape(-1, lanes + 1)[first_checkpoint]
    at, state = int(entry[0]), entry[1:].astype(np.uint64)
    start = first_checkpoint * CHECKPOINT_ROWS
    out = np.empty((-(-n_tokens // lanes) - start, lanes), np.uint32)
    mask = np.uint64((1 << SCALE) - 1)
    for row in range(len(out)):
        slot = state & mask
        tokens = table.owner[slot]
        out[row] = tokens
        state = table.share[tokens] * (state >> SHIFT) + slot - table.before[tokens]
        empty = np.flatnonzero(state < LOW)
        state[empty] = (state[empty] << WORD) | stream[at : at + len(empty)]
        at += len(empty)
    return out.reshape(-1)[: n_tokens - start * lanes]


def _byte_letters() -> list[str]:
    """The visible character that byte-level tokenizers write for each byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + others.index(b)) for b in range(256)]


class TextTokenizer:
    """Ids of whole texts by the tokenizers library, which sees each distinct word once.

    For tokenizers that put texts in lower case and split them at white space and
    between letters and other characters, like the default one.  A text's ids are
    then those of its words in turn.  Words of letters only go straight to the
    library's merging step, everything else through all of its steps.
    """

    def __init__(self, definition: str, end_id: int = END_ID):
        self.library = Tokenizer.from_str(definition)
        self.model = self.library.model
        self.size = max(self.library.get_vocab_size(with_added_tokens=True), end_id + 1)
        self.end = np.array([end_id], "<u4").tobytes()
        self.letters = dict(enumerate(_byte_letters()))
        self.words = WordCache(self._encode, limit=1_000_000)

    def _encode(self, word: str) -> bytes:
        if word.isalpha():
            lower = unicodedata.normalize("NFC", word).lower()
            # The library lower-cases a sigma alike at the end of a word and within it.
            if lower.isalpha() and "ς" not in lower:
                merged = self.model.tokenize(lower.encode().decode("latin-1").translate(self.letters))
                return np.array([t.id for t in merged], "<u4").tobytes()
        stem = word.rstrip(".,!?")
        # A dotted capital I ends in a combining dot once in lower case, which the library joins to what follows.
        if stem != word and stem[-1:].lower()[-1:].isalpha():
            return self.words[stem] + self.words[word[len(stem) :]]
        return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text and the end id."""
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))) + self.end


_TOKENIZERS: dict[str, TextTokenizer] = {}


def _tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer per worker process, so that its words are remembered across tasks."""
    if definition not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[definition] = TextTokenizer(definition)
    return _TOKENIZERS[definition]


def _tokenize(docs: DataFrame, definition: str) -> DataFrame:
    """Ids of every document in order of ``doc_id``; ``first`` counts the ids before it in its part."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, first = _tokenizer(definition), TaskContext.get().partitionId(), 0
        small = np.uint16 if tokenizer.size <= 1 << 16 else np.uint32
        for batch in batches:
            ids = [np.frombuffer(tokenizer.encode(text), "<u4").astype(small) for text in text_list(batch["text"])]
            ends = first + np.cumsum([len(i) for i in ids], dtype=np.int64)
            firsts = np.concatenate(([first], ends))[:-1]
            first = int(ends[-1]) if len(ends) else first
            parts = pa.array(np.full(len(ids), part, np.int32))
            columns = [parts, pa.array(firsts), batch["doc_id"], pa.array([i.tobytes() for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "first", "doc_id", "ids"])

    # The text's hash spreads rows that share an id and fixes their order.
    keys = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(tokenize, "part int, first long, doc_id long, ids binary")


def _count_tokens(tokenized: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in the corpus: one number per entry of the vocabulary."""
    small = np.uint16 if size <= 1 << 16 else np.uint32

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), small), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids])], names=["id", "n"])

    rows = tokenized.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_tokens(docs: DataFrame, path: str, definition: str) -> FrequencyTable:
    """Tokenize ``docs`` and write their ids to ``path`` in ascending order of ``doc_id``.

    Null ids come first and a null text counts as empty: it has only the end id.
    Returns the frequency table, which readers need.  The texts are tokenized
    once; their plain ids stand in a folder beside ``path`` until the blocks are
    written.
    """
    spark = docs.sparkSession
    plain = f"{path}-{uuid.uuid4().hex}"
    _tokenize(docs, definition).write.option("compression", "zstd").parquet(plain)
    tokenized = spark.read.schema("part int, first long, doc_id long, ids binary").parquet(plain)
    size = TextTokenizer(definition).size
    table = FrequencyTable.from_counts(_count_tokens(tokenized, size))
    small, share = np.uint16 if size <= 1 << 16 else np.uint32, table.share

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = FrequencyTable(share)
        rows, tokens = [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(r["ids"] for r in rows), small)
            lanes, words, checkpoints = encode_block(ids, own)
            block = {
                "part": rows[0]["part"], "first": rows[0]["first"], "n_tokens": len(ids), "doc_ids": [r["doc_id"] for r in rows],
                "lengths": [len(r["ids"]) // small().itemsize for r in rows], "lanes": lanes, "words": words,
                "checkpoints": checkpoints, "checksum": zlib.crc32(checkpoints, zlib.crc32(words)),
            }
            return pa.RecordBatch.from_pylist([block], schema=BLOCK_ARROW)

        for batch in batches:
            for row in batch.to_pylist():
                # A task may read pieces of several files; a block only holds documents that follow each other.
                follows = rows and (row["part"], row["first"]) == (rows[0]["part"], rows[0]["first"] + tokens)
                if rows and (not follows or tokens >= BLOCK_TOKENS):
                    yield packed()
                    rows, tokens = [], 0
                rows.append(row)
                tokens += len(row["ids"]) // small().itemsize
        if rows:
            yield packed()

    tokenized.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)
    delete_folder(spark, plain)
    return table


BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("lanes", pa.int32()),
        ("words", pa.binary()), ("checkpoints", pa.binary()), ("checksum", pa.int64()),
    ]
)


def read_tokens(spark: SparkSession, path: str, table: FrequencyTable) -> DataFrame:
    """``(doc_id, start, ids)`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit integers.  A damaged block raises an error.
    """
    share = table.share

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = FrequencyTable(share)
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["checkpoints"], zlib.crc32(row["words"])) != row["checksum"]:
                    raise ValueError(f"the block at {row['first']} of part {row['part']} is damaged")
                ids = decode_block(row["n_tokens"], row["lanes"], row["words"], row["checkpoints"], own).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["before"] + row["first"] + starts),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per part: the window is as small as the list of files.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(offsets), "part").mapInArrow(decode, "doc_id long, start long, ids binary")


def token_store_job(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of all documents, read them back, and return place, number and checksum per document.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    definition = read_file(spark, path).decode()
    store = run_dir(spark, "token_store")
    table = write_tokens(read_table(spark, data_dir, "documents"), store, definition)
    return read_tokens(spark, store, table).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
