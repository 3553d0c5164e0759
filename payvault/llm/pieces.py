"""SentencePiece ids with the byte span of the original text that each piece covers.

A SentencePiece model first normalises a text: at each position the longest
prefix that its compiled character map knows is replaced, white space is trimmed
if the model says so, and spaces become a visible mark.  :class:`Normaliser` does
the same and records which original byte each normalised byte came from.  The
library then encodes the normalised text with its own normalisation switched
off, and the pieces' lengths, added up, lead back through that record to the
original bytes.

If no piece of the model spans a word boundary, words are encoded on their own
and remembered, which gives the same ids many times faster.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payvault.llm.files import read_file
from payvault.llm.words import WordCache, text_list
from payvault.session import use_small_batches
from payvault.sources.tables import read_table

SPACE = "▁"
MARK = SPACE.encode()
MODEL_FILE = "piece_bpe_32k.model"
# Characters of text encoded before a batch of results is handed over.
BATCH_CHARS = 2_000_000
# Words that a worker process remembers from one task to the next; more would take memory from the work that follows.
KEPT_WORDS = 50_000
PIECES_SCHEMA = "doc_id long, ids binary, starts binary, stops binary, decoded string"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """Longest-prefix replacement by a compiled map: a double-array trie and its replacement texts."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if compiled else ()
        self.texts = compiled[4 + size :]

    @staticmethod
    def _child(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest known prefix of ``data[at:]``."""
        found, node = None, self._child(self.units[0]) if self.units else 0
        for i in range(at, len(data) if self.units else at):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._child(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = self.texts[start : self.texts.index(b"\0", start)], i + 1 - at
        return found


class Normaliser:
    """What a model does to a text before splitting it, with a record of the source of every byte."""

    def __init__(self, model: bytes):
        top = list(_fields(model))
        spec = {k: v for number, part in top if number == 3 for k, v in _fields(part)}
        trainer = {k: v for number, part in top if number == 2 for k, v in _fields(part)}
        if trainer.get(24):
            raise ValueError("models that mark spaces after words are not supported")
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.trim = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        self.mark = MARK if spec.get(5, 1) else b" "
        # Then only spaces change, each into one mark.
        self.plain = not self.map.units and not self.trim and self.mark == MARK

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text and, for each of its bytes and its end, the original byte offset."""
        data = text.encode()
        out, source, at = bytearray(), [], 0

        def put(piece: bytes) -> None:
            for byte in piece:
                new = self.mark if byte == 32 else bytes((byte,))
                out.extend(new)
                source.extend([at] * len(new))

        after_space, begun = self.trim, False
        while at < len(data):
            known = self.map.longest(data, at)
            width = 1 if data[at] < 128 else 2 if data[at] < 224 else 3 if data[at] < 240 else 4
            piece, length = known or (data[at : at + width], width)
            if after_space:
                piece = piece.lstrip(b" ")
            if not begun and (piece or not self.trim):
                begun = True
                if self.prefix:
                    put(b" ")
            put(piece)
            if piece:
                after_space = self.trim and piece.endswith(b" ")
            at += length
        while self.trim and out.endswith(self.mark):
            del out[-len(self.mark) :]
            at = source[len(out)]
            del source[len(out) :]
        return out.decode(), np.array([*source, at], np.int64)


class PieceEncoder:
    """Encodes texts with begin and end ids and knows where each piece comes from."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalise = Normaliser(model)
        # Fields that are given twice count as given last: no map, no prefix, no trimming, no marks.
        bare = b"\x12\x00\x18\x00\x20\x00\x28\x00"
        self.bare = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes((len(bare),)) + bare)
        pieces = [self.bare.id_to_piece(i) for i in range(self.bare.get_piece_size())]
        byte = [self.bare.is_byte(i) for i in range(len(pieces))]
        self.sizes = np.array([1 if b else len(p.encode()) for p, b in zip(pieces, byte)], np.int64)
        self.short_sizes = np.array([1 if b else len(p.replace(SPACE, " ").encode()) for p, b in zip(pieces, byte)], np.int64)
        self.by_word = SPACE in pieces and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.unknown = self.bare.unk_id()
        self.words = WordCache(self._encode)

    def _encode(self, normalised: str) -> bytes:
        return np.array(self.bare.encode(normalised), np.uint32).tobytes()

    def _ids(self, normalised: str) -> np.ndarray:
        if not self.by_word:
            return np.frombuffer(self._encode(normalised), np.uint32)
        words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", normalised)
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and the start and stop byte of each; begin and end ids cover nothing."""
        total = len(text.encode())
        if not text:
            ids = starts = stops = np.empty(0, np.int64)
        elif self.normalise.plain and SPACE not in text:
            # Marks count as the one byte of a space, and the prefix has no source.
            prefix = self.normalise.prefix
            ids = self._ids(SPACE * prefix + text.replace(" ", SPACE))
            ends = np.cumsum(self.short_sizes[ids]) - prefix
            starts, stops = np.maximum(np.concatenate(([0], ends[:-1])), 0), ends
        else:
            normalised, source = self.normalise(text)
            ids = self._ids(normalised)
            sizes = self.sizes[ids]
            if self.unknown in ids:
                proto = self.bare.encode(normalised, out_type="immutable_proto")
                ids = np.array([p.id for p in proto.pieces], np.uint32)
                sizes = np.array([len(p.surface.encode()) for p in proto.pieces], np.int64)
            ends = np.cumsum(sizes)
            starts, stops = source[ends - sizes], source[ends]
        begin, end = self.library.bos_id(), self.library.eos_id()
        return (
            np.concatenate(([begin], ids, [end])).astype("<u4"),
            np.concatenate(([0], starts, [total])).astype("<u4"),
            np.concatenate(([0], stops, [total])).astype("<u4"),
        )

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids, byte spans and decoded text of every document.

    Reads ``doc_id`` and ``text`` of ``docs``.  ``ids``, ``starts`` and ``stops`` hold
    little-endian unsigned 32-bit integers, begin and end ids included; ``decoded``
    is what the library makes of the ids.  A null text counts as empty; repeated
    rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            rows, chars = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), text_list(batch["text"])):
                ids, starts, stops = encoder.encode(text)
                rows.append((doc_id, ids.tobytes(), starts.tobytes(), stops.tobytes(), encoder.decode(ids)))
                chars += len(text)
                if chars >= BATCH_CHARS:
                    yield _batch(rows)
                    rows, chars = [], 0
            if rows:
                yield _batch(rows)
        if len(encoder.words) > KEPT_WORDS:
            encoder.words.clear()

    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(encode, PIECES_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "ids", "starts", "stops", "decoded"]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


_ENCODERS: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, so that its words are remembered across tasks."""
    if model not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model] = PieceEncoder(model)
    return _ENCODERS[model]


def pieces_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Lengths and digests of the ids and the decoded text of all documents.

    The model defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    model = read_file(spark, model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
