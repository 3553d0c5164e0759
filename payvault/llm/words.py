"""Word-level helpers for tasks that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C17
# Bytes hashed at a time; bounds the memory of the intermediate arrays.
SEGMENT = 1 << 20


class WordCache(dict):
    """``word -> bytes`` computed once per word; emptied when full, which bounds its memory."""

    def __init__(self, compute: Callable[[str], bytes], limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str) -> bytes:
        value = self.compute(word)
        if len(word) < 100:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def text_list(column: pa.Array) -> list[str]:
    """Texts of an Arrow column, null as empty."""
    return column.fill_null("").to_pylist() if column.null_count else column.to_pylist()


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts (and the last one ends); a null text is empty."""
    column = pa.array(column.cast(pa.large_string()).fill_null(""))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(column) else np.zeros(1, np.int64)


def portions(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        begins = utf8_bytes(batch["text"])[1][:-1]
        starts = np.flatnonzero(np.diff(begins // size, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable (finaliser of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class WordHasher:
    """64-bit hashes of the words of a batch, A-Z lower-cased, without a loop over texts.

    Words are the longest runs of bytes outside ``separators``.  A word's hash is a
    polynomial over its bytes, taken as the difference of two prefix sums.
    """

    def __init__(self, separators: bytes = b" \t\n\x0b\f\r"):
        letters = np.arange(256)
        letters[65:91] += 32
        self.codes = mix64(letters.astype(np.uint64) + np.uint64(1))
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.powers, self.inverse = self._powers(SEGMENT + 1)

    @staticmethod
    def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
        def series(base: int) -> np.ndarray:
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        return series(MULTIPLIER), series(pow(MULTIPLIER, -1, 1 << 64))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and how many words precede each text (and the end)."""
        inside = self.inside[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        # A text's edge bounds a word as a separator does.
        filled = np.flatnonzero(np.diff(offsets))
        begins[offsets[filled]] = inside[offsets[filled]]
        ends[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = np.empty(len(first), np.uint64)
        done = 0
        while done < len(first):
            start = first[done]
            upto = max(done + 1, int(np.searchsorted(last, start + SEGMENT, "right")))
            if last[upto - 1] - start >= len(self.powers):
                self.powers, self.inverse = self._powers(int(last[upto - 1] - start) + 1)
            span = data[start : last[upto - 1]]
            sums = np.zeros(len(span) + 1, np.uint64)
            np.cumsum(self.codes[span] * self.powers[: len(span)], out=sums[1:])
            a, b = first[done:upto] - start, last[done:upto] - start
            hashes[done:upto] = (sums[b] - sums[a]) * self.inverse[a]
            done = upto
        return mix64(hashes), np.searchsorted(first, offsets)
