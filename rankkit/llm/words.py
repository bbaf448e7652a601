"""Vectorised words and n-grams of Arrow text columns.

A word is a run of bytes of one class; as every byte of a non-ASCII character
is above 0x7F, byte classes are enough to split UTF-8 text exactly.  Words and
n-grams are named by 64-bit hashes that depend on their bytes alone, so they
agree between tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_BYTES = np.arange(256)
#: Every character but ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits and every non-ASCII character.
ALNUM = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits of the result depend on all of x."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PLACE = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _places(n: int) -> np.ndarray:
    """A fixed odd multiplier for each byte position in a word."""
    global _PLACE
    if n > len(_PLACE):
        size = 1 << int(n - 1).bit_length()
        _PLACE = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return _PLACE


@dataclass
class Words:
    """Words of some texts, in order: hash, byte range and text number of each."""

    data: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    """Index of each text's first word, then the number of words."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    lo, hi = (int(offsets[0]), int(offsets[-1])) if len(column) else (0, 0)
    raw = np.frombuffer(data, dtype=np.uint8)[lo:hi] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - lo


def split_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """All words of a string array."""
    data, offsets = utf8_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    if not len(start):
        return Words(data, np.zeros(0, np.uint64), start, end, np.zeros(len(column) + 1, np.int64))
    length = end - start
    where = np.flatnonzero(inside)
    first_byte = np.cumsum(length) - length
    place = np.arange(len(where)) - np.repeat(first_byte, length)
    value = _places(int(length.max()))[place]
    value *= data[where].astype(np.uint64) + np.uint64(1)
    hashed = mix(np.add.reduceat(value, first_byte))
    return Words(data, hashed, start, end, np.searchsorted(start, offsets))


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two hashed parts in order."""
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + (b ^ np.uint64(0xD1B54A32D192ED03)) * np.uint64(0xA24BAED4963EE407))


def ngram_hashes(word_hash: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each word on; len(word_hash) - n + 1 values.

    Runs over text borders too: callers keep the n-grams that lie in one text.
    """
    if len(word_hash) < n:
        return np.zeros(0, np.uint64)
    power, size, out, done = word_hash, 1, None, 0
    while True:
        if n & size:
            out = power if out is None else joined(out[: len(power) - done], power[done:])
            done += size
        if done == n:
            return out[: len(word_hash) - n + 1]
        power = joined(power[:-size], power[size:])
        size *= 2


def starts_inside(first: np.ndarray, n: int) -> np.ndarray:
    """Which words begin an n-gram that ends in the same text."""
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(first[-1])
    return left >= n


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text each, so
    that working memory follows the longest text and not the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
            yield batch.slice(row, to - row)
            row = to
