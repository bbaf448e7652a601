"""Pack tokenised documents into training sequences with minimum bin slack.

Documents are cut into windows of full capacity and one shorter rest each.  How many
rests there are of each length is all that packing needs to know: for each sequence,
a subset-sum over a bitset finds the multiset of lengths that fills it closest to
capacity, and one solution serves as many sequences as the counts allow.  Rests that
fill no sequence exactly are laid end to end and cut at the sequences' borders.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rankkit.llm.numbering import numbered
from rankkit.llm.storage import written
from rankkit.llm.words import chunks, utf8_bytes

#: Distinct words whose tokens a task remembers.
KNOWN_WORDS = 500_000
CHUNK_BYTES = 8_000_000

_B = np.arange(256)
_UPPER = (_B >= 0x41) & (_B <= 0x5A)
_LOWER = np.where(_UPPER, _B + 32, _B).astype(np.uint8)
_SPACE, _LETTER, _SIGN, _DIGIT, _OTHER = range(5)
_KIND = np.select(
    [(_B == 0x20) | ((_B >= 0x09) & (_B <= 0x0D)), _UPPER | ((_B >= 0x61) & (_B <= 0x7A)), (_B >= 0x30) & (_B <= 0x39), (_B > 0x20) & (_B < 0x7F) & (_B != 0x27)],
    [_SPACE, _LETTER, _DIGIT, _SIGN],
    _OTHER,
).astype(np.uint8)
#: Whether a word begins between two bytes of these kinds.  Apostrophes and all but
#: ASCII may belong to either side, so the tokenizer splits there itself.
_BEGINS = np.zeros((5, 5), dtype=bool)
_BEGINS[_SPACE, 1:] = True
for _a in (_LETTER, _SIGN, _DIGIT):
    for _b in (_LETTER, _SIGN, _DIGIT):
        _BEGINS[_a, _b] = _a != _b or _a == _DIGIT


class WordTokenizer:
    """Encodes texts by their distinct words.

    For vocabularies that ignore white space and case and never join letters, digits
    and signs: the tokens of a text are then those of its words in a row."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if w.isascii() and w.isalpha()]
        other = [w for w in words if not (w.isascii() and w.isalpha())]
        found = [[t.id for t in self.tokenizer.model.tokenize(w)] for w in plain]
        found += [e.ids for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.known.update(zip(plain + other, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], dtype=np.uint32)])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        data, offsets = utf8_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        kind, data = _KIND[data], _LOWER[data]
        begins = np.append(True, _BEGINS[kind[:-1], kind[1:]])
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        start = np.flatnonzero(begins)
        borders = pa.py_buffer(np.append(start, len(data)))
        words = pa.LargeStringArray.from_buffers(len(start), borders, pa.py_buffer(data)).dictionary_encode()
        distinct = [w.rstrip(" \t\n\v\f\r") for w in words.dictionary.to_pylist()]
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        if new := [w for w in dict.fromkeys(distinct) if w not in self.known]:
            self._learn(new)
        at = np.array([self.known[w] for w in distinct])[words.indices.to_numpy()]
        size = self.first[at + 1] - self.first[at]
        end = np.cumsum(size)
        ids = self.ids[np.arange(end[-1]) + np.repeat(self.first[at] - (end - size), size)]
        return ids, np.append(0, end)[np.searchsorted(start, offsets)]


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths, with their numbers, that with the longest one fill a window
    closest to capacity.  ``counts`` says how many there are of each length."""
    longest = max(counts)
    reached, steps = 1 << longest, []
    within = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length] - (length == longest), (capacity - longest) // length), 1
        while left > 0 and not reached >> capacity:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << length * take) & within
            left, take = left - take, take * 2
    total, used = reached.bit_length() - 1, {longest: 1}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


class Plan:
    """Where the pieces of each length go, as a table of ranges of their numbers."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        counts, self.capacity = dict(counts), capacity
        given = dict.fromkeys(counts, 0)
        ranges, loose, sequence = [], [], 0
        while counts:
            used = fill_window(counts, capacity)
            if sum(length * n for length, n in used.items()) < capacity:
                longest = max(counts)
                loose.append((longest, counts.pop(longest)))
                continue
            times, offset = min(counts[length] // n for length, n in used.items()), 0
            for length, n in used.items():
                ranges.append((length, given[length], n, sequence, offset))
                given[length] += times * n
                offset += length * n
                counts[length] -= times * n
                if not counts[length]:
                    del counts[length]
            sequence += times
        self.first_loose, end = sequence, 0
        for length, n in loose:
            ranges.append((length, given[length], 0, -1, end))
            end += length * n
        # What is left after the last full sequence goes to sequences of powers of two.
        rest = end % capacity
        tail = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
        self.tail = end - rest + np.cumsum([0, *tail])
        self.ranges = np.array(sorted(ranges), dtype=np.int64).reshape(-1, 5)

    def place(self, length: np.ndarray, number: np.ndarray) -> list[np.ndarray]:
        """Places of pieces, given their lengths and numbers among equals: (piece,
        start in the piece, length, sequence, offset there)."""
        keys = self.ranges[:, 0] << 48 | self.ranges[:, 1]
        _, first, each, sequence, offset = self.ranges[np.searchsorted(keys, length << 48 | number, side="right") - 1].T
        nth, piece = number - first, np.arange(len(length))
        fits = each > 0
        turn, slot = np.divmod(nth, np.maximum(each, 1))
        found = [np.stack([piece, 0 * piece, length, sequence + turn, offset + slot * length])[:, fits]]
        piece, length, at = piece[~fits], length[~fits], (offset + nth * length)[~fits]
        start = np.zeros_like(at)
        while len(piece):
            full = at < self.tail[0]
            part = np.searchsorted(self.tail, at, side="right") - 1
            window = np.where(full, at // self.capacity, self.tail[0] // self.capacity + part)
            opened = np.where(full, at - at % self.capacity, self.tail[part])
            closed = np.where(full, opened + self.capacity, self.tail[np.minimum(part + 1, len(self.tail) - 1)])
            size = np.minimum(length - start, closed - at)
            found.append(np.stack([piece, start, size, self.first_loose + window, at - opened]))
            more = start + size < length
            piece, length, at, start = piece[more], length[more], (at + size)[more], (start + size)[more]
        return list(np.concatenate(found, axis=1))


def _windows(
    docs: DataFrame, id_col: str, text_col: str, vocabulary: str, end_id: int, capacity: int, stored: str
) -> DataFrame:
    """The documents' ids as numbers of type ``stored``, cut at multiples of the capacity."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["id", "start", "length", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(shared.value)
        for batch in chunks(batches, "text", CHUNK_BYTES):
            ids, first = tokenizer.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], end_id)
            first = first + np.arange(len(first))
            tokens = np.diff(first)
            n = -(-tokens // capacity)
            doc = np.repeat(np.arange(len(n)), n)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * capacity
            length = np.minimum(tokens[doc] - start, capacity)
            # Windows lie in a row, so their borders cut the bytes of all ids.
            ids = ids.astype(stored)
            borders = np.append(0, np.cumsum(length)) * ids.itemsize
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(doc), [None, pa.py_buffer(borders), pa.py_buffer(ids)]
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]), packed], names=names
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, start long, length long, doc_tokens long, ids binary"
    )


def _placed(pieces: DataFrame, plan: Plan) -> DataFrame:
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, *rest = shared.value.place(batch.column("length").to_numpy(), batch.column("pos").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("piece").take(pa.array(at)), *map(pa.array, rest)],
                names=["piece", "cut", "size", "sequence_id", "offset"],
            )

    return pieces.select("piece", "length", "pos").mapInArrow(
        run, "piece long, cut long, size long, sequence_id long, offset long"
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    ``vocabulary`` is a file of the ``tokenizers`` library that the driver reads, by
    default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR; see ``WordTokenizer``
    for the kind it takes.  Strings of special tokens in a text are ordinary text.
    ``end_id`` ends every document.

    Returns a row for each piece: the id, ``start`` (tokens of its document before
    it), ``length``, ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  All sequences are full but the last few,
    whose sizes are powers of two.  Documents are cut where they exceed the capacity,
    and a few more where no set of lengths fills a sequence.  Null and empty texts
    are an end token alone.  Rows that repeat an id are packed one by one; other
    columns are not read.  An empty table has no pieces."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    ids = max(end_id + 1, WordTokenizer(content).tokenizer.get_vocab_size())
    stored = "<u2" if ids <= 1 << 16 else "<u4"
    windows = _windows(docs, id_col, text_col, content, end_id, capacity, stored)
    windows = written(windows.withColumn("piece", F.monotonically_increasing_id()), "pack-windows")
    counts = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    places = _placed(numbered(windows.select("length", "piece"), "length", ["piece"]), Plan(counts, capacity))
    found = windows.join(places, "piece")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [
                np.frombuffer(raw, dtype=stored)[a : a + n].astype("<u4").tobytes()
                for raw, a, n in zip(batch.column("ids").to_pylist(), batch.column("cut").to_numpy(), batch.column("size").to_numpy())
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(ids, pa.binary()), *batch.columns[5:]],
                names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return found.select(
        "id", (F.col("start") + F.col("cut")).alias("start"), "size", "ids", "cut", "doc_tokens", "sequence_id", "offset"
    ).mapInArrow(
        cut, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
