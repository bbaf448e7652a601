"""Remove long passages that an earlier document already holds.

A difference cover is a set of places modulo a period such that any shift between
two texts lines up two places of the set.  Hashes of short word windows are taken
at those places only; a passage that repeats, wherever it lies in either text,
then shares at least one such anchor.  Anchors that occur once are set aside,
and the others are extended to all full-length windows around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from rankkit.llm.storage import bitmap, in_bitmap, written
from rankkit.llm.words import Words, chunks, mix, ngram_hashes, split_words, starts_inside, utf8_bytes

#: Least difference covers: period, places.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}
LOG_BITS = 27


def cover_for(words: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of a third of a window or more."""
    period = max((p for p in COVERS if 3 * (words - p + 1) >= words), default=1)
    return period, COVERS.get(period, (0,))


def _anchors(w: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of each anchor: short windows at places of the cover."""
    period, places = cover_for(words)
    size = words - period + 1
    hashed = ngram_hashes(w.hash, size)
    place = (np.arange(len(w.hash)) - np.repeat(w.first[:-1], w.counts))[: len(hashed)] % period
    at = np.flatnonzero(np.isin(np.arange(period), places)[place] & starts_inside(w.first, size)[: len(hashed)])
    return at, hashed[at]


def _text_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col).alias("text_key")


def _anchor_hashes(docs: DataFrame, text_col: str, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            w = split_words(batch.column(text_col), lower=False)
            at, hashed = _anchors(w, words)
            once = np.ones(len(at), dtype=bool)  # an anchor counts once for each text
            owner = np.searchsorted(w.first, at, side="right")
            order = np.lexsort((hashed, owner))
            once[order[1:]] = (hashed[order[1:]] != hashed[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
            yield pa.RecordBatch.from_arrays([pa.array(hashed[once].view(np.int64))], names=["anchor"])

    return docs.select(text_col).mapInArrow(run, "anchor long")


def _anchor_filters(anchors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two filters of different hashes; few other anchors pass both."""

    @F.arrow_udf("long")
    def again(hashed: pa.Array) -> pa.Array:
        return pa.array(mix(hashed.to_numpy(zero_copy_only=False).view(np.uint64)).view(np.int64))

    anchors = written(anchors, "repeat-anchors")
    return bitmap(anchors, F.col("anchor"), LOG_BITS), bitmap(anchors.select(again("anchor").alias("anchor")), F.col("anchor"), LOG_BITS)


def _windows(docs: DataFrame, id_col: str, text_col: str, words: int, shared) -> DataFrame:
    """Texts with shared anchors, and all their windows that hold one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        slack = cover_for(words)[0] - 1
        for batch in chunks(batches, text_col):
            w = split_words(batch.column(text_col), lower=False)
            at, hashed = _anchors(w, words)
            at = at[in_bitmap(shared.value[0], hashed) & in_bitmap(shared.value[1], mix(hashed))]
            near = np.zeros(len(w.hash) + 1, dtype=np.int32)
            np.add.at(near, np.maximum(at - slack, 0), 1)
            np.add.at(near, at + 1, -1)
            hashed = ngram_hashes(w.hash, words)
            start = np.flatnonzero((np.cumsum(near)[: len(hashed)] > 0) & starts_inside(w.first, words)[: len(hashed)])
            offsets = np.searchsorted(start, w.first)
            place = start - np.repeat(w.first[:-1], np.diff(offsets))
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(batch.num_rows)),
                    batch.column(id_col),
                    batch.column("text_key"),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(place, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashed[start].view(np.int64))),
                ],
                names=["row", "id", "text_key", "start", "window"],
            )
            yield out.filter(pa.array(np.diff(offsets) > 0))
            row += batch.num_rows

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col, _text_key(id_col, text_col)).mapInArrow(
        run, f"row long, id {kind}, text_key long, start array<int>, window array<long>"
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 50) -> DataFrame:
    """Drop every word covered by a window that also starts in a text of smaller id.

    Words are runs of characters other than ASCII white space; a window is
    ``words`` of them in a row.  Windows are judged on the input, so what one
    document loses does not save another's copy.  Returns a row for each row: the
    id, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one
    space).  Null and empty texts have no words.  Rows that repeat an id do not
    count as earlier than each other, and a null id is later than none."""
    spark = docs.sparkSession
    repeated = _anchor_hashes(docs, text_col, words).groupBy("anchor").count().where("count > 1").select("anchor")
    shared = spark.sparkContext.broadcast(_anchor_filters(repeated))
    texts = written(_windows(docs, id_col, text_col, words, shared), "repeat-windows")
    windows = texts.select("row", "id", F.explode(F.arrays_zip("start", "window")).alias("w")).select(
        "row", "id", "w.start", "w.window"
    )
    first = windows.groupBy("window").agg(F.min("id").alias("first_id"))
    later = (
        windows.join(first, "window").where("id > first_id").groupBy("row").agg(F.collect_list("start").alias("starts"))
    )
    spans = written(texts.select("row", "text_key").join(later, "row").drop("row").dropDuplicates(["text_key"]), "repeat-spans")
    touched = spark.sparkContext.broadcast(bitmap(spans, F.col("text_key"), LOG_BITS))

    @F.arrow_udf("boolean")
    def may_repeat(keys: pa.Array) -> pa.Array:
        return pa.array(in_bitmap(touched.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            raw, offsets = utf8_bytes(batch.column(text_col))
            raw = raw.tobytes()
            total, removed, kept = [], [], []
            for i, starts in enumerate(batch.column("starts")):
                parts = raw[offsets[i] : offsets[i + 1]].split()
                total.append(len(parts))
                if starts.is_valid:
                    edge = np.zeros(len(parts) + 1, dtype=np.int64)
                    starts = starts.values.to_numpy()
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + words, -1)
                    stays = np.cumsum(edge)[:-1] == 0
                    parts = [parts[j] for j in np.flatnonzero(stays)]
                removed.append(total[-1] - len(parts))
                kept.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[id_col, "n_words", "n_removed", "kept_text"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(id_col, text_col, _text_key(id_col, text_col))
    # Texts without repeats are not shuffled.
    clean = keyed.where(~may_repeat("text_key")).select(id_col, text_col, F.lit(None).cast("array<int>").alias("starts"))
    repeating = keyed.where(may_repeat("text_key")).join(spans, "text_key", "left").select(id_col, text_col, "starts")
    return clean.unionByName(repeating).mapInArrow(
        cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept_text string"
    )
