"""Find benchmark passages in documents by winnowed fingerprints.

Of every window of consecutive k-grams the one with the least hash is a
fingerprint.  Two texts that share a long enough span choose the same
fingerprint inside it, so a document needs a closer look only around
fingerprints it has in common with the benchmark.  There, the hits are extended
to whole windows of words, which a join compares with those of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rankkit.llm.storage import bitmap, in_bitmap, written
from rankkit.llm.words import ALNUM, chunks, ngram_hashes, split_words, starts_inside

GRAM = 7
LOG_BITS = 26


def _fingerprints(grams: np.ndarray, window: int) -> np.ndarray:
    """Where the least k-gram of each window of k-grams lies; the first of equals."""
    if len(grams) < window:
        return np.zeros(0, np.int64)
    least, at = grams[: len(grams) - window + 1].copy(), np.arange(len(grams) - window + 1)
    for i in range(1, window):
        here = grams[i : len(grams) - window + 1 + i]
        smaller = here < least
        least[smaller] = here[smaller]
        at[smaller] = np.flatnonzero(smaller) + i
    keep = np.ones(len(at), dtype=bool)
    keep[1:] = at[1:] != at[:-1]
    return at[keep]


def _windows(benchmark: DataFrame, item_col: str, text_col: str, words: int) -> DataFrame:
    """Each item's windows: length, hash, and fingerprint hashes of the long ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            w = split_words(batch.column(text_col), ALNUM)
            owner, length, hashed, prints = [], [], [], []
            for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:])):
                size = int(min(words, b - a))
                if size == 0:
                    continue
                found = ngram_hashes(w.hash[a:b], size)
                owner += [i] * len(found)
                length += [size] * len(found)
                hashed.append(found)
                for j in range(len(found)):
                    grams = ngram_hashes(w.hash[a + j : a + j + size], GRAM)
                    prints.append(np.array([grams.min()]) .view(np.int64) if size == words else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(item_col).take(pa.array(owner, pa.int64())),
                    pa.array(length, pa.int32()),
                    pa.array(np.concatenate([np.zeros(0, np.uint64), *hashed]).view(np.int64)),
                    pa.array([None if p is None else int(p[0]) for p in prints], pa.int64()),
                ],
                names=["item", "length", "window", "print"],
            )

    kind = benchmark.schema[item_col].dataType.simpleString()
    return benchmark.select(item_col, text_col).mapInArrow(run, f"item {kind}, length int, window long, print long")


def _suspects(docs: DataFrame, id_col: str, text_col: str, words: int, prints, short: dict) -> DataFrame:
    """A row for each document: word count, and windows that may be in the benchmark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in chunks(batches, text_col):
            w = split_words(batch.column(text_col), ALNUM)
            grams = ngram_hashes(w.hash, GRAM)
            near = np.zeros(len(w.hash) + 1, dtype=np.int64)
            at = _fingerprints(grams, words - GRAM + 1)
            at = at[in_bitmap(prints.value, grams[at])]
            # A window holds the fingerprint if it starts up to this far before it.
            np.add.at(near, np.maximum(at - (words - GRAM), 0), 1)
            np.add.at(near, at + 1, -1)
            starts, lengths, hashes = [], [], []
            for size in sorted({words, *short}):
                hashed = ngram_hashes(w.hash, size)
                may = starts_inside(w.first, size)[: len(hashed)]
                may &= np.cumsum(near)[: len(hashed)] > 0 if size == words else in_bitmap(short[size].value, hashed)
                found = np.flatnonzero(may)
                starts.append(found)
                lengths.append(np.full(len(found), size))
                hashes.append(hashed[found])
            start, length, hashed = map(np.concatenate, (starts, lengths, hashes))
            order = np.argsort(start, kind="stable")
            start, length, hashed = start[order], length[order], hashed[order].view(np.int64)
            owner = np.searchsorted(w.first, start, side="right") - 1
            offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            windows = pa.StructArray.from_arrays(
                [pa.array(start - w.first[owner], pa.int32()), pa.array(length, pa.int32()), pa.array(hashed)],
                names=["start", "length", "window"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(batch.num_rows)),
                    batch.column(id_col),
                    pa.array(w.counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), windows),
                ],
                names=["row", id_col, "n_words", "suspects"],
            )
            row += batch.num_rows

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run,
        f"row long, `{id_col}` {kind}, n_words long, suspects array<struct<start: int, length: int, window: long>>",
    )


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    words: int = 13,
) -> DataFrame:
    """Which words of each document repeat a benchmark passage.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A passage is ``words`` consecutive words of an item, or a whole
    shorter item.  Returns a row for each row of ``docs``: the id, ``n_words``,
    ``spans`` (start and end of each matching run of words, in order, not
    overlapping), ``n_hit`` (words in them) and ``items`` (matching items,
    distinct, sorted as strings).  Null and empty texts have no words and no
    hits.  Rows that repeat an id are judged one by one."""
    windows = written(_windows(benchmark, item_col, text_col, words), "benchmark-windows")
    spark = docs.sparkSession
    share = lambda rows, column, bits: spark.sparkContext.broadcast(bitmap(rows, F.col(column), bits))
    prints = share(windows.where("print is not null"), "print", LOG_BITS)
    sizes = [r[0] for r in windows.where(F.col("length") < words).select("length").distinct().collect()]
    short = {size: share(windows.where(F.col("length") == size), "window", 20) for size in sizes}
    texts = written(_suspects(docs, id_col, text_col, words, prints, short), "benchmark-suspects")

    suspects = texts.select("row", F.explode("suspects").alias("s")).select("row", "s.start", "s.length", "s.window")
    hits = suspects.join(windows.select("length", "window").distinct(), ["length", "window"])
    spans = hits.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans")
    )
    items = (
        hits.select("row", "length", "window").distinct()
        .join(windows.select("length", "window", "item").distinct(), ["length", "window"])
        .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    merged = F.expr(
        """aggregate(spans, cast(array() as array<struct<start: int, end: int>>), (done, s) ->
             if(size(done) > 0 and element_at(done, -1).end >= s.start,
                concat(slice(done, 1, size(done) - 1), array(named_struct(
                  'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
                concat(done, array(s))))"""
    )
    return (
        texts.select("row", id_col, "n_words")
        .join(spans.select("row", merged.alias("spans")), "row", "left")
        .join(items, "row", "left")
        .select(
            id_col,
            "n_words",
            F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias("spans"),
            F.coalesce(F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"), F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
        )
    )
