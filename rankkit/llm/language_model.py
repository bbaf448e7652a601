"""Score texts by a bigram model held in a log-frequency Bloom filter.

Counts of words and word pairs over all training texts are put on a log scale.
An n-gram of level q enters the filter with each of the numbers 1 to q; probing
1, 2, 3 ... until one is missing gives its level back.  The filter has a fixed
number of bits for each entry, so it grows with the corpus and stays as precise.
It is cut into parts of bounded size that workers read one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, functions as F

from rankkit.llm.storage import written
from rankkit.llm.words import chunks, joined, mix, split_words

#: N-grams are dealt by their first bits to regions, each with bits of its own.
LOG_REGIONS = 12
#: With these, one of 700 n-grams that never occurred seems to have.
BITS_PER_ENTRY = 16
PROBES = 5
BASE = 1.5
PART_BYTES = 1 << 25
#: Tokens that a task looks up together, so that it seldom rereads the parts.
GROUP_TOKENS = 1_500_000
MOST_FREQUENT = 1 << 20
MERGE_AT = 3_000_000
BUILD_AT = 1_000_000
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)


def _tokens(batch: pa.RecordBatch, text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts, the token before each, and where each text begins."""
    w = split_words(batch.column(text_col))
    tokens = np.insert(w.hash, w.first[1:], END)
    first = w.first + np.arange(len(w.first))
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = START
    return tokens, before, first


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = (np.concatenate(x) for x in zip(*parts))
    distinct, inverse = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(inverse, weights=counts, minlength=len(distinct)).astype(np.int64)


def _region(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - LOG_REGIONS)).astype(np.int64)


def _gram_counts(training: DataFrame, text_col: str) -> DataFrame:
    """Counts of words (size 1) and pairs (size 2), added up within tasks.

    A row has the n-grams of a region, packed, and their counts."""

    def rows(size: int, parts: list) -> pa.RecordBatch:
        grams, counts = _summed(parts)
        region = _region(grams)
        first = np.flatnonzero(np.diff(region, prepend=-1))
        packed = ([x.tobytes() for x in np.split(values, first[1:])] for values in (grams, counts))
        return pa.RecordBatch.from_arrays(
            [pa.array(region[first], pa.int32()), pa.array(np.full(len(first), size, np.int32)), *(pa.array(x, pa.binary()) for x in packed)],
            names=["region", "size", "grams", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {1: [], 2: []}
        for batch in chunks(batches, text_col):
            tokens, before, _ = _tokens(batch, text_col)
            for size, grams in ((1, tokens), (2, joined(before, tokens))):
                held[size].append(np.unique(grams, return_counts=True))
                if sum(len(g) for g, _ in held[size]) > MERGE_AT:
                    yield rows(size, held[size])
                    held[size] = []
        for size, parts in held.items():
            if parts:
                yield rows(size, parts)

    return training.select(text_col).mapInArrow(run, "region int, size int, grams binary, counts binary")


def _bits(hashed: np.ndarray, probe: int, size: np.ndarray) -> np.ndarray:
    """The bit, of ``size`` bits, that a probe looks at."""
    step = (hashed << np.uint64(32)) | np.uint64(1)
    return (((hashed + np.uint64(probe) * step) >> np.uint64(32)) * size.astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _numbered(grams: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A hash of each n-gram with a number."""
    return mix(grams + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def region_filters(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The regions of some n-grams, and the filter of each as 64-bit words."""
    level = np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64) + 1
    number = np.arange(level.sum()) - np.repeat(np.cumsum(level) - level, level) + 1
    hashed = _numbered(np.repeat(grams, level), number)
    regions, at = np.unique(_region(grams), return_inverse=True)
    size = -(-np.bincount(at, weights=level).astype(np.int64) * BITS_PER_ENTRY // 64) * 64
    begin = np.cumsum(size) - size
    at = np.repeat(at, level)
    bits = np.zeros(size.sum(), dtype=bool)
    for probe in range(PROBES):
        bits[begin[at] + _bits(hashed, probe, size[at])] = True
    return regions, np.split(np.packbits(bits, bitorder="little").view(np.uint64), begin[1:] // 64)


def _model(training: DataFrame, text_col: str) -> DataFrame:
    """Exact counts of all words (gram, n); besides, the filter (region, bits)."""

    def rows(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        summed = {size: _summed(parts) for size, parts in held.items() if parts}
        regions, filters = region_filters(*(np.concatenate(x) for x in zip(*summed.values())))
        words, counts = summed.get(1, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        for columns in (
            [pa.array(words.view(np.int64)), pa.array(counts), pa.nulls(len(words), pa.int32()), pa.nulls(len(words), pa.binary())],
            [pa.nulls(len(regions), pa.int64())] * 2 + [pa.array(regions, pa.int32()), pa.array([f.tobytes() for f in filters], pa.binary())],
        ):
            yield pa.RecordBatch.from_arrays(columns, names=["gram", "n", "region", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {1: [], 2: []}
        waiting, last = 0, None
        for batch in batches:
            for region, size, grams, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if region != last and waiting > BUILD_AT:
                    yield from rows(held)
                    held, waiting = {1: [], 2: []}, 0
                held[size].append((np.frombuffer(grams, np.uint64), np.frombuffer(counts, np.int64)))
                waiting, last = waiting + len(grams) // 8, region
        if waiting:
            yield from rows(held)

    by_region = _gram_counts(training, text_col).repartition("region").sortWithinPartitions("region")
    return by_region.mapInArrow(run, "gram long, n long, region int, bits binary")


def _parts(filters: DataFrame) -> tuple[np.ndarray, list[Broadcast]]:
    """The filter in parts, and where each region is: part, first word, words.

    The driver holds one part at a time."""
    context = filters.sparkSession.sparkContext
    place = np.zeros((3, 1 << LOG_REGIONS), dtype=np.int64)
    parts: list[Broadcast] = []
    held: list[np.ndarray] = []
    size = 0
    for row in filters.toLocalIterator():
        bits = np.frombuffer(row["bits"], dtype=np.uint64)
        if held and (size + len(bits)) * 8 > PART_BYTES:
            parts.append(context.broadcast(np.concatenate(held)))
            held, size = [], 0
        place[:, row["region"]] = len(parts), size, len(bits)
        held.append(bits)
        size += len(bits)
    if held:
        parts.append(context.broadcast(np.concatenate(held)))
    return place, parts


def _read(part: Broadcast) -> np.ndarray:
    """A part from the worker's disk; ``value`` would keep all parts in memory."""
    return part.load_from_path(part._path) if hasattr(part, "_path") else part.value


def levels_in(place: np.ndarray, parts: list[Broadcast], grams: np.ndarray) -> np.ndarray:
    """The level of each n-gram, 0 if it is not in the filter."""
    level = np.zeros(len(grams), dtype=np.int8)
    region = _region(grams)
    part, begin, words = place
    for number, broadcast in enumerate(parts):
        left = np.flatnonzero(((part == number) & (words > 0))[region])
        table = _read(broadcast) if len(left) else None
        while len(left):
            hashed = _numbered(grams[left], level[left] + 1)
            for probe in range(PROBES):
                at = region[left]
                bit = _bits(hashed, probe, words[at] * 64)
                found = (table[begin[at] + (bit >> 6)] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1
                left, hashed = left[found], hashed[found]
            level[left] += 1
    return level


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """The most frequent words with their exact counts, at most 2**20 of them,
    and the count from which a word is among them."""
    scale = F.floor(F.log2("n") * 8)
    histogram = sorted(((r["s"], r["count"]) for r in words.groupBy(scale.alias("s")).count().collect()), reverse=True)
    least, total = float("inf"), 0
    for s, count in histogram:
        total += count
        if total > MOST_FREQUENT:
            break
        least = s
    rows = words.where(scale >= least).select("gram", "n").toArrow()
    grams, counts = rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], counts[order], least


def score_texts(
    docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text", pair_weight: float = 0.1
) -> DataFrame:
    """Log10 probability of each text under a model of the training texts.

    Tokens are words (runs of characters other than ASCII white space, A-Z
    lower-cased) and one end for each text.  A token's probability is
    ``pair_weight`` parts its share after the token before it and the rest its
    smoothed share of all tokens, both from the filter's quantised counts.
    Returns a row for each row: the id, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (exact counts of single tokens
    with add-one smoothing) and ``score``.  Null and empty texts are an end
    alone.  Rows that repeat an id are scored one by one; with no training text,
    every token is unknown."""
    spark = docs.sparkSession
    learned = written(_model(training, text_col), "lm-model")
    words = learned.where("gram is not null").select("gram", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    n, v = int(size["tokens"]), int(size["distinct"])
    ends = words.where(F.col("gram") == int(END)).select("n").first()
    starts = float(ends[0]) if ends else 1.0
    place, parts = _parts(learned.where("region is not null").select("region", "bits"))
    grams, exact, frequent_from = _frequent(words)
    model = spark.sparkContext.broadcast((place, grams, exact))

    def middle(level: np.ndarray) -> np.ndarray:
        """The count a level stands for; 0 for none."""
        low = np.ceil(BASE ** (level - 1.0) - 1e-6)
        high = np.maximum(low, np.ceil(BASE ** level.astype(float) - 1e-6) - 1)
        return np.where(level > 0, np.sqrt(low * high), 0.0)

    def levelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Chunks with the n-grams of their group and the levels of those."""
        held: list[tuple] = []
        waiting = 0

        def group() -> Iterator[tuple]:
            seen = np.unique(np.concatenate([own for *_, own in held]))
            level = levels_in(model.value[0], parts, seen)
            return ((batch, seen, level) for batch, _ in held)

        for batch in chunks(batches, text_col):
            tokens, before, _ = _tokens(batch, text_col)
            held.append((batch, np.unique(np.concatenate([tokens, joined(before, tokens)]))))
            waiting += len(tokens)
            if waiting > GROUP_TOKENS:
                yield from group()
                held, waiting = [], 0
        if held:
            yield from group()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, grams, exact = model.value
        row = TaskContext.get().partitionId() << 33
        for batch, seen, level in levelled(batches):
            tokens, before, first = _tokens(batch, text_col)
            distinct, at = np.unique(tokens, return_inverse=True)
            found = np.minimum(np.searchsorted(grams, distinct), max(len(grams) - 1, 0))
            frequent = grams[found] == distinct if len(grams) else np.zeros(len(distinct), dtype=bool)
            count = np.where(frequent, exact[found], 0) if len(grams) else np.zeros(len(distinct))
            rough = middle(level[np.searchsorted(seen, distinct)])
            single = (rough + 1) / (n + v + 1)
            at_before = np.zeros_like(at)
            at_before[1:] = at[:-1]
            context = np.where(before == START, starts, rough[at_before])
            pair = middle(level[np.searchsorted(seen, joined(before, tokens))])
            share = np.minimum(pair / np.maximum(context, 1.0), 1.0)
            score = np.log10(pair_weight * share + (1 - pair_weight) * single[at])
            rare = np.flatnonzero(~frequent[at])
            offsets = np.searchsorted(rare, first)
            add = lambda x: np.add.reduceat(x, first[:-1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(batch.num_rows)),
                    batch.column(id_col),
                    pa.array(np.diff(first), pa.int64()),
                    pa.array(add(frequent[at].astype(np.int64))),
                    pa.array(add(np.log10(count + 1.0)[at])),
                    pa.array(add(score)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[rare].view(np.int64))),
                ],
                names=["row", "id", "n_tokens", "known", "logs", "score", "rare"],
            )
            row += batch.num_rows

    kind = docs.schema[id_col].dataType.simpleString()
    texts = written(
        docs.select(id_col, text_col).mapInArrow(
            run, f"row long, id {kind}, n_tokens long, known long, logs double, score double, rare array<long>"
        ),
        "lm-texts",
    )
    rare_words = words.where(F.floor(F.log2("n") * 8) < frequent_from).select("gram", "n")
    rare = (
        texts.select("row", F.explode("rare").alias("gram"))
        .join(rare_words, "gram")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    )
    whole = F.log10(F.lit(float(n + v + 1)))
    return texts.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * whole).alias("base_score"),
        "score",
    )
