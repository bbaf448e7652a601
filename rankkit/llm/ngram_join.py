"""Similarity join on word n-gram sets by vertical partitioning.

All n-grams have one global order, rare ones first.  Two sets of Jaccard
similarity ``t`` or more share an n-gram among the first ``1 - t`` of each, so
only those heads are compared to find candidates.  For each candidate pair, the
order is cut into fragments: overlaps are counted within each fragment and the
partial counts are summed.

Families of near copies are not expanded into all pairs.  Each shared n-gram
first links its texts to the most typical of them.  After that, only texts of
different components can add a link that matters, and a bound from the places
of the shared n-gram in both orders rules out nearly all of those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rankkit.llm.components import connected_components
from rankkit.llm.storage import bitmap, in_bitmap, written
from rankkit.llm.words import Words, chunks, mix, ngram_hashes, split_words

LOG_COUNTERS = 22
COUNTER_BLOCK = 1 << 16
LOG_SHARED_BITS = 27
LOG_SIGNATURE_BITS = 24
FRAGMENTS = 8
#: Keys that a task gathers before it sends them.
PACKED_KEYS = 4_000_000


def _ngram_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams, sorted; a shorter text is one n-gram."""
    grams = ngram_hashes(words.hash, n)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n:
            yield np.unique(grams[a : b - n + 1])
        else:
            yield ngram_hashes(words.hash[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)


def _signature(grams: np.ndarray) -> int:
    return int((mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))).astype(np.int64)) if len(grams) else 0


def _counter(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - LOG_COUNTERS)


def _profile(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """Per text its set's size and signature; besides, n-gram counts in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << LOG_COUNTERS, dtype=np.uint32)
        for batch in chunks(batches, text_col):
            sets = list(_ngram_sets(split_words(batch.column(text_col)), n))
            np.add.at(counts, _counter(np.concatenate(sets)), np.uint32(1))
            none = [None] * len(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(id_col),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_signature(s) for s in sets], pa.int64()),
                    pa.array(none, pa.int32()),
                    pa.array(none, pa.binary()),
                ],
                names=[id_col, "n", "sig", "block", "counts"],
            )
        blocks = [(i, b) for i, b in enumerate(counts.reshape(-1, COUNTER_BLOCK)) if b.any()]
        yield pa.RecordBatch.from_arrays(
            [
                pa.nulls(len(blocks), batch_type),
                pa.nulls(len(blocks), pa.int64()),
                pa.nulls(len(blocks), pa.int64()),
                pa.array([i for i, _ in blocks], pa.int32()),
                pa.array([b.astype(np.uint16 if b.max() < 65536 else np.uint32).tobytes() for _, b in blocks], pa.binary()),
            ],
            names=[id_col, "n", "sig", "block", "counts"],
        )

    batch_type = to_arrow_type(docs.schema[id_col].dataType)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n long, sig long, block int, counts binary"
    )


def _rarity(profile: DataFrame) -> np.ndarray:
    """A table of fixed size that places each n-gram in the global order.

    N-grams are counted over all texts, those of one counter together.  Counts
    are kept on a log scale in 16 bits; they set the order and so the speed,
    never the result."""

    def add(key, group):
        total = np.zeros(COUNTER_BLOCK, dtype=np.int64)
        for raw in group["counts"]:
            total += np.frombuffer(raw, dtype=np.uint16 if len(raw) == 2 * COUNTER_BLOCK else np.uint32)
        level = np.log2(1.0 + total) * 1000
        return pd.DataFrame({"block": [key[0]], "levels": [level.astype(np.uint16).tobytes()]})

    levels = np.zeros(1 << LOG_COUNTERS, dtype=np.uint16)
    rows = profile.where("block is not null").groupBy("block").applyInPandas(add, "block int, levels binary")
    for row in rows.collect():
        at = row["block"] * COUNTER_BLOCK
        levels[at : at + COUNTER_BLOCK] = np.frombuffer(row["levels"], dtype=np.uint16)
    return levels


def _least_overlap(n, percent: int):
    """How many n-grams of a set of n any similar set shares with it."""
    return -(-percent * n // 100)


def _ordered(grams: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A set in global order, and the rarity of its n-grams."""
    level = levels[_counter(grams)]
    order = np.lexsort((grams, level))
    return grams[order], level[order]


def _head_keys(ordered: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that similar sets share, and the places of their n-grams.

    A key is an n-gram with a class of set sizes.  Similar sets are of one class
    or of neighbouring ones, so each set also uses the class above its own, with
    the shorter head that partners of that size leave."""
    n, ratio = len(ordered), 100 / percent
    own = int(math.log(n) / math.log(ratio) + 1e-9) if percent < 100 else n
    larger = max(n, int(ratio ** (own + 1) * (1 - 1e-9))) if percent < 100 else 2 * n
    keys, places = [], []
    for size_class, overlap in (
        (own, _least_overlap(n, percent)),
        (own + 1, -(-percent * (n + larger) // (100 + percent))),
    ):
        head = max(n - overlap + 1, 0)
        keys.append(mix(ordered[:head] + np.uint64(size_class) * np.uint64(0x9E3779B97F4A7C15)))
        places.append(np.arange(head))
    return np.concatenate(keys), np.concatenate(places)


def _packed(keys: np.ndarray) -> pa.RecordBatch:
    """Keys by bucket: their first 32 bits, of which the bucket holds the first 12.

    A key that occurs more often than twice is kept twice."""
    short = np.sort(keys >> np.uint64(32)).astype(np.uint32)
    keep = np.ones(len(short), dtype=bool)
    keep[2:] = short[2:] != short[:-2]
    short = short[keep]
    bucket = short >> np.uint32(20)
    first = np.flatnonzero(np.diff(bucket, prepend=np.uint32(1 << 31)))
    rest = (short & np.uint32(0xFFFFF)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[first].astype(np.int32)), pa.array([part.tobytes() for part in np.split(rest, first[1:])] if len(first) else [], pa.binary())],
        names=["bucket", "keys"],
    )


def _repeats(key: tuple[Any, ...], groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The part of a filter with the keys that occur twice in a bucket.

    Working memory is a fixed table, however many keys the bucket has."""
    seen, twice = np.zeros(1 << 20, dtype=bool), np.zeros(1 << 20, dtype=bool)
    for group in groups:
        for raw in group["keys"]:
            part = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.uint32)
            keys = part[:, 0] | part[:, 1] << np.uint32(8) | part[:, 2] << np.uint32(16)
            twice[keys[seen[keys]]] = True
            twice[keys[1:][keys[1:] == keys[:-1]]] = True
            seen[keys] = True
    bits = twice.reshape(1 << (LOG_SHARED_BITS - 12), -1).any(axis=1)
    yield pd.DataFrame({"bucket": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def _shared_keys(docs: DataFrame, text_col: str, n: int, percent: int, levels) -> np.ndarray:
    """A filter, for ``in_bitmap``, of the keys that heads of several sets hold."""

    def run(batches):
        seen: set[int] = set()
        waiting, size = [], 0
        for batch in chunks(batches, text_col):
            for grams in _ngram_sets(split_words(batch.column(text_col)), n):
                if len(grams) and (sig := _signature(grams)) not in seen:
                    seen.add(sig)
                    waiting.append(_head_keys(_ordered(grams, levels.value)[0], percent)[0])
                    size += len(waiting[-1])
            if size > PACKED_KEYS:
                yield _packed(np.concatenate(waiting))
                waiting, size = [], 0
        if waiting:
            yield _packed(np.concatenate(waiting))

    packed = docs.select(text_col).mapInArrow(run, "bucket int, keys binary")
    table = np.zeros(1 << (LOG_SHARED_BITS - 6), dtype=np.uint64)
    words = len(table) >> 12
    for row in packed.groupBy("bucket").applyInPandas(_repeats, "bucket int, bits binary").collect():
        table[row["bucket"] * words : (row["bucket"] + 1) * words] = np.frombuffer(row["bits"], dtype=np.uint64)
    return table


def _posts(docs: DataFrame, text_col: str, n: int, percent: int, levels, shared) -> DataFrame:
    """Shared n-grams in the heads of distinct sets, with their places there.

    ``typical`` is higher the more common a set's n-grams are."""

    def run(batches):
        seen: set[int] = set()
        for batch in chunks(batches, text_col):
            rows = []
            for grams in _ngram_sets(split_words(batch.column(text_col)), n):
                if not len(grams) or (sig := _signature(grams)) in seen:
                    continue
                seen.add(sig)
                ordered, level = _ordered(grams, levels.value)
                keys, places = _head_keys(ordered, percent)
                found = in_bitmap(shared.value, keys)
                rows.append((sig, len(grams), int(level.mean()), places[found], keys[found].view(np.int64)))
            count = [len(r[3]) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array(np.repeat(np.array([r[i] for r in rows], dtype=t), count)) for i, t in enumerate((np.int64, np.int64, np.int32))),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *(r[3] for r in rows)]), pa.int64()),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *(r[4] for r in rows)])),
                ],
                names=["sig", "n", "typical", "place", "gram"],
            )

    return docs.select(text_col).mapInArrow(run, "sig long, n long, typical int, place long, gram long")


def _fragments(
    docs: DataFrame, id_col: str, text_col: str, n: int, levels, pairs: DataFrame, owners: DataFrame
) -> DataFrame:
    """The sets that occur in pairs (a, b), cut into fragments of the global order.

    Of equal sets, only the one of the row that ``owners`` (sig, owner) names is sent."""
    cuts = np.quantile(levels.value[levels.value > 0] if levels.value.any() else [0], np.arange(1, FRAGMENTS) / FRAGMENTS)
    members = owners.join(pairs.select(F.explode(F.array("a", "b")).alias("sig")), "sig", "left_semi")
    member = F.col("sig").bitwiseXOR(F.col("owner"))
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(members, member, LOG_SIGNATURE_BITS))

    def run(batches):
        seen: set[int] = set()
        for batch in chunks(batches, "text"):
            rows = []
            owners = batch.column("owner").to_numpy()
            for owner, grams in zip(owners, _ngram_sets(split_words(batch.column("text")), n)):
                if not len(grams) or (sig := _signature(grams)) in seen:
                    continue
                if in_bitmap(wanted.value, np.array([sig ^ int(owner)]).view(np.uint64))[0]:
                    seen.add(sig)
                    ordered, level = _ordered(grams, levels.value)
                    parts = np.split(ordered.view(np.int64), np.searchsorted(level, cuts))
                    rows += [{"sig": sig, "n": len(grams), "fragment": i, "grams": part} for i, part in enumerate(parts) if len(part)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("sig", pa.int64()), ("n", pa.int64()), ("fragment", pa.int32()), ("grams", pa.list_(pa.int64()))])
    rows = docs.select(F.col(text_col).alias("text"), F.xxhash64(id_col).alias("owner"))
    return written(rows.mapInArrow(run, "sig long, n long, fragment int, grams array<long>"), "ngram-fragments")


def _may_link(n_a: Column, place_a: Column, n_b: Column, place_b: Column, percent: int) -> Column:
    """Whether sets whose first shared n-gram has these places can be similar."""
    return F.least(n_a - place_a, n_b - place_b) * (100 + percent) >= (n_a + n_b) * percent


def _overlaps(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with their sets' sizes and ``excess``: how far the overlap is
    above the least that links them, in units of 1 / (100 + percent) n-grams.

    Overlaps are counted fragment by fragment and summed.  A set that came twice
    gives equal parts, which count once."""
    left = fragments.select(F.col("sig").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("grams").alias("grams_a"))
    right = fragments.select(F.col("sig").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("grams").alias("grams_b"))
    overlap = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["part"])
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", "fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("part"))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.collect_set(F.struct("fragment", "part")).alias("parts"))
        .select("a", "b", "n_a", "n_b", (overlap * (100 + percent) - (F.col("n_a") + F.col("n_b")) * percent).alias("excess"))
    )


def ngram_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts linked by a Jaccard similarity of their word n-gram sets.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Texts link at ``percent`` or more.  Returns a row for each row:
    the id, ``n_shingles`` (size of the set) and ``component_id`` (least id that
    links reach, its own included).  A null, empty or blank text has an empty set
    and only itself; a text of fewer than n words is one n-gram.  Rows that
    repeat an id or a text each come back.  Other columns are not read."""
    spark = docs.sparkSession
    profile = written(_profile(docs, id_col, text_col, n), "ngram-profile")
    levels = spark.sparkContext.broadcast(_rarity(profile))
    shared = spark.sparkContext.broadcast(_shared_keys(docs, text_col, n, percent, levels))
    posts = written(_posts(docs, text_col, n, percent, levels, shared), "ngram-heads")

    texts = profile.where("block is null")
    owners = texts.where("n > 0").groupBy("sig").agg(F.min(F.xxhash64(id_col)).alias("owner"))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "ngram-pairs")
        fragments = _fragments(docs, id_col, text_col, n, levels, pairs, owners)
        return written(_overlaps(pairs, fragments, percent).where("excess >= 0").select("a", "b"), "ngram-links")

    same_gram = Window.partitionBy("gram")
    hub = F.max(F.struct("typical", "sig", "n", "place")).over(same_gram)
    near_hub = (
        posts.withColumn("hub", hub)
        .where((F.col("sig") != F.col("hub.sig")) & _may_link(F.col("n"), F.col("place"), F.col("hub.n"), F.col("hub.place"), percent))
        .select(F.least("sig", "hub.sig").alias("a"), F.greatest("sig", "hub.sig").alias("b"))
        .distinct()
    )
    # Every link to a hub must count here: a text left out would meet all others of its family below.
    links = linked(near_hub)
    roots = connected_components(links)

    # Only n-grams that texts of different components share can add a link.
    rooted_posts = posts.join(roots, posts["sig"] == roots["node"], "left").select(
        "gram", "sig", "n", "place", F.coalesce("root", "sig").alias("root")
    )
    posts = written(
        rooted_posts.withColumn("low", F.min("root").over(same_gram)).withColumn("high", F.max("root").over(same_gram))
        .where("low < high").drop("low", "high"),
        "ngram-open-posts",
    )
    # Texts of one length that hold the n-gram at one place are judged together.
    kinds = posts.groupBy("gram", "n", "place").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    other = kinds.select("gram", *(F.col(c).alias(f"{c}_b") for c in ("n", "place", "low", "high")))
    open_kinds = (
        kinds.join(other, "gram")
        .where(_may_link(F.col("n"), F.col("place"), F.col("n_b"), F.col("place_b"), percent))
        .where((F.least("low", "low_b") != F.greatest("high", "high_b")))
        .select("gram", "n", "place", "n_b", "place_b")
    )
    across = (
        open_kinds.join(posts, ["gram", "n", "place"])
        .join(posts.select("gram", *(F.col(c).alias(f"{c}_b") for c in ("sig", "n", "place", "root"))), ["gram", "n_b", "place_b"])
        .where("root < root_b")
        .select(F.least("sig", "sig_b").alias("a"), F.greatest("sig", "sig_b").alias("b"))
        .distinct()
    )
    roots = connected_components(links.unionByName(linked(across)))

    least = texts.where("n > 0").groupBy("sig").agg(F.min(id_col).alias("least"))
    rooted = least.join(roots, least["sig"] == roots["node"], "left").select(
        "sig", "least", F.coalesce("root", "sig").alias("root")
    )
    component = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select(
        "sig", "component_id"
    )
    return texts.join(component, "sig", "left").select(
        id_col,
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col(id_col)).alias("component_id"),
    )
