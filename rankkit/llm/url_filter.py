"""Judge URLs by listed hosts and paths.

A blocked Bloom filter of the list's keys rules out most URLs in place.  Its
possible hits go on to an exact hash join with the list, which removes the false
ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rankkit.llm.exact_dedup import ascii_lower

LOG_BLOCKS = 16
PROBES = 6


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty if the URL is null or has no ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _places(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 512-bit block of each key, and its bits there as 8 words of 64."""
    block = (hashed >> np.uint64(64 - LOG_BLOCKS)).astype(np.int64)
    bits = np.zeros((len(hashed), 8), dtype=np.uint64)
    for probe in range(PROBES):
        at = (hashed >> np.uint64(9 * probe % 48)) & np.uint64(511)
        np.bitwise_or.at(bits, (np.arange(len(hashed)), (at >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (at & np.uint64(63)))
    return block, bits


def _bloom(keys: DataFrame) -> np.ndarray:
    """The filter of a column ``hash``: 4 MB whatever the length of the list."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << LOG_BLOCKS, 8), dtype=np.uint64)
        for batch in batches:
            block, bits = _places(batch.column("hash").to_numpy(zero_copy_only=False).view(np.uint64))
            np.bitwise_or.at(table, block, bits)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(table[used, i].view(np.int64)) for i in range(8))],
            names=["block", *(f"w{i}" for i in range(8))],
        )

    parts = keys.select("hash").mapInArrow(build, "block long, " + ", ".join(f"w{i} long" for i in range(8)))
    rows = parts.groupBy("block").agg(*(F.expr(f"bit_or(w{i})").alias(f"w{i}") for i in range(8))).toArrow()
    table = np.zeros((1 << LOG_BLOCKS, 8), dtype=np.uint64)
    for i in range(8):
        table[rows["block"].to_numpy(), i] = rows[f"w{i}"].to_numpy().view(np.uint64)
    return table


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Find the rule that decides each URL.

    ``rules`` has ``host``, ``path`` (from its slash on) and ``verdict``.  A rule
    fits its host and all subdomains if the URL's path starts with the rule's;
    the longest fitting rule wins, and of equally long ones the first in order of
    text.  Returns a row for each row: the id, ``host``, ``path``, ``rule`` (host
    and path as one text, null if none fits) and ``verdict`` (``default`` if none
    fits).  A null URL and one without ``://`` have an empty host and path."""
    spark = pages.sparkSession
    listed = rules.select("host", "path", "verdict", F.xxhash64("host", "path").alias("hash"))
    bloom = spark.sparkContext.broadcast(_bloom(listed))
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]

    @F.pandas_udf("array<boolean>")
    def possible(hashes: pd.Series) -> pd.Series:
        flat = np.concatenate([np.zeros(0, np.int64), *hashes]).astype(np.int64).view(np.uint64)
        block, bits = _places(flat)
        hit = ((bloom.value[block] & bits) == bits).all(axis=1)
        return pd.Series(np.split(hit, np.cumsum([len(h) for h in hashes])[:-1]) if len(hashes) else [])

    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, sorted(lengths))) if lengths else F.expr("cast(array() as array<int>)"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.struct(h.alias("host"), F.substring(F.col("path"), F.lit(1), n).alias("path")))))
    distinct = urls.groupBy("host", "path").count().select("host", "path", keys.alias("keys"))
    hits = (
        distinct.withColumn("hit", possible(F.transform("keys", lambda k: F.xxhash64(k["host"], k["path"]))))
        .select("host", "path", F.explode(F.arrays_zip("keys", "hit")).alias("k"))
        .where("k.hit")
        .select("host", "path", F.col("k.keys.host").alias("rule_host"), F.col("k.keys.path").alias("rule_path"))
    )
    exact = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    decided = (
        hits.join(exact, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.length(rule)).alias("size"), rule.alias("rule"), "verdict")).alias("best"))
    )
    return urls.join(decided, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
