"""Tables that a stream writes one folder a batch, and their compaction.

A stream writes ``<sink>/batch=<id>``.  Compaction copies finished batches into
few large files under ``<sink>.merged/<first>-<last>``, named by the batches they
hold.  Readers take the widest finished folders and the batches after them, so each
batch counts once, whether a compaction is running, was stopped or is done.
Nothing is deleted; ``superseded`` lists what readers no longer use.

The newest batch stays as it is: only the start of the next one shows that the
stream won't write it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankkit.config import finished_children, folder_bytes

FILE_BYTES = 128 << 20


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """Write each batch to its own folder; a repeated batch replaces its folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    return write


def _merged(spark: SparkSession, sink: str) -> list[tuple[int, int]]:
    """First and last batch of the merged folders that readers use, in order."""
    last_from: dict[int, int] = {}
    for name in finished_children(spark, f"{sink}.merged"):
        first, last = map(int, name.split("-"))
        last_from[first] = max(last, last_from.get(first, -1))
    used, begin = [], 0
    while begin in last_from:
        used.append((begin, last_from[begin]))
        begin = last_from[begin] + 1
    return used


def _batches(spark: SparkSession, sink: str) -> list[int]:
    return [int(n[6:]) for n in finished_children(spark, sink) if n.startswith("batch=")]


def _folder(sink: str, first: int, last: int) -> str:
    return f"{sink}.merged/{first:012d}-{last:012d}"


def _read(spark: SparkSession, sink: str, merged: list[tuple[int, int]], batches: list[int]) -> DataFrame:
    parts = []
    if merged:
        parts.append(spark.read.parquet(*(_folder(sink, *m) for m in merged)))
    if batches:
        rows = spark.read.option("basePath", sink).parquet(*(f"{sink}/batch={b:012d}" for b in batches))
        parts.append(rows.withColumn("batch", F.col("batch").cast("long")))
    if not parts:
        raise FileNotFoundError(f"no finished batch in {sink}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of all finished batches, with the number of their ``batch``."""
    merged = _merged(spark, sink)
    begin = merged[-1][1] + 1 if merged else 0
    return _read(spark, sink, merged, [b for b in _batches(spark, sink) if b >= begin])


def read_earlier(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    """Rows of the finished batches before ``batch_id``, or None when there is none."""
    merged = _merged(spark, sink)
    begin = merged[-1][1] + 1 if merged else 0
    batches = [b for b in _batches(spark, sink) if begin <= b < batch_id]
    return _read(spark, sink, merged, batches).drop("batch") if merged or batches else None


def unseen_rows(batch: DataFrame, batch_id: int, sinks: list[str], keys: list[str], by: str) -> DataFrame:
    """The distinct rows of a batch that no earlier batch wrote to one of ``sinks``.

    The written tables are the memory of the stream, so its state needs no room of its
    own, and a batch that is repeated finds the same rows.  Equal rows have equal ``by``
    (a time, say), so only the earlier rows in the batch's range of it are read."""
    seen = [e for sink in sinks if (e := read_earlier(batch.sparkSession, sink, batch_id)) is not None]
    if not seen:
        return batch.dropDuplicates(keys)
    low, high = batch.agg(F.min(by), F.max(by)).first()
    # One grouping finds repeats in the batch and in all sinks, without sorting either side.
    rows = batch.withColumn("_seen", F.lit(False))
    for earlier in seen:
        near = earlier.where(F.col(by).isNull() | F.col(by).between(low, high))
        rows = rows.unionByName(near.select(*keys, F.lit(True).alias("_seen")), allowMissingColumns=True)
    others = [F.first(c).alias(c) for c in batch.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max("_seen").alias("_seen"), *others).where("not _seen").select(*batch.columns)


def newest_by_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the greatest batch that has each key."""
    newest = F.max("batch").over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).drop("_newest")


def compact(
    spark: SparkSession, sink: str, keep: Callable[[DataFrame], DataFrame] | None = None, file_bytes: int = FILE_BYTES
) -> str | None:
    """Merge the finished batches since the last compaction; returns the new folder.

    Earlier merged folders up to twice as large as what follows are merged along, so
    their number stays logarithmic in the data and a row is seldom copied.
    ``keep`` may drop rows that later ones replace.  One compaction runs at a time;
    streams and readers go on meanwhile."""
    merged = _merged(spark, sink)
    first = merged[-1][1] + 1 if merged else 0
    there = set(_batches(spark, sink))
    last = first
    while last + 1 in there and last in there:
        last += 1
    new = list(range(first, last))
    if not new:
        return None
    size = sum(folder_bytes(spark, f"{sink}/batch={b:012d}") for b in new)
    along: list[tuple[int, int]] = []
    while merged and (earlier := folder_bytes(spark, _folder(sink, *merged[-1]))) <= 2 * size:
        along.insert(0, merged.pop())
        size += earlier
    rows = _read(spark, sink, along, new)
    target = _folder(sink, along[0][0] if along else first, new[-1])
    (keep(rows) if keep else rows).coalesce(-(-size // file_bytes)).write.mode("overwrite").parquet(target)
    return target


def superseded(spark: SparkSession, sink: str) -> list[str]:
    """Folders that new readers don't use, for a clean-up once old readers are done."""
    merged = _merged(spark, sink)
    used = {_folder(sink, *m) for m in merged}
    last = merged[-1][1] if merged else -1
    names = (f"{sink}.merged/{n}" for n in finished_children(spark, f"{sink}.merged"))
    return [n for n in names if n not in used] + [f"{sink}/batch={b:012d}" for b in _batches(spark, sink) if b <= last]
