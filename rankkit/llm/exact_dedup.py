"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by the hash of a short prefix, and only
groups that still hold several texts are told apart by a hash of the full text.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rankkit.llm.storage import written

#: Bits of the filter that tells a scan which texts to hash in full.
LOG_BITS = 22

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # For ASCII text, lower() does the same and is much faster.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_digest(text: Column) -> Column:
    """SHA-256 of the lower-cased text in UTF-8, in lower-case hex."""
    return F.sha2(ascii_lower(text).cast("binary"), 256)


def _bit(group: Column) -> Column:
    return F.shiftrightunsigned(group, 64 - LOG_BITS)


def _filter_of(groups: DataFrame) -> Column:
    """A filter (array of 64-bit words) that passes all hashes in column ``group``."""
    bit = _bit(F.col("group"))
    members = groups.select(
        F.shiftright(bit, 6).alias("word"), F.expr("1L").alias("one"), (bit % 64).cast("int").alias("place")
    ).select("word", F.expr("shiftleft(one, place)").alias("bits"))
    empty = groups.sparkSession.range(1 << (LOG_BITS - 6)).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = members.unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")).select("words.bits").scalar()


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 64, all_digests: bool = False
) -> DataFrame:
    """Group texts that are equal after lower-casing A-Z.

    Lengths and prefix hashes alone are grouped first.  A filter of the groups that
    still hold several texts goes back to the scan, which hashes only those texts in
    full; texts are never shuffled.

    Returns a row for each row: the id, ``keep_id`` (the greatest id of its
    group), ``group_size``, ``kept`` and ``digest``.  Most texts that their length or
    prefix sets apart have no digest unless ``all_digests`` asks for it.  Null
    texts equal empty ones.  Rows that share both id and text are one row
    repeated: they get the same answer.  A null id is kept only in a group
    without other ids.  Other columns are not read."""
    text = F.col(text_col)
    length = F.coalesce(F.octet_length(text), F.lit(0))
    start = F.xxhash64(length, ascii_lower(F.substring(text, 1, prefix)))
    lengths = docs.groupBy(length.alias("bytes"), start.alias("group")).count()
    several = written(lengths.where("count > 1").select("group"), "dedup-open")
    # Shifting by a column is a matter of SQL alone.
    scan = docs.select(F.col(id_col).alias("id"), text.alias("text"), _bit(start).alias("bit"), _filter_of(several).alias("words"))
    scan = scan.withColumn("open", F.expr("shiftright(words[cast(shiftright(bit, 6) as int)], cast(bit % 64 as int)) & 1L = 1L"))
    hashed = F.lit(True) if all_digests else F.col("open")
    full = written(scan.select("id", "open", F.when(hashed, text_digest(F.col("text"))).alias("digest")), "dedup-digests")
    # Written apart from the rows, so that a join with one large group can be split.
    groups = written(
        full.where("open").groupBy("digest").agg(F.max("id").alias("greatest"), F.count("*").alias("texts")).where("texts > 1"),
        "dedup-groups",
    )
    keep = F.when(F.col("texts") > 1, F.col("greatest")).otherwise(F.col("id"))
    return full.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("texts", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "digest",
    )
