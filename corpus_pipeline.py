"""Turn raw documents into a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with their own columns; the last also says how often the mix repeats each one.
``run`` applies all stages to ``<data_dir>/documents.parquet``.

Null texts count as empty.  Rows that repeat an id and a text are one document: all
stages treat them alike, and exact dedup leaves one.  Empty tables stay empty.  Further
columns are kept; only one named ``copies`` gives way to the last stage's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rankkit.llm import decontamination, exact_dedup, jobs, line_quality, mixing, ngram_join
from rankkit.llm.storage import written

#: Names a row while a stage works; documents have no such column.
KEY = "corpus_pipeline_row_key"


def _key(docs: DataFrame) -> Column:
    """Id and text name a row even where ids repeat."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    """What the operators read, with the row's key in place of its id."""
    return docs.select(_key(docs).alias("row_key"), "text", "source")


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    kept = kept.select(F.col("row_key").alias(KEY)).distinct()
    return docs.withColumn(KEY, _key(docs)).join(kept, KEY, "left_semi").drop(KEY)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the line model, learned from the labels, finds good."""
    model = line_quality.learn_quality(docs, jobs.quality_labels(spark, data_dir))
    return docs.where(line_quality.quality_of(F.col("text"), model) >= jobs.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the greatest id of each group of equal texts."""
    kept = written(exact_dedup.exact_duplicates(_keyed(docs), "row_key").where("kept").select("row_key"), "kept-texts")
    once = _only(docs, kept)
    if kept.groupBy("row_key").count().where("count > 1").isEmpty():
        return once
    return once.dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the least id of each group of linked texts."""
    return _only(docs, ngram_join.ngram_components(_keyed(docs), "row_key").where("row_key = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words in benchmark passages."""
    hits = decontamination.benchmark_hits(_keyed(docs), jobs.table(spark, data_dir, "benchmark"), "row_key")
    return _only(docs, jobs.contaminated(hits).where("not contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the mix takes, with the number of ``copies``."""
    mix = mixing.mix_sources(_keyed(docs), "row_key").where("copies > 0")
    mix = mix.select(F.col("row_key").alias(KEY), "copies").dropDuplicates([KEY])
    docs = docs.drop("copies")
    return docs.withColumn(KEY, _key(docs)).join(mix, KEY).drop(KEY)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages; each one's result is written before the next begins."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
