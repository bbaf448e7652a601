"""The operators applied to whole tables of a data folder.

Each job takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rankkit.llm import (
    decontamination,
    exact_dedup,
    language_id,
    language_model,
    line_quality,
    mixing,
    ngram_join,
    packing,
    substring_dedup,
    token_counts,
    url_filter,
)

#: Least score of a good document.
QUALITY_THRESHOLD = 0.7

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document's fold is the one kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(False))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by word 5-gram sets of Jaccard similarity 0.8."""
    return ngram_join.ngram_components(table(spark, data_dir, "documents"))


def contaminated(hits: DataFrame) -> DataFrame:
    """Judge documents: at least a twentieth of the words lie in benchmark passages."""
    return hits.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat 13 words in a row of a benchmark item."""
    hits = decontamination.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return contaminated(hits).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels outside the held-out quarter."""
    return table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out(F.col("doc_id"), 4))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    scores = line_quality.score_quality(docs, quality_labels(spark, data_dir))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id"), 4).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    groups = exact_dedup.exact_duplicates(table(spark, data_dir, "documents"), all_digests=True)
    return groups.withColumnRenamed("digest", "text_sha256")


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_section_tokens(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much a mix of one and a half times all words takes of each document."""
    mix = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in passages of 50 words that an earlier one holds."""
    texts = substring_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return texts.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned outside the held-out seventh."""
    docs = table(spark, data_dir, "documents")
    scores = language_model.score_texts(docs, docs.where(~held_out(F.col("doc_id"), 7)))
    return scores.withColumn("held_out", held_out(F.col("doc_id"), 7)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out quarter."""
    docs = table(spark, data_dir, "documents")
    found = language_id.identify_language(docs, docs.where(~held_out(F.col("doc_id"), 4)).select("text", "lang"))
    return found.withColumn("held_out", held_out(F.col("doc_id"), 4)).select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
