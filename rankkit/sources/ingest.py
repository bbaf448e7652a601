"""Ingest of the raw feeds into clean tables plus a quarantine of rejected rows.

Each ingest writes with ``overwrite`` so that running it again on the same
input replaces the table instead of doubling it, and every distinct input row
lands exactly once, either in the clean table or in the quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankkit.config import path_exists
from rankkit.functions.ratings import rejection_reason


def rating_quarantine(ratings: DataFrame) -> DataFrame:
    """Distinct rejected rating rows with the first reason that applies."""
    return (
        ratings.distinct()
        .withColumn("reason", rejection_reason(F.col("rating"), F.col("ts")))
        .where(F.col("reason").isNotNull())
    )


@dataclass
class IngestResult:
    clean_path: str
    quarantine_path: str
    schema: T.StructType | None = None


def _write_by_status(tagged: DataFrame, target: str) -> IngestResult:
    """One write of rows tagged with ``reason`` (null when clean), partitioned
    into ``status=clean`` and ``status=quarantine``; a rerun replaces both."""
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(target)
    base = target.rstrip("/")
    return IngestResult(f"{base}/status=clean", f"{base}/status=quarantine", tagged.schema)


def _read_part(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """A status folder, or an empty table when that status had no rows."""
    if path_exists(spark, path) or schema is None:
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def read_clean(spark: SparkSession, result: IngestResult) -> DataFrame:
    """The clean table of an ingest (without the quarantine's reason column)."""
    return _read_part(spark, result.clean_path, result.schema).drop("reason")


def read_quarantine(spark: SparkSession, result: IngestResult) -> DataFrame:
    return _read_part(spark, result.quarantine_path, result.schema)


def ingest_ratings(ratings: DataFrame, target: str) -> IngestResult:
    """Write distinct clean rows and the quarantine in one pass.

    The input is deduplicated once, each distinct row gets its rejection
    reason (null when clean), and a single write partitioned by status lays
    down both tables, so the feed is read and shuffled once.
    """
    tagged = ratings.distinct().withColumn(
        "reason", rejection_reason(F.col("rating"), F.col("ts"))
    )
    return _write_by_status(tagged, target)


def catalogue(movies: DataFrame) -> DataFrame:
    """The catalogue with genres split on '|' into a list, empty pieces dropped."""
    pieces = F.split(F.col("genres"), r"\|")
    return movies.select(
        "movie_id",
        "title",
        F.filter(pieces, lambda g: F.length(g) > 0).alias("genres"),
    )


def check_key(df: DataFrame, key: str) -> None:
    """Raise when the key column holds a null or a repeated value."""
    bad = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col(key).isNull() | (F.col("n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"{key} must be present and unique; offending value {bad[0][key]!r}")


def ingest_movies(movies: DataFrame, path: str) -> str:
    """Check the catalogue key and write it with genres as a list."""
    check_key(movies, "movie_id")
    catalogue(movies).write.mode("overwrite").parquet(path)
    return path


# Characters with the Unicode White_Space property.
WHITE_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def tag_rejection_reason(tag: F.Column, known_movie: F.Column) -> F.Column:
    """empty_tag for null or all-white-space tags, unknown_movie for orphans."""
    blank = tag.isNull() | ~tag.rlike(f"[^{WHITE_SPACE}]")
    return F.when(blank, F.lit("empty_tag")).when(~known_movie, F.lit("unknown_movie"))


def tag_quarantine_split(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct tag rows with ``reason`` (null when usable).

    The catalogue side is reduced to its keys and joined left; the tag feed is
    far smaller than ratings, and popular movies spread their many tags over
    AQE's skew-split join tasks.
    """
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    return (
        tags.distinct()
        .join(known, "movie_id", "left")
        .withColumn(
            "reason",
            tag_rejection_reason(F.col("tag"), F.coalesce(F.col("_known"), F.lit(False))),
        )
        .select("user_id", "movie_id", "tag", "ts", "reason")
    )


def clean_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    return (
        tag_quarantine_split(tags, movies)
        .where(F.col("reason").isNull())
        .drop("reason")
    )


def ingest_tags(tags: DataFrame, movies: DataFrame, target: str) -> IngestResult:
    """Write usable tags and the quarantine in one pass, partitioned by status."""
    return _write_by_status(tag_quarantine_split(tags, movies), target)
