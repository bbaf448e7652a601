"""Error-analysis jobs: profiles, genres, tags and word counts of hits and
misses, item and user maps, and the sampled factor vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators import diagnostics as dg
from rankkit.operators import hits
from rankkit.operators import popularity as pop
from rankkit.operators.scaling import minmax_scale
from rankkit.plans.dumps import HIT_DEPTH, dump_pairs, factor_vectors
from rankkit.sources.tables import read_ratings, read_table


def _side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return factor_vectors(spark, data_dir).where(F.col("side") == side)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.user_profiles(read_ratings(spark, data_dir))


def log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.log_activity(dg.user_profiles(read_ratings(spark, data_dir)))


def pick_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.pick_genre(read_table(spark, data_dir, "movies"))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.genre_counts(_side(spark, data_dir, "item"), read_table(spark, data_dir, "movies"))


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.distinct_genres(_side(spark, data_dir, "item"), read_table(spark, data_dir, "movies"))


def tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.tag_lists(read_table(spark, data_dir, "tags"))


def sample_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the movie vectors and a hundredth of the user vectors."""
    return dg.sample_vectors(factor_vectors(spark, data_dir))


def enrich_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.enrich_items(
        _side(spark, data_dir, "item"),
        pop.damped_popularity(read_ratings(spark, data_dir), 100),
        read_table(spark, data_dir, "movies"),
    )


def enrich_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.enrich_users(_side(spark, data_dir, "user"), dg.user_profiles(read_ratings(spark, data_dir)))


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits.hit_items(dump_pairs(spark, data_dir), HIT_DEPTH)


def item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.item_tags(_hits(spark, data_dir), read_table(spark, data_dir, "tags"))


def hit_tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.tag_terms(_hits(spark, data_dir), read_table(spark, data_dir, "tags"))


def miss_tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    misses = hits.first_misses(hits.missed_items(dump_pairs(spark, data_dir)), 50)
    return dg.tag_terms(misses, read_table(spark, data_dir, "tags"))


def item_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item vectors at (first, second) coordinate with popularity, its scaled
    form and one picked genre."""
    items = _side(spark, data_dir, "item").select(
        F.col("id").alias("movie_id"), F.col("features")[0].alias("x"), F.col("features")[1].alias("y")
    )
    popularity = pop.damped_popularity(read_ratings(spark, data_dir), 100)
    genres = dg.pick_genre(read_table(spark, data_dir, "movies"))
    placed = items.join(popularity, "movie_id", "left").join(genres, "movie_id", "left")
    return minmax_scale(placed, "popularity", "scaled").select(
        "movie_id", "x", "y", "popularity", "scaled", "genre"
    )


def user_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """User vectors at (first, second) coordinate with mean rating and log
    activity, raw and scaled over these users."""
    users = _side(spark, data_dir, "user").select(
        F.col("id").alias("user_id"), F.col("features")[0].alias("x"), F.col("features")[1].alias("y")
    )
    profiles = dg.user_profiles(read_ratings(spark, data_dir))
    stats = profiles.select("user_id", "mean_rating").join(dg.log_activity(profiles), "user_id")
    placed = users.join(stats, "user_id", "left")
    placed = minmax_scale(placed, "mean_rating", "scaled_mean")
    placed = minmax_scale(placed, "log_n", "scaled_log_n")
    return placed.select("user_id", "x", "y", "mean_rating", "log_n", "scaled_mean", "scaled_log_n")
