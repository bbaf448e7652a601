"""Jobs over the dumps of an earlier model run: parsing, round trips, the
ranking quality of the dumped lists, and hit and miss analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.config import new_dir
from rankkit.operators import audit, comparison, hits, list_quality, serving
from rankkit.operators import split as sp
from rankkit.operators.evaluation import pair_personalised as pair_lists
from rankkit.operators.evaluation import ranking_report as report
from rankkit.operators.evaluation import user_scores
from rankkit.operators.popularity import damped_popularity
from rankkit.plans.splitting import clean_table
from rankkit.sources import dumps
from rankkit.sources.ingest import catalogue
from rankkit.sources.tables import read_ratings, read_table

K = 100
HIT_DEPTH = 50


def factor_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_factor_lines(read_table(spark, data_dir, "factor_lines"))


def parse_factor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed vector per (side, id) from the factor dump."""
    return factor_vectors(spark, data_dir)


def skipped_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """kind, source, n_skipped: malformed lines per dump file of both dumps."""
    factor = dumps.skipped_lines(read_table(spark, data_dir, "factor_lines"), "factor")
    rec = dumps.skipped_lines(read_table(spark, data_dir, "rec_lines"), "rec")
    return factor.select(F.lit("factor").alias("kind"), "source", "n_skipped").unionByName(
        rec.select(F.lit("rec").alias("kind"), "source", "n_skipped")
    )


def parse_rec_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned rows (user_id, pos, movie_id) from the recommendation dump."""
    return dumps.parse_rec_lines(read_table(spark, data_dir, "rec_lines"))


def write_factor_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed vectors back as dump text and read them back."""
    target = new_dir(spark, "factor_text")
    dumps.write_factor_text(factor_vectors(spark, data_dir), target)
    return dumps.read_factor_text(spark, target)


def dump_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_id, predicted, truth: dumped lists of users with at least one rating
    row, truth being the set of their 3 newest rows' movies."""
    lists = dumps.parse_rec_lists(read_table(spark, data_dir, "rec_lines"))
    truth = sp.truth_lists(sp.newest_rows(read_ratings(spark, data_dir), 3), distinct=True)
    return pair_lists(truth, lists)


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's truth and dumped list as Parquet and read them back."""
    target = new_dir(spark, "predictions")
    dumps.write_predictions(dump_pairs(spark, data_dir), target)
    return dumps.read_predictions(spark, target).select("user_id", "truth", "predicted")


def pair_personalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump_pairs(spark, data_dir).select("user_id", "predicted", "truth")


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report(dump_pairs(spark, data_dir), K)


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_report(spark, data_dir).select("n_users", "map")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_report(spark, data_dir).select("n_users", "precision_at_k")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_report(spark, data_dir).select("n_users", "ndcg_at_k")


def user_ranking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_scores(dump_pairs(spark, data_dir), K).select(
        "user_id", "ap", "precision_at_k", "ndcg_at_k"
    )


def truncate_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits.truncate_recs(parse_rec_lines(spark, data_dir), HIT_DEPTH)


def hit_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits.hit_items(dump_pairs(spark, data_dir), HIT_DEPTH)


def missed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits.missed_items(dump_pairs(spark, data_dir))


def first_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return hits.first_misses(missed_items(spark, data_dir), 50)


def serve_unseen_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 unrated movies for every user: the dumped list, then popular movies."""
    return serving.unseen_lists(
        parse_rec_lines(spark, data_dir),
        read_ratings(spark, data_dir),
        damped_popularity(clean_table(spark, data_dir), 100),
        read_table(spark, data_dir, "movies"),
        K,
    )


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every row of the earlier run's validation and test splits."""
    return audit.split_audit(read_table(spark, data_dir, "split_lines"), clean_table(spark, data_dir))


def lists_vs_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dumped lists against one popular list, for light and heavy users apart."""
    lists = dumps.parse_rec_lists(read_table(spark, data_dir, "rec_lines"))
    return comparison.lists_vs_popularity(lists, read_ratings(spark, data_dir), k=K)


def list_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, concentration, novelty and diversity of the dumped lists."""
    movies = catalogue(read_table(spark, data_dir, "movies"))
    return list_quality.list_quality(parse_rec_lines(spark, data_dir), movies, read_ratings(spark, data_dir))
