"""Popularity-recommender jobs: statistics, lists, the prior sweep and the
tuned baseline report on the gated split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.operators import backtest
from rankkit.operators import popularity as pop
from rankkit.operators import split as sp
from rankkit.operators.evaluation import ranking_report
from rankkit.operators.scaling import minmax_scale
from rankkit.plans.splitting import clean_table, written_split
from rankkit.sources.splits import read_split
from rankkit.sources.tables import read_ratings

PRIOR = 100
K = 100


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.item_rating_stats(read_ratings(spark, data_dir))


def damped_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.damped_popularity(read_ratings(spark, data_dir), PRIOR)


def top_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.top_popular(read_ratings(spark, data_dir), PRIOR, K)


def popular_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.popular_list(read_ratings(spark, data_dir), PRIOR, K)


def pair_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's 3 newest movies paired with the global top-100 list."""
    ratings = read_ratings(spark, data_dir)
    truth = sp.truth_lists(sp.newest_rows(ratings, 3))
    return pop.pair_global(truth, pop.popular_list(ratings, PRIOR, K))


def scaled_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return minmax_scale(pop.damped_popularity(read_ratings(spark, data_dir), PRIOR), "popularity", "scaled")


def _split_parts(spark: SparkSession, path: str):
    split = read_split(spark, path)
    train = split.where(F.col("split") == "train")
    def truth(which: str) -> DataFrame:
        return sp.truth_lists(split.where(F.col("split") == which), distinct=True)
    return train, truth


def sweep_from_split(spark: SparkSession, path: str) -> DataFrame:
    train, truth = _split_parts(spark, path)
    return pop.sweep_priors(train, truth("validation"), pop.PRIORS, K)


def sweep_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MAP, precision@100 and NDCG@100 per prior on the gated split."""
    return sweep_from_split(spark, written_split(spark, data_dir, "full"))


def best_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.best_prior(sweep_priors(spark, data_dir))


def baseline_from_split(spark: SparkSession, path: str) -> DataFrame:
    """Pick the prior on validation, fit on train, report on test (one row)."""
    train, truth = _split_parts(spark, path)
    sweep = pop.sweep_priors(train, truth("validation"), pop.PRIORS, K)
    chosen = int(pop.best_prior(sweep).first()["prior"])
    pairs = pop.pair_global(truth("test"), pop.popular_list(train, chosen, K))
    return ranking_report(pairs, K).select(
        F.lit(chosen).cast("int").alias("best_prior"), "n_users", "map", "precision_at_k", "ndcg_at_k"
    )


def popularity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_from_split(spark, written_split(spark, data_dir, "full"))


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the popularity list, fitted on earlier ratings, would have done each month."""
    return backtest.popularity_backtest(clean_table(spark, data_dir), PRIOR, K)
