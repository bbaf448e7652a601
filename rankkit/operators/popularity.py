"""The damped-popularity recommender.

popularity = sum of a movie's ratings / (their count + prior).  The prior
shrinks rarely rated movies toward zero (not toward a global mean).  The
model is the top-k list by popularity descending, ties to the lower movie_id,
and every user receives the same list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankkit.operators.evaluation import ranking_report

PRIORS = (1, 5, 10, 20, 50, 100)


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """movie_id, n_ratings (non-null ratings), total (their sum, null if none)."""
    return ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n_ratings"), F.sum("rating").alias("total")
    )


def _check_prior(prior: float) -> None:
    if prior < 0:
        raise ValueError(f"prior must be >= 0, got {prior}")


def popularity_expr(prior_col):
    return F.try_divide(F.col("total"), F.col("n_ratings") + prior_col)


def damped_popularity(ratings: DataFrame, prior: float = 100) -> DataFrame:
    _check_prior(prior)
    return item_rating_stats(ratings).select(
        "movie_id", popularity_expr(F.lit(prior)).alias("popularity")
    )


def _popularity_order():
    return [F.col("popularity").desc_nulls_last(), F.col("movie_id").asc()]


def top_by_popularity(stats: DataFrame, prior: float = 100, k: int = 100) -> DataFrame:
    """pos, movie_id, popularity: the k best movies by their ``item_rating_stats``.

    Sort and limit stay adjacent so Spark plans a TakeOrderedAndProject: each
    partition keeps its own top k and only those reach the final merge.
    """
    _check_prior(prior)
    scored = stats.select("movie_id", popularity_expr(F.lit(prior)).alias("popularity"))
    top = scored.orderBy(*_popularity_order()).limit(k)
    pos = F.row_number().over(Window.orderBy(*_popularity_order()))
    return top.select(pos.cast("int").alias("pos"), "movie_id", "popularity")


def top_popular(ratings: DataFrame, prior: float = 100, k: int = 100) -> DataFrame:
    """pos, movie_id, popularity: the k best movies of a rating table."""
    return top_by_popularity(item_rating_stats(ratings), prior, k)


def fold_list(top: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fold (pos, movie_id) rows into one ``predicted`` array in pos order."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "movie_id")))
    return top.groupBy(*by).agg(F.transform(ordered, lambda s: s["movie_id"]).alias("predicted"))


def popular_list(ratings: DataFrame, prior: float = 100, k: int = 100) -> DataFrame:
    return fold_list(top_popular(ratings, prior, k))


def pair_global(truth: DataFrame, predicted: DataFrame) -> DataFrame:
    """Give every user of ``truth`` the one list of ``predicted`` (a one-row
    table); the list travels as a scalar subquery value, not a join."""
    the_list = predicted.select("predicted").scalar()
    return truth.select("user_id", "truth", the_list.alias("predicted"))


def sweep_lists(train: DataFrame, priors: Sequence[float] = PRIORS, k: int = 100) -> DataFrame:
    """prior, predicted: the top-k list for every prior from one pass of item stats.

    Priors are exploded onto the (small) per-movie statistics and the top k
    per prior is a window with a group limit.
    """
    for p in priors:
        _check_prior(p)
    stats = item_rating_stats(train).withColumn(
        "prior", F.explode(F.array(*[F.lit(p) for p in priors]))
    )
    scored = stats.withColumn("popularity", popularity_expr(F.col("prior")))
    w = Window.partitionBy("prior").orderBy(*_popularity_order())
    top = scored.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return fold_list(top, by=["prior"])


def sweep_priors(
    train: DataFrame, truth: DataFrame, priors: Sequence[float] = PRIORS, k: int = 100
) -> DataFrame:
    """prior, n_users, map, precision_at_k, ndcg_at_k for each prior.

    All lists (#priors x k ids) ride along every truth row as one scalar
    value and are exploded per user, so the metrics are one grouped aggregate.
    """
    lists = sweep_lists(train, priors, k)
    packed = lists.agg(F.collect_list(F.struct("prior", "predicted"))).scalar()
    pairs = truth.select(
        "user_id", F.array_distinct("truth").alias("truth"), F.explode(packed).alias("_l")
    ).select("user_id", "truth", F.col("_l.prior").alias("prior"), F.col("_l.predicted").alias("predicted"))
    report = ranking_report(pairs, k, by=["prior"])
    return report.select(F.col("prior").cast("int").alias("prior"), "n_users", "map", "precision_at_k", "ndcg_at_k")


def best_trial(trials: DataFrame, metric: str, tie_cols: Sequence[str]) -> DataFrame:
    """The trial with the highest metric rounded to 12 places; ties go to the
    larger values of ``tie_cols`` in order."""
    order = [F.round(metric, 12).desc()] + [F.col(c).desc() for c in tie_cols]
    return trials.orderBy(*order).limit(1)


def best_prior(sweep: DataFrame) -> DataFrame:
    return best_trial(sweep, "map", ["prior"]).select("prior", "map")
