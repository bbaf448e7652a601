"""Approximate per-movie statistics with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.functions.ratings import clean_ratings


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """movie_id, n_raters: HyperLogLog++ estimate of distinct users per movie.

    Sketches merge map-side, so a movie rated by everyone costs one small
    register array per task instead of a distinct-set shuffle.  At rsd 0.02
    the standard error is 2%, and small counts are counted exactly by the
    sparse representation.
    """
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_raters")
    )


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """movie_id, q25, q50, q75 of clean distinct ratings.

    ``percentile_approx`` keeps a mergeable quantile summary per movie with
    rank error at most n / accuracy, and is exact while a movie's summary
    still holds every value.
    """
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        clean_ratings(ratings)
        .groupBy("movie_id")
        .agg(q.alias("_q"))
        .select("movie_id", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )
