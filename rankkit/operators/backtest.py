"""Replay of the popularity recommender month by month.

Each month's list is fitted on the ratings of earlier months only and scored
against what users rated in that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankkit.operators.popularity import popularity_expr


def _month(ts) -> F.Column:
    """First day of the UTC month of epoch seconds, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ts / 86_400).cast("int"))
    return F.trunc(day, "month")


def monthly_lists(ratings: DataFrame, prior: float = 100, k: int = 100) -> DataFrame:
    """month, movie_id, pos: the k most popular movies by the ratings of all
    earlier months, for each month with ratings but the first.

    ``ratings`` has a ``month`` column.  A movie's running totals change only in
    months in which it was rated; they are repeated for the months in between,
    and each task keeps only its own k best movies of a month.
    """
    by_movie = Window.partitionBy("movie_id").orderBy("month")
    totals = ratings.groupBy("movie_id", "month").agg(F.count("rating").alias("n"), F.sum("rating").alias("s"))
    until = totals.select(
        "movie_id",
        F.col("month").alias("after"),
        F.lead("month").over(by_movie).alias("last"),
        F.sum("n").over(by_movie).alias("n_ratings"),
        F.sum("s").over(by_movie).alias("total"),
    )
    # one value per calendar month of the feed
    months = ratings.agg(F.collect_set("month")).scalar()
    valid = F.filter("months", lambda m: (m > F.col("after")) & (F.col("last").isNull() | (m <= F.col("last"))))
    scored = until.withColumn("months", months).select(
        F.explode(valid).alias("month"), "movie_id", popularity_expr(F.lit(prior)).alias("popularity")
    )
    best = Window.partitionBy("month").orderBy(F.col("popularity").desc(), "movie_id")
    return scored.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k).drop("popularity")


def popularity_backtest(ratings: DataFrame, prior: float = 100, k: int = 100) -> DataFrame:
    """month, n_users, map, precision_at_k, ndcg_at_k over the clean ``ratings``.

    Every user with a row in the month is scored against the movies rated in it.
    Only their number and the places of the listed ones are needed, so no
    account's movies are collected."""
    dated = ratings.withColumn("month", _month(F.col("ts")))
    lists = monthly_lists(dated, prior, k)
    seen = dated.select("month", "user_id", "movie_id").distinct()
    users = (
        seen.join(lists, ["month", "movie_id"], "left")
        .groupBy("month", "user_id")
        .agg(F.count(F.lit(1)).alias("n_truth"), F.sort_array(F.collect_list("pos")).alias("hits"))
        .where(F.col("month") > dated.agg(F.min("month")).scalar())
    )

    def total(values: F.Column) -> F.Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def gain(place: F.Column) -> F.Column:
        return F.lit(1.0) / F.log(2.0, place + 1)

    ideal = total(F.transform(F.sequence(F.lit(1), F.least(F.lit(k), F.col("n_truth").cast("int"))), gain))
    return users.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(total(F.transform("hits", lambda p, i: (i + 1) / p)) / F.col("n_truth")).alias("map"),
        F.avg(F.size("hits") / F.lit(float(k))).alias("precision_at_k"),
        F.avg(total(F.transform("hits", gain)) / ideal).alias("ndcg_at_k"),
    )
