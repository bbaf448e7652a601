"""Lists ready to show: personal recommendations first, popular movies after,
without anything the user has rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def popularity_places(popularity: DataFrame) -> DataFrame:
    """movie_id, place: each movie's place from 1 by popularity descending, then
    movie_id ascending.

    Movies are numbered within narrow bands of popularity, and the movies of
    better bands are added, so no task sorts the whole catalogue."""
    banded = popularity.withColumn("band", F.floor(F.col("popularity") * 2000))
    before = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # ratings end at 5, so there are some 10,000 bands at most
    better = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).select(
        "band", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("better")
    )
    inside = Window.partitionBy("band").orderBy(F.col("popularity").desc(), "movie_id")
    return banded.withColumn("place", F.row_number().over(inside)).join(F.broadcast(better), "band").select(
        "movie_id", (F.col("place") + F.col("better")).alias("place")
    )


def first_free_places(taken: DataFrame, n_places: F.Column, k: int) -> DataFrame:
    """user_id, free, place: the first k places from 1 to ``n_places`` that a user
    has not taken, numbered by ``free``.

    ``taken`` holds distinct (user_id, place) rows and a row of place 0 for every
    user.  Free places are read off the gaps between taken ones, so users are
    never paired with the catalogue."""
    by_place = Window.partitionBy("user_id").orderBy("place")
    gaps = taken.select(
        "user_id",
        F.col("place").alias("low"),
        (F.col("place") - F.row_number().over(by_place) + 1).alias("free_before"),
        F.coalesce(F.lead("place").over(by_place) - 1, n_places).alias("high"),
    )
    last = F.least("high", F.col("low") + k - F.col("free_before"))
    return (
        gaps.where(last > F.col("low"))
        .select("user_id", "low", "free_before", F.explode(F.sequence(F.col("low") + 1, last)).alias("place"))
        .select("user_id", (F.col("free_before") + F.col("place") - F.col("low")).alias("free"), "place")
    )


def unseen_lists(recs: DataFrame, ratings: DataFrame, popularity: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """user_id, pos, movie_id, title, origin: up to k unrated movies for every user.

    ``recs`` (user_id, pos, movie_id) are personal entries, ``ratings`` all rating
    rows, ``popularity`` (movie_id, popularity) the movies to fill up with.  Only
    movies of the catalogue ``movies`` (movie_id, title) are listed."""
    rated = ratings.select("user_id", "movie_id").distinct()
    users = rated.select("user_id").union(recs.select("user_id")).distinct()
    open_recs = (
        recs.groupBy("user_id", "movie_id")
        .agg(F.min("pos").alias("pos"))
        .join(rated, ["user_id", "movie_id"], "left_anti")
        .join(movies.select("movie_id"), "movie_id", "left_semi")
    )
    in_order = Window.partitionBy("user_id").orderBy("pos")
    personal = open_recs.withColumn("pos", F.row_number().over(in_order)).where(F.col("pos") <= k)

    places = popularity_places(popularity.join(movies.select("movie_id"), "movie_id", "left_semi"))
    taken = (
        rated.unionByName(personal.select("user_id", "movie_id"))
        .join(places, "movie_id")
        .select("user_id", "place")
        .unionByName(users.select("user_id", F.lit(0).cast("long").alias("place")))
    )
    free = first_free_places(taken, places.agg(F.count(F.lit(1))).scalar(), k)
    popular = (
        free.join(personal.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_personal")), "user_id", "left")
        .withColumn("pos", F.col("free") + F.coalesce("n_personal", F.lit(0)))
        .where(F.col("pos") <= k)
        .join(places, "place")
    )
    both = personal.select("user_id", "pos", "movie_id", F.lit("personal").alias("origin")).unionByName(
        popular.select("user_id", "pos", "movie_id", F.lit("popular").alias("origin"))
    )
    return both.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", F.col("pos").cast("int").alias("pos"), "movie_id", "title", "origin"
    )
