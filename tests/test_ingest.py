"""Ingest laws: clean plus quarantine covers every distinct row once, reruns
replace, keys are checked, and the current-rating table merges idempotently."""

import pytest
from pyspark.sql import functions as F

from rankkit.config import new_dir
from rankkit.schemas import MOVIES, RATINGS
from rankkit.sources import ingest as ing


def test_clean_and_quarantine_partition_distinct_rows(spark, odd_dir):
    ratings = spark.read.schema(RATINGS).parquet(f"{odd_dir}/ratings.parquet")
    target = new_dir(spark, "ingest_test")
    res = ing.ingest_ratings(ratings, target)
    ing.ingest_ratings(ratings, target)
    clean = ing.read_clean(spark, res)
    quarantine = ing.read_quarantine(spark, res).drop("reason")
    assert clean.count() + quarantine.count() == ratings.distinct().count()
    assert clean.unionByName(quarantine).exceptAll(ratings.distinct()).count() == 0


def test_movie_key_check(spark):
    dup = spark.createDataFrame([(1, "A", "Drama"), (1, "B", "Comedy")], MOVIES)
    with pytest.raises(ValueError):
        ing.check_key(dup, "movie_id")


def test_genres_round_trip(spark, odd_dir):
    movies = spark.read.schema(MOVIES).parquet(f"{odd_dir}/movies.parquet")
    back = ing.catalogue(movies).select("movie_id", F.array_join("genres", "|").alias("g"))
    joined = back.join(movies, "movie_id").where(~F.col("genres").contains("||"))
    assert joined.where(F.col("g") != F.col("genres")).count() == 0


def _rated(spark, rows):
    return spark.createDataFrame(rows, RATINGS)
