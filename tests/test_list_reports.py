"""Split audit and list reports on small tables with odd rows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from rankkit.operators.comparison import lists_vs_popularity
from rankkit.operators.list_quality import list_distances, list_quality, mean_distances
from rankkit.schemas import RATINGS


def test_list_comparison_by_activity(spark):
    # User 1 has 12 ratings, user 2 one, user 3 no list and user 4 no ratings.
    ratings = [(1, m, 3.0, m) for m in range(1, 13)] + [(2, 9, 5.0, 1), (3, 9, 5.0, 1), (3, 8, 1.0, 1)]
    lists = spark.createDataFrame([(1, [12, 11, 10]), (2, [1]), (4, [1])], "user_id long, predicted array<long>")
    rows = lists_vs_popularity(lists, spark.createDataFrame(ratings, RATINGS)).collect()
    found = {r["min_rows"]: r for r in rows}
    assert {k: r["n_users"] for k, r in found.items()} == {0: 2, 1: 1, 10: 1}
    assert found[10]["map_personal"] == pytest.approx(1.0) and found[10]["map_popular"] == 0.0
    assert found[1]["map_popular"] == pytest.approx(1.0) and found[1]["std_error"] is None
    assert (found[0]["n_better"], found[0]["n_worse"]) == (1, 1)


def test_genre_distances():
    drama, both, none = np.array([1]), np.array([1, 2]), np.array([], dtype=np.int64)
    assert mean_distances([drama, both, none, none], [1, 2, 3, 9]) == pytest.approx(
        [None, 0.5, (0.5 + 1 + 1) / 3, (0.5 + 4) / 6]
    )
    assert mean_distances([], [5]) == [None]


def test_distances_of_many_lists_need_little_memory():
    lists = [[[j % 5, 7] for j in range(200)]] * 1000
    batch = pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.list_(pa.int64())))], names=["genres"])
    tracemalloc.start()
    found = next(list_distances(iter([batch]), [2, 200]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column(0).to_pylist() == [pytest.approx([2 / 3, 160 / 199 * 2 / 3])] * 1000
    assert peak < 8 << 20  # an object for each entry would take more than 20 MB


def test_quality_of_even_and_empty_lists(spark):
    movies = spark.createDataFrame([(m, ["Drama"]) for m in range(4)], "movie_id long, genres array<string>")
    ratings = spark.createDataFrame([(1, 0, 3.0, 1), (2, 0, 3.0, 1), (2, 1, None, 1)], RATINGS)
    schema = "user_id long, pos int, movie_id long"
    # Movie 0 is repeated, movie 99 is not in the catalogue.
    entries = spark.createDataFrame([(1, 1, 99), (1, 2, 0), (1, 3, 0), (1, 4, 1), (2, 1, 2), (2, 2, 3)], schema)
    rows = {r["k"]: r for r in list_quality(entries, movies, ratings, depths=(1, 2)).collect()}
    assert (rows[1]["n_lists"], rows[1]["coverage"], rows[1]["novelty"], rows[1]["diversity"]) == (2, 0.5, 0.0, None)
    assert (rows[2]["coverage"], rows[2]["gini"], rows[2]["novelty"], rows[2]["diversity"]) == (1.0, 0.0, 0.5, 0.0)
    assert rows[1]["gini"] == pytest.approx(0.5)
    assert list_quality(spark.createDataFrame([], schema), movies, ratings).isEmpty()
