"""Vectors of new users equal the solution of their normal equations."""

import numpy as np
import pytest

from rankkit.operators.fold_in import fold_in_users
from rankkit.plans.embeddings import recommend_new_users


@pytest.mark.parametrize("part_rows", [5, 8192])
def test_vectors_solve_the_normal_equations(spark, part_rows):
    rng = np.random.default_rng(3)
    vectors = {m: rng.normal(size=4) for m in range(12)}
    rated = {7: range(12), 8: [0, 3], 9: [40], 10: [1, 2, 3, 4, 5]}
    rows = [(u, m, float(1 + (u * m) % 5)) for u, movies in rated.items() for m in movies]
    items = spark.createDataFrame([(m, v.tolist()) for m, v in vectors.items()], "id long, features array<double>")
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    found = {r["id"]: np.array(r["features"]) for r in fold_in_users(ratings, items, 0.001, part_rows).collect()}
    assert set(found) == {7, 8, 10}
    for user, x in found.items():
        mine = [(vectors[m], r) for u, m, r in rows if u == user and m in vectors]
        left = sum(np.outer(y, y) for y, _ in mine) + 0.001 * len(mine) * np.eye(4)
        assert np.allclose(left @ x, sum(r * y for y, r in mine))


def test_lists_are_ordered_and_for_new_users_only(spark, small_dir):
    lists = recommend_new_users(spark, small_dir).toPandas().sort_values(["user_id", "pos"])
    assert len(lists) and not lists.duplicated(["user_id", "pos"]).any()
    for _, one in lists.groupby("user_id"):
        assert one["pos"].tolist() == list(range(1, len(one) + 1))
        assert one["score"].is_monotonic_decreasing
