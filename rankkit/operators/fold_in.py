"""Vectors for users a factor model was not trained on.

A user's vector x solves ``(sum of y y' + reg n I) x = sum of r y`` over the n
movies they rated, y being a movie's vector and r its rating: the step by which
alternating least squares fits a user while the movie vectors stand still.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VECTOR = "user_id long, features array<double>"


def _solve_groups(reg: float):
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        y = np.vstack(rows["features"].to_numpy())
        r, n = rows["rating"].to_numpy(np.float64), len(rows)
        if n < y.shape[1]:
            # the same solution through the smaller system of n equations
            x = y.T @ np.linalg.solve(y @ y.T + reg * n * np.eye(n), r)
        else:
            x = np.linalg.solve(y.T @ y + reg * n * np.eye(y.shape[1]), y.T @ r)
        return pd.DataFrame({"user_id": rows["user_id"].iloc[:1], "features": [x]})

    return solve


def _sums(rows: pd.DataFrame) -> pd.DataFrame:
    """One part's share of the equations, a row for each."""
    y = np.vstack(rows["features"].to_numpy())
    left, right = y.T @ y, y.T @ rows["rating"].to_numpy(np.float64)
    d = len(right)
    cells = np.hstack([left, right[:, None]]).ravel()
    return pd.DataFrame({"user_id": rows["user_id"].iloc[0], "cell": np.arange(d * (d + 1)), "value": cells})


def _solve_sums(reg: float):
    def solve(batches):
        for rows in batches:
            found = []
            for n, cells in zip(rows["n"], rows["cells"]):
                d = int(np.sqrt(len(cells)))
                system = np.asarray(cells, dtype=np.float64).reshape(d, d + 1)
                found.append(np.linalg.solve(system[:, :d] + reg * n * np.eye(d), system[:, d]))
            yield pd.DataFrame({"user_id": rows["user_id"], "features": found})

    return solve


def fold_in_users(ratings: DataFrame, items: DataFrame, reg: float = 0.001, part_rows: int = 8192) -> DataFrame:
    """id, features: a vector for each user of ``ratings`` (user_id, movie_id,
    rating; one row per user and movie) who rated a movie of ``items`` (id, features).

    The equations of a user with more than ``part_rows`` such ratings are summed
    in parts, so that no task holds all rows of a heavy account."""
    known = ratings.join(items.select(F.col("id").alias("movie_id")), "movie_id", "left_semi")
    sizes = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    rows = known.join(sizes, "user_id").join(items.withColumnRenamed("id", "movie_id"), "movie_id")
    light = rows.where(F.col("n") <= part_rows).select("user_id", "rating", "features")
    solved = light.groupBy("user_id").applyInPandas(_solve_groups(reg), _VECTOR)

    part = F.pmod(F.xxhash64("movie_id"), F.ceil(F.col("n") / part_rows))
    heavy = rows.where(F.col("n") > part_rows).select("user_id", "rating", "features", part.alias("part"))
    sums = heavy.groupBy("user_id", "part").applyInPandas(_sums, "user_id long, cell int, value double")
    whole = (
        sums.groupBy("user_id", "cell")
        .agg(F.sum("value").alias("value"))
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("cell", "value"))).alias("cells"))
        .join(sizes, "user_id")
        .select("user_id", "n", F.col("cells.value").alias("cells"))
    )
    return solved.unionByName(whole.mapInPandas(_solve_sums(reg), _VECTOR)).withColumnRenamed("user_id", "id")
