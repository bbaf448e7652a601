"""Approximate statistics stay inside their stated error bounds."""

import math

from pyspark.sql import functions as F

from rankkit.functions.ratings import clean_ratings
from rankkit.operators import sketches
from rankkit.schemas import RATINGS


def test_distinct_raters_within_bounds(spark, odd_dir):
    ratings = spark.read.schema(RATINGS).parquet(f"{odd_dir}/ratings.parquet")
    est = sketches.approx_distinct_raters(ratings)
    exact = ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("exact"))
    rows = est.join(exact, "movie_id", "full").collect()
    assert all(r.n_raters is not None and r.exact is not None for r in rows)
    errs = [abs(r.n_raters - r.exact) / r.exact for r in rows]
    assert max(errs) <= 0.25
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)


def test_quantiles_rank_error(spark, odd_dir):
    ratings = spark.read.schema(RATINGS).parquet(f"{odd_dir}/ratings.parquet")
    got = {r.movie_id: r for r in sketches.approx_rating_quantiles(ratings).collect()}
    values = {}
    for r in clean_ratings(ratings).collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    assert set(got) == set(values)
    for m, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.25, got[m].q25), (0.5, got[m].q50), (0.75, got[m].q75)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
