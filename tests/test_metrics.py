"""Ranking metrics: known vectors, and agreement with Spark's RankingEvaluator."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql import functions as F

from rankkit.operators.evaluation import ranking_report, user_scores

VECTORS = [
    ([1, 2, 3, 4, 5], [1, 3, 9], 0.555556, 0.666667, 0.703918),
    ([1, 2], [2, 7, 8, 9], 0.125, 0.333333, 0.296082),
    ([1, 2, 3, 4, 5], [5], 0.2, 0.0, 0.0),
    ([1, 2, 3], [2, 2], 0.5, 0.333333, 0.630930),
    ([1, 1, 2], [1], 2.0, 0.666667, 1.630930),
    ([4, 5, 6], [1], 0.0, 0.0, 0.0),
    ([1, 2, 3], [], 0.0, 0.0, 0.0),
    ([], [1], 0.0, 0.0, 0.0),
]


def test_known_vectors(spark):
    rows = [(i, p, t) for i, (p, t, *_) in enumerate(VECTORS)]
    pairs = spark.createDataFrame(rows, "user_id long, predicted array<long>, truth array<long>")
    got = {r.user_id: r for r in user_scores(pairs, 3).collect()}
    for i, (_, _, ap, prec, ndcg) in enumerate(VECTORS):
        assert got[i].ap == pytest.approx(ap, abs=1e-6)
        assert got[i].precision_at_k == pytest.approx(prec, abs=1e-6)
        assert got[i].ndcg_at_k == pytest.approx(ndcg, abs=1e-6)


def _evaluate(df, metric, k=None):
    ev = RankingEvaluator(predictionCol="p", labelCol="t", metricName=metric)
    if k:
        ev = ev.setK(k)
    return ev.evaluate(df)


lists = st.lists(st.integers(0, 12), max_size=15)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(lists, lists), min_size=1, max_size=6), st.integers(1, 6))
def test_matches_ranking_evaluator(spark, data, k):
    rows = [(i, p, t) for i, (p, t) in enumerate(data)]
    pairs = spark.createDataFrame(rows, "user_id long, predicted array<long>, truth array<long>")
    mine = ranking_report(pairs, k).first()
    as_double = pairs.select(
        F.col("predicted").cast("array<double>").alias("p"), F.col("truth").cast("array<double>").alias("t")
    )
    assert mine.map == pytest.approx(_evaluate(as_double, "meanAveragePrecision"), abs=1e-9)
    assert mine.precision_at_k == pytest.approx(_evaluate(as_double, "precisionAtK", k), abs=1e-9)
    assert mine.ndcg_at_k == pytest.approx(_evaluate(as_double, "ndcgAtK", k), abs=1e-9)
