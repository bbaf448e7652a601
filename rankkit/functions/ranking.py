"""Per-user ranking metrics as column expressions over array columns.

For one user let P be the predicted list (best first) and T the set of
relevant items, and rel(i) = 1 when P[i] is in T, counting from 1:

* AP = sum over every i of rel(i) * (hits in P[1..i]) / i, divided by |T|;
  it is not cut at k.
* precision@k = hits in P[1..k] / k, dividing by k even when P is shorter.
* NDCG@k = sum over i <= min(k, |P|) of rel(i) / log2(i + 1), divided by the
  sum over i <= min(k, |T|) of 1 / log2(i + 1).

An empty P or T scores 0.  Repeated entries of P each count, so AP and NDCG
can exceed 1 for lists with repeats.  These are the definitions of Spark's
``RankingMetrics``; here they run as JVM higher-order functions, one row per
user, with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _guard(predicted: Column, truth: Column, value: Column) -> Column:
    # Most lists hit nothing, which shows without going through their entries one by one.
    ok = (F.size(truth) > 0) & (F.size(predicted) > 0) & F.arrays_overlap(predicted, truth)
    return F.when(ok, value).otherwise(F.lit(0.0))


def average_precision(predicted: Column, truth: Column) -> Column:
    """AP over the whole list; ``truth`` must hold distinct items."""
    init = F.struct(
        F.lit(0).alias("i"), F.lit(0).alias("h"), F.lit(0.0).alias("s")
    )

    def step(acc: Column, x: Column) -> Column:
        hit = F.array_contains(truth, x)
        i = acc["i"] + 1
        h = acc["h"] + F.when(hit, 1).otherwise(0)
        s = acc["s"] + F.when(hit, h / i).otherwise(F.lit(0.0))
        return F.struct(i.alias("i"), h.alias("h"), s.alias("s"))

    total = F.aggregate(predicted, init, step)["s"]
    return _guard(predicted, truth, F.try_divide(total, F.size(truth)))


def precision_at_k(predicted: Column, truth: Column, k: int) -> Column:
    hits = F.size(F.filter(F.slice(predicted, 1, k), lambda x: F.array_contains(truth, x)))
    return _guard(predicted, truth, hits / F.lit(float(k)))


def ndcg_at_k(predicted: Column, truth: Column, k: int) -> Column:
    gains = F.transform(
        F.slice(predicted, 1, k),
        lambda x, i: F.when(
            F.array_contains(truth, x), F.lit(1.0) / F.log(2.0, i + 2)
        ).otherwise(F.lit(0.0)),
    )
    dcg = F.aggregate(gains, F.lit(0.0), lambda a, g: a + g)
    n_ideal = F.least(F.lit(k), F.size(truth))
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n_ideal, F.lit(1))),
        F.lit(0.0),
        lambda a, i: a + F.when(i <= n_ideal, F.lit(1.0) / F.log(2.0, i + 1)).otherwise(0.0),
    )
    return _guard(predicted, truth, F.try_divide(dcg, ideal))
