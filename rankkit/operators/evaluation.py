"""Pairing recommendation lists with held-out truth, and ranking reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.functions.ranking import average_precision, ndcg_at_k, precision_at_k


def pair_personalised(truth: DataFrame, recs: DataFrame) -> DataFrame:
    """user_id, predicted, truth for users present on both sides.

    ``recs`` holds one ``predicted`` array per user; truth becomes a set.
    """
    return recs.select("user_id", "predicted").join(
        truth.select("user_id", F.array_distinct("truth").alias("truth")), "user_id", "inner"
    )


def user_scores(pairs: DataFrame, k: int = 100) -> DataFrame:
    """Per-user ap, precision_at_k and ndcg_at_k of (predicted, truth) pairs."""
    p, t = F.col("predicted"), F.array_distinct(F.col("truth"))
    return pairs.select(
        "*",
        average_precision(p, t).alias("ap"),
        precision_at_k(p, t, k).alias("_p"),
        ndcg_at_k(p, t, k).alias("_n"),
    ).drop("predicted", "truth").withColumnRenamed("_p", "precision_at_k").withColumnRenamed("_n", "ndcg_at_k")


def ranking_report(pairs: DataFrame, k: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """n_users and the plain means of AP, precision@k and NDCG@k, per ``by`` group."""
    scores = user_scores(pairs, k)
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("ap").alias("map"),
        F.avg("precision_at_k").alias("precision_at_k"),
        F.avg("ndcg_at_k").alias("ndcg_at_k"),
    )


def positioned_to_lists(rows: DataFrame, key: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Fold (key, pos, item) rows into one ``predicted`` array per key in pos order."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", item)))
    return rows.groupBy(key).agg(F.transform(ordered, lambda s: s[item]).alias("predicted"))
