"""Jobs over the dumped vectors: scoring users against movies, principal
components, exact and approximate neighbour graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankkit.config import written
from rankkit.operators import embedding as emb
from rankkit.operators import layout
from rankkit.operators import neighbours as nb
from rankkit.operators.current import winners
from rankkit.operators.fold_in import fold_in_users
from rankkit.plans.dumps import factor_vectors
from rankkit.plans.splitting import clean_table


def _side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """The dumped vectors of one side, parsed once for all passes over them."""
    vectors = factor_vectors(spark, data_dir).where(F.col("side") == side).select("id", "features")
    return written(vectors, f"{side}_vectors")


def factor_dump_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dumped user's 100 best dumped movies by dot product."""
    return nb.recommend_by_dot(_side(spark, data_dir, "user"), _side(spark, data_dir, "item"), 100)


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best dumped movies for each rater without a dumped vector, whose
    vector is fitted to the movie vectors from their current ratings."""
    vectors = written(factor_vectors(spark, data_dir), "factor_vectors")
    items = vectors.where(F.col("side") == "item").select("id", "features")
    trained = vectors.where(F.col("side") == "user").select(F.col("id").alias("user_id"))
    ratings = winners(clean_table(spark, data_dir)).join(trained, "user_id", "left_anti")
    return nb.recommend_by_dot(written(fold_in_users(ratings, items), "new_users"), items, 100)


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 200-nearest-neighbour graph of the dumped movie vectors."""
    return nb.knn_graph(_side(spark, data_dir, "item"), 200)


def approx_knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near neighbours of the dumped user vectors by cell probing."""
    return emb.approx_knn_graph(_side(spark, data_dir, "user"), 100)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """50 leading centred principal components of the dumped movie vectors."""
    return emb.pca_project(_side(spark, data_dir, "item"), 50)


def _item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    comps = emb.pca_project(_side(spark, data_dir, "item"), 50)
    return written(comps.select("id", F.col("components").alias("features")), "item_components")


def umap_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """UMAP map of the dumped movie vectors (200 neighbours, minimum distance 1)."""
    comps = _item_components(spark, data_dir)
    return layout.umap_layout(comps, nb.knn_graph(comps, 200), min_dist=1.0)


def user_umap_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """UMAP map of the dumped user vectors, unreduced (100 neighbours, minimum distance 0.1)."""
    users = _side(spark, data_dir, "user")
    return layout.umap_layout(users, nb.knn_graph(users, 100), min_dist=0.1)


def tsne_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """t-SNE map of the dumped movie vectors (perplexity 40)."""
    comps = _item_components(spark, data_dir)
    return layout.tsne_layout(comps, nb.knn_graph(comps, 120), perplexity=40.0)
