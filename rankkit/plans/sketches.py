"""Approximate statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankkit.operators import sketches
from rankkit.sources.tables import read_ratings


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_raters(read_ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_rating_quantiles(read_ratings(spark, data_dir))
