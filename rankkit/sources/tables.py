"""Reading the feeds of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankkit.schemas import FEEDS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One feed, ``<data_dir>/<name>.parquet``, read with its declared schema."""
    schema = FEEDS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


# CSV headers of the interchange files, in the rating service's own names.
CSV_NAMES = {
    "ratings": {"userId": "user_id", "movieId": "movie_id", "rating": "rating", "timestamp": "ts"},
    "movies": {"movieId": "movie_id", "title": "title", "genres": "genres"},
    "tags": {"userId": "user_id", "movieId": "movie_id", "tag": "tag", "timestamp": "ts"},
}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A feed exported as CSV with a header, comma separator and double quotes
    (quotes inside text escaped by doubling), read with its declared schema.

    Headers may use either the service's names (``userId``, ``movieId``,
    ``timestamp``) or this package's; columns are matched by name.
    """
    schema = FEEDS[name]
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )
    renames = CSV_NAMES.get(name, {})
    cols = []
    for field in schema.fields:
        source = next((c for c in raw.columns if renames.get(c, c) == field.name), None)
        if source is None:
            raise ValueError(f"{path} has no column for {field.name}")
        cols.append(raw[source].cast(field.dataType).alias(field.name))
    return raw.select(*cols)
