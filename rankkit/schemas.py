"""Declared schemas of the feeds and of the tables the jobs write."""

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

DUMP_LINES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FEEDS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "tags": TAGS,
    "factor_lines": DUMP_LINES,
    "rec_lines": DUMP_LINES,
    "split_lines": DUMP_LINES,
}

VECTORS = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ]
)

TOPK = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("cand_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)
