"""Text dumps written by earlier model runs, and their typed counterparts.

Factor dumps hold lines ``Row(id=<int>, features=[<float>, ...])`` under
``item_factors/`` or ``user_factors/``; recommendation dumps hold lines
``Row(userId=<int>, movieId=[<int>, ...])``, best first.  Lines are parsed
with whole-line regular expressions in the JVM; blank, cut-off and other
malformed lines are skipped and can be counted with ``skipped_lines``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
FACTOR_LINE = rf"^Row\(id=([0-9]+), features=\[({NUMBER}(?:, {NUMBER})*+)\]\)$"
REC_LINE = r"^Row\(userId=([0-9]+), movieId=\[((?:-?[0-9]+(?:, -?[0-9]+)*+)?)\]\)$"


def _side(source) -> F.Column:
    return (
        F.when(source.startswith("item_factors/"), F.lit("item"))
        .when(source.startswith("user_factors/"), F.lit("user"))
    )


def _factor_candidates(lines: DataFrame) -> DataFrame:
    ok = F.col("line").rlike(FACTOR_LINE)
    body = F.regexp_extract("line", FACTOR_LINE, 2)
    values = F.transform(F.split(body, ", "), lambda v: v.try_cast("double"))
    return lines.select(
        "source",
        "line_no",
        _side(F.col("source")).alias("side"),
        F.when(ok, F.regexp_extract("line", FACTOR_LINE, 1).try_cast("long")).alias("id"),
        F.when(ok, values).alias("features"),
    )


def _usual_lengths(cand: DataFrame) -> DataFrame:
    """side, dim: the most common vector length of each side."""
    lengths = cand.groupBy("side", "dim").agg(F.count(F.lit(1)).alias("n"))
    return lengths.groupBy("side").agg(F.max(F.struct("n", "dim"))["dim"].alias("dim"))


def parse_factor_lines(lines: DataFrame) -> DataFrame:
    """side, id, features: one vector per (side, id).

    Lines whose vector length differs from the most common length of their
    side are skipped; when an id repeats, the greatest (source, line_no) wins.
    """
    cand = _factor_candidates(lines).where(
        F.col("side").isNotNull()
        & F.col("id").isNotNull()
        & F.col("features").isNotNull()
        & ~F.exists("features", lambda v: v.isNull() | F.isnan(v))
    ).withColumn("dim", F.size("features"))
    modal = _usual_lengths(cand)
    # one row per side and length: a handful of rows, safe to broadcast
    kept = cand.join(F.broadcast(modal), ["side", "dim"], "left_semi")
    return kept.groupBy("side", "id").agg(
        F.max_by("features", F.struct("source", "line_no")).alias("features")
    )


def _rec_candidates(lines: DataFrame) -> DataFrame:
    ok = F.col("line").rlike(REC_LINE)
    body = F.regexp_extract("line", REC_LINE, 2)
    ids = F.when(body == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(body, ", "), lambda v: v.try_cast("long"))
    )
    return lines.select(
        "source",
        "line_no",
        F.when(ok, F.regexp_extract("line", REC_LINE, 1).try_cast("long")).alias("user_id"),
        F.when(ok, ids).alias("predicted"),
    )


def parse_rec_lists(lines: DataFrame) -> DataFrame:
    """user_id, predicted: the winning list per user, in list order."""
    cand = _rec_candidates(lines).where(
        F.col("user_id").isNotNull()
        & F.col("predicted").isNotNull()
        & ~F.exists("predicted", lambda v: v.isNull())
    )
    return cand.groupBy("user_id").agg(
        F.max_by("predicted", F.struct("source", "line_no")).alias("predicted")
    )


def parse_rec_lines(lines: DataFrame) -> DataFrame:
    """user_id, pos, movie_id: one row per entry of each user's winning list."""
    return parse_rec_lists(lines).select(
        "user_id", F.posexplode("predicted").alias("pos", "movie_id")
    ).select("user_id", (F.col("pos") + 1).cast("int").alias("pos"), "movie_id")


def skipped_lines(lines: DataFrame, kind: str) -> DataFrame:
    """source, n_skipped: skipped lines per dump file (``kind`` is 'factor' or 'rec').

    Factor lines of another length than usual on their side count too."""
    if kind == "factor":
        cand = _factor_candidates(lines).withColumn("dim", F.size("features"))
        usual = _usual_lengths(cand.where("features is not null")).withColumnRenamed("dim", "usual")
        # one row per side, safe to broadcast
        skipped = cand.join(F.broadcast(usual), "side", "left").where("features is null or dim != usual")
    else:
        skipped = lines.where(~F.col("line").rlike(REC_LINE))
    return skipped.groupBy("source").agg(F.count(F.lit(1)).alias("n_skipped"))


# ------------------------------------------------------------------ writers


@F.pandas_udf(T.StringType())
def _factor_text(ids: pd.Series, features: pd.Series) -> pd.Series:
    # repr gives the shortest decimal text that reads back to the same double
    return pd.Series(
        [
            f"Row(id={i}, features=[{', '.join(repr(float(x)) for x in v)}])"
            for i, v in zip(ids, features)
        ]
    )


def factor_text(vectors: DataFrame) -> DataFrame:
    """side, line: each vector rendered as one dump line."""
    return vectors.select("side", _factor_text(F.col("id"), F.col("features")).alias("line"))


def write_factor_text(vectors: DataFrame, path: str) -> dict[str, str]:
    """Write item and user vectors as text folders ``<path>/item_factors`` and
    ``<path>/user_factors``; returns the folder per side."""
    lines = factor_text(vectors)
    out = {}
    for side in ("item", "user"):
        folder = f"{path.rstrip('/')}/{side}_factors"
        lines.where(F.col("side") == side).select("line").write.mode("errorifexists").text(folder)
        out[side] = folder
    return out


def read_factor_text(spark: SparkSession, path: str) -> DataFrame:
    """Read folders written by ``write_factor_text`` back through the parser."""
    raw = spark.read.text(f"{path.rstrip('/')}/*_factors").select(
        F.regexp_extract(F.input_file_name(), r"((item|user)_factors/[^/]+)$", 1).alias("source"),
        F.lit(0).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )
    return parse_factor_lines(raw)


def write_predictions(pairs: DataFrame, path: str) -> str:
    """Write user_id, truth, predicted as Parquet, which keeps both arrays."""
    pairs.select("user_id", "truth", "predicted").write.mode("errorifexists").parquet(path)
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_predictions_csv(pairs: DataFrame, path: str) -> str:
    """CSV variant: each array column is stored as JSON text."""
    pairs.select(
        "user_id", F.to_json("truth").alias("truth"), F.to_json("predicted").alias("predicted")
    ).write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = spark.read.option("header", True).schema(
        "user_id bigint, truth string, predicted string"
    ).csv(path)
    return raw.select(
        "user_id",
        F.from_json("truth", "array<bigint>").alias("truth"),
        F.from_json("predicted", "array<bigint>").alias("predicted"),
    )
