"""Tag text to word-cloud terms.

Tags are lower-cased with full Unicode case mapping.  Tokens are maximal runs
that start with a Unicode letter or digit and go on with letters, digits or
the ASCII apostrophe; a final "'s" is removed.  Tokens of digits only and the
stop words below are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}']*"

# English stop words removed from tag terms.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "from",
    "in", "is", "it", "its", "of", "on", "or", "so", "that", "the", "this",
    "to", "too", "very", "was", "with",
]


def tag_tokens(tag: Column) -> Column:
    """Array of cleaned tokens of one tag, stop words and numbers still in."""
    raw = F.regexp_extract_all(F.lower(tag), F.lit(TOKEN_PATTERN), 0)
    return F.transform(raw, lambda t: F.regexp_replace(t, "'s$", ""))


def term_counts(tagged: DataFrame, tag_col: str = "tag", times: str | None = None) -> DataFrame:
    """term, n, weight over every row's tag; weight = n / largest n.

    With a column ``times``, a row counts as so many.

    Token occurrences are counted with a partial aggregate, so a tag repeated
    on a popular movie adds only to a map-side count before the shuffle.
    """
    terms = (
        tagged.where(F.col(tag_col).isNotNull())
        .select(F.explode(tag_tokens(F.col(tag_col))).alias("term"), (F.col(times) if times else F.lit(1)).alias("times"))
        .where(~F.col("term").rlike(r"^\p{N}+$"))
        .where(~F.col("term").isin(STOP_WORDS))
        .groupBy("term")
        .agg(F.sum("times").alias("n"))
    )
    largest = terms.agg(F.max("n")).scalar()
    return terms.withColumn("weight", F.col("n") / largest)
