"""Scaling a measure to the unit range for colouring a map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minmax_scale(df: DataFrame, col: str, out: str) -> DataFrame:
    """(value - min) / (max - min) over the non-null values of ``col``; 0 when
    all values are equal, null where the value is null.  The global range is
    a scalar subquery, not a join."""
    lo = df.agg(F.min(col)).scalar()
    hi = df.agg(F.max(col)).scalar()
    scaled = F.when(F.col(col).isNull(), F.lit(None).cast("double")).when(
        hi == lo, F.lit(0.0)
    ).otherwise((F.col(col) - lo) / (hi - lo))
    return df.withColumn(out, scaled)
