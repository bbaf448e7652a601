"""Validity rules of the rating feed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rating scale: half stars from 0.5 to 5.0.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def on_scale(rating: Column) -> Column:
    """True when the rating is exactly one of the ten half-star values."""
    return F.coalesce(rating.isin(RATING_SCALE), F.lit(False))


def rejection_reason(rating: Column, ts: Column) -> Column:
    """Why a rating row is rejected, or null when it is clean.

    The first rule that applies wins: null_rating, bad_rating, null_ts.
    """
    return (
        F.when(rating.isNull(), F.lit("null_rating"))
        .when(~on_scale(rating), F.lit("bad_rating"))
        .when(ts.isNull(), F.lit("null_ts"))
    )


def is_clean(rating: Column, ts: Column) -> Column:
    return on_scale(rating) & ts.isNotNull()


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct rows with an on-scale rating and a timestamp.

    Exact repeats collapse; a later re-rating of the same movie differs in
    ``ts`` or ``rating`` and stays.  The distinct shuffles on all four
    columns, so a heavy account spreads over every reducer.
    """
    return ratings.filter(is_clean(F.col("rating"), F.col("ts"))).distinct()
