"""Do personal lists beat the one popular list, for whom, and how surely?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankkit.functions.ranking import average_precision
from rankkit.operators.popularity import fold_list, item_rating_stats, top_by_popularity
from rankkit.operators.split import newest_rows, truth_lists, user_activity

#: Differences in average precision up to this are rounding.
EQUAL = 1e-12


def lists_vs_popularity(lists: DataFrame, ratings: DataFrame, held_out: int = 3, prior: float = 100, k: int = 100) -> DataFrame:
    """Compare personal lists (user_id, predicted) with the popular list, user by user.

    Each listed user's ``held_out`` newest ratings are the truth for both lists, and the
    popular list is made without them.  Returns a row for everyone (``min_rows`` 0) and
    one for the users with 1 to 9, 10 to 99, 100 to 999 ... ratings: the mean average
    precision of both lists at ``k``, the mean difference with its standard error, and
    how many users either list serves better.  Users without ratings are left out."""
    listed = lists.where(F.size("predicted") > 0)
    newest = newest_rows(ratings.join(listed.select("user_id"), "user_id", "left_semi"), held_out)
    # Taking the held-out rows off each movie's sums saves ranking all rows of all users.
    taken = item_rating_stats(newest).select("movie_id", (-F.col("n_ratings")).alias("n_ratings"), (-F.col("total")).alias("total"))
    stats = item_rating_stats(ratings).unionByName(taken).groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total")
    )
    popular = fold_list(top_by_popularity(stats.where("n_ratings > 0"), prior, k)).scalar()
    pairs = truth_lists(newest, distinct=True).join(listed, "user_id").join(user_activity(ratings), "user_id")
    pairs = pairs.withColumn("everyone", F.coalesce(popular, F.array().cast("array<bigint>")))
    scored = pairs.select(
        "n_rows",
        average_precision(F.slice("predicted", 1, k), F.col("truth")).alias("personal"),
        average_precision(F.col("everyone"), F.col("truth")).alias("popular"),
    ).withColumn("diff", F.col("personal") - F.col("popular"))
    band = F.rpad(F.lit("1"), F.length(F.col("n_rows").cast("string")), F.lit("0")).cast("long")
    return (
        scored.withColumn("min_rows", F.explode(F.array(F.lit(0).cast("long"), band)))
        .groupBy("min_rows")
        .agg(
            F.count("*").alias("n_users"),
            F.avg("personal").alias("map_personal"),
            F.avg("popular").alias("map_popular"),
            F.avg("diff").alias("mean_diff"),
            (F.stddev_samp("diff") / F.sqrt(F.count("*"))).alias("std_error"),
            F.count_if(F.col("diff") > EQUAL).alias("n_better"),
            F.count_if(F.col("diff") < -EQUAL).alias("n_worse"),
        )
    )
