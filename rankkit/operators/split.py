"""User cohorts and leave-last-n splits.

Every user's rating rows are ordered newest first under a total order
(``ts`` descending with nulls last, then ``movie_id`` ascending, then
``rating`` descending with nulls last), so a tie in time never decides which
split a row lands in.  Cohorts are cut from a seeded hash order of the users
with exact quotas, computed without a global single-partition sort.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankkit.functions.hashing import shuffle_key

COHORTS = ("train", "validation", "test")
#: Rows from which an account is ranked day by day.
HEAVY_ROWS = 100_000


def recency_order() -> list[Column]:
    return [
        F.col("ts").desc_nulls_last(),
        F.col("movie_id").asc(),
        F.col("rating").desc_nulls_last(),
    ]


def _user_window() -> Window:
    return Window.partitionBy("user_id").orderBy(*recency_order())


def recency_rank(
    ratings: DataFrame, out: str = "recency_rank", labels: DataFrame | None = None, heavy_rows: int = HEAVY_ROWS
) -> DataFrame:
    """Number every user's rows 1, 2, ... from newest to oldest.

    An account with more than ``heavy_rows`` rows is numbered within each day, and
    its rows of newer days are added, so an account with a large part of all rows is
    not ranked in one task.  Its rows without ``ts`` count as one last day.

    ``labels`` (user_id plus columns, one row per user) is left-joined by user
    and day, so the rating rows are shuffled once.
    """
    # So many accounts at most that they fit every task: all rows / heavy_rows.
    heavy = F.broadcast(user_activity(ratings).where(F.col("n_rows") > heavy_rows).select("user_id", F.lit(True).alias("_heavy")))
    day = F.coalesce(F.floor(F.col("ts") / 86_400), F.lit(-(2**62)))
    rows = ratings.join(heavy, "user_id", "left").withColumn("_day", F.when(F.col("_heavy"), day).otherwise(0))
    days = rows.where("_heavy").groupBy("user_id", "_day").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy("user_id").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "_day", F.sum("_n").over(newer).alias("_newer"))
    if labels is not None:
        others = labels.join(heavy, "user_id", "left_anti").withColumns({"_day": F.lit(0).cast("long"), "_newer": F.lit(0).cast("long")})
        days = days.join(labels, "user_id", "left").unionByName(others)
    inside = Window.partitionBy("user_id", "_day").orderBy(*recency_order())
    return (
        rows.drop("_heavy")
        .withColumn(out, F.row_number().over(inside))
        .join(days, ["user_id", "_day"], "left")
        .withColumn(out, (F.col(out) + F.coalesce("_newer", F.lit(0))).cast("int"))
        .drop("_day", "_newer")
    )


def newest_rows(ratings: DataFrame, n: int = 3, out: str = "recency_rank") -> DataFrame:
    """Each user's ``n`` newest rows with their rank.

    ``row_number() <= n`` plans as a partial WindowGroupLimit before the
    shuffle, so no more than ``n`` rows per user leave any map task.
    """
    return ratings.withColumn(out, F.row_number().over(_user_window())).where(
        F.col(out) <= n
    )


def distinct_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").distinct()


def user_activity(ratings: DataFrame) -> DataFrame:
    """Rows per user, counting nulls and every copy of a repeat."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))


def activity_bands(ratings: DataFrame, min_rows: int = 5) -> DataFrame:
    return user_activity(ratings).withColumn("eligible", F.col("n_rows") >= min_rows)


# ---------------------------------------------------------------- positions


def _fraction(value: float | str | Decimal) -> Fraction:
    """The exact decimal fraction written, so 0.7 is 7/10 and not a binary float."""
    return Fraction(Decimal(str(value)))


def _floor_share(n: Column, share: Fraction) -> Column:
    """floor(n * share) in exact integer arithmetic."""
    return F.floor((n * F.lit(share.numerator)) / F.lit(share.denominator)).cast("long")


def validate_fractions(fractions: tuple[float, float, float]) -> tuple[Fraction, Fraction, Fraction]:
    if len(fractions) != 3:
        raise ValueError("fractions must be (train, validation, test)")
    exact = tuple(_fraction(f) for f in fractions)
    if any(f < 0 for f in exact) or sum(exact) != 1:
        raise ValueError(f"fractions must be non-negative and sum to 1, got {fractions}")
    return exact


def hash_positions(users: DataFrame, seed: int | None, buckets_hex: int = 4) -> DataFrame:
    """Add ``pos``, each user's exact 1-based place in the shuffle order.

    The order is ``md5('<seed>:<user_id>')`` then ``user_id`` (or ``user_id``
    alone when ``seed`` is None).  Users are bucketed by a prefix of the sort
    key; bucket counts (at most 16^buckets_hex rows for hash order) are turned
    into offsets with a prefix sum and broadcast, and positions are numbered
    inside each bucket, so no step sorts all users in one task.
    """
    if seed is None:
        key = F.col("user_id")
        bounds = users.agg(
            F.percentile_approx("user_id", [i / 1024 for i in range(1, 1024)], 10_000)
        ).scalar()
        keyed = (
            users.withColumn("_key", key)
            .withColumn("_bounds", bounds)
            .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col("user_id"))))
            .drop("_bounds")
        )
    else:
        keyed = users.withColumn("_key", shuffle_key(seed, F.col("user_id"))).withColumn(
            "_bucket", F.conv(F.substring("_key", 1, buckets_hex), 16, 10).cast("int")
        )
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_bn").over(before), F.lit(0))
    ).drop("_bn")
    inside = Window.partitionBy("_bucket").orderBy("_key", "user_id")
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn("pos", F.col("_off") + F.row_number().over(inside))
        .drop("_key", "_bucket", "_off")
    )


def shuffled_cohorts(
    ratings: DataFrame,
    fractions: tuple[float, float, float] = (0.6, 0.2, 0.2),
    seed: int | None = 42,
) -> DataFrame:
    """user_id, cohort: the first floor(f_train N) shuffled users train, the
    next floor(f_val N) validation, the rest test."""
    f_train, f_val, _ = validate_fractions(fractions)
    users = distinct_users(ratings)
    n = users.agg(F.count(F.lit(1))).scalar()
    n_train = _floor_share(n, f_train)
    n_val = _floor_share(n, f_val)
    pos = hash_positions(users, seed)
    cohort = (
        F.when(F.col("pos") <= n_train, "train")
        .when(F.col("pos") <= n_train + n_val, "validation")
        .otherwise("test")
    )
    return pos.select("user_id", cohort.alias("cohort"))


def gated_cohorts(
    ratings: DataFrame,
    fractions: tuple[float, float, float] = (0.6, 0.2, 0.2),
    min_rows: int = 5,
    seed: int | None = 42,
) -> DataFrame:
    """user_id, cohort, eligible: validation and test are filled from users
    with at least ``min_rows`` rows only.

    The quotas are floor(f N) of all N users; when eligible users run out,
    test runs short first.  Every other user is train.
    """
    _, f_val, f_test = validate_fractions(fractions)
    bands = activity_bands(ratings, min_rows)
    n = bands.agg(F.count(F.lit(1))).scalar()
    n_val = _floor_share(n, f_val)
    n_test = _floor_share(n, f_test)
    eligible = hash_positions(bands.where("eligible").select("user_id"), seed)
    ranked = bands.join(eligible, "user_id", "left")
    cohort = (
        F.when(F.col("pos") <= n_val, "validation")
        .when(F.col("pos") <= n_val + n_test, "test")
        .otherwise("train")
    )
    return ranked.select("user_id", cohort.alias("cohort"), "eligible")


def train_users(cohorts: DataFrame) -> DataFrame:
    """The train cohort of a gated assignment with its eligibility flag."""
    return cohorts.where(F.col("cohort") == "train").select("user_id", "eligible")


def leave_last_n_split(ratings: DataFrame, cohorts: DataFrame, n: int = 3) -> DataFrame:
    """Every row with ``recency_rank`` and ``split``.

    A row is held out (split = its user's cohort) when its user is in the
    validation or test cohort and its rank is at most ``n``; every other row
    is train, so older rows of evaluation users stay in train.  The cohort
    is attached inside the ranking so the rating rows are shuffled once.
    """
    ranked = recency_rank(ratings, labels=cohorts.select("user_id", "cohort"))
    split = F.when(
        F.col("cohort").isin("validation", "test") & (F.col("recency_rank") <= n),
        F.col("cohort"),
    ).otherwise(F.lit("train"))
    return ranked.select(*ratings.columns, "recency_rank", split.alias("split"))


def train_rows(ratings: DataFrame, cohorts: DataFrame, n: int = 3) -> DataFrame:
    """All rows of train users and all but the ``n`` newest of evaluation users."""
    return (
        leave_last_n_split(ratings, cohorts, n)
        .where(F.col("split") == "train")
        .drop("split")
    )


def heldout_rows(ratings: DataFrame, cohorts: DataFrame, cohort: str, n: int = 3) -> DataFrame:
    """The ``n`` newest rows of each user of one evaluation cohort.

    The newest rows are taken first, so an account with very many rows sends
    only ``n`` from each task to the join with the cohort.
    """
    members = cohorts.where(F.col("cohort") == cohort).select("user_id")
    return newest_rows(ratings, n).join(members, "user_id", "left_semi")


def cohort_members(ratings: DataFrame, cohorts: DataFrame, cohort: str) -> DataFrame:
    """All rows of one cohort's users, with the label."""
    members = cohorts.where(F.col("cohort") == cohort).select("user_id", "cohort")
    return ratings.join(members, "user_id", "inner")


def truth_lists(heldout: DataFrame, distinct: bool = False) -> DataFrame:
    """user_id, truth: each user's held-out movie ids sorted ascending."""
    items = F.collect_list("movie_id")
    if distinct:
        items = F.array_distinct(items)
    return heldout.groupBy("user_id").agg(F.sort_array(items).alias("truth"))
