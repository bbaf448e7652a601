"""Cohorts and splits on a hand-sized case, exact quotas, and ranks of large accounts."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankkit.operators import split as sp
from rankkit.schemas import RATINGS

# (user, item, rating, ts); user 2 has a tie at ts 300, user 4 has 4 ratings
HAND = [
    (1, 10, 5.0, 100), (1, 11, 4.0, 200), (1, 12, 3.0, 300), (1, 13, 2.0, 400), (1, 14, 1.0, 500),
    (2, 10, 4.0, 100), (2, 11, 5.0, 300), (2, 12, 2.0, 300), (2, 13, 3.0, 400), (2, 15, 4.5, 500),
    (3, 10, 3.0, 100), (3, 11, 3.5, 200), (3, 15, 5.0, 300), (3, 16, 0.5, 400), (3, 12, 4.0, 500),
    (4, 10, 5.0, 100), (4, 14, 4.0, 200), (4, 15, 5.0, 300), (4, 13, 4.0, 400),
    (5, 16, 5.0, 100),
]


@pytest.fixture()
def hand(spark):
    return spark.createDataFrame(HAND, "user_id long, movie_id long, rating double, ts long")


def test_gated_cohorts_in_id_order(hand):
    cohorts = {r.user_id: r.cohort for r in sp.gated_cohorts(hand, seed=None).collect()}
    assert cohorts == {1: "validation", 2: "test", 3: "train", 4: "train", 5: "train"}


def test_leave_last_n_split_breaks_time_ties(hand):
    split = sp.leave_last_n_split(hand, sp.gated_cohorts(hand, seed=None), 3)
    held = {
        s: sorted(r.movie_id for r in split.where(F.col("split") == s).collect())
        for s in ("validation", "test")
    }
    assert held == {"validation": [12, 13, 14], "test": [11, 13, 15]}
    assert split.where(F.col("split") == "train").count() == 14


def test_exact_quotas_for_many_sizes(spark):
    for n in (1, 2, 7, 90, 101, 997):
        users = spark.range(n).select((F.col("id") * 7919 + 3).alias("user_id"))
        cohorts = sp.shuffled_cohorts(users, (0.6, 0.2, 0.2), 42)
        counts = {r.cohort: r["count"] for r in cohorts.groupBy("cohort").count().collect()}
        train, val = n * 6 // 10, n * 2 // 10
        assert counts.get("train", 0) == train
        assert counts.get("validation", 0) == val
        assert counts.get("test", 0) == n - train - val


def test_decimal_floors(spark):
    users = spark.range(90).withColumnRenamed("id", "user_id")
    counts = {r.cohort: r["count"] for r in sp.shuffled_cohorts(users, (0.7, 0.2, 0.1), 1).groupBy("cohort").count().collect()}
    assert counts["train"] == 63


def test_bad_fractions_raise(spark, hand):
    with pytest.raises(ValueError):
        sp.shuffled_cohorts(hand, (0.5, 0.2, 0.2))


def test_positions_are_a_permutation(spark):
    users = spark.range(5000).withColumnRenamed("id", "user_id")
    pos = sp.hash_positions(users, 42)
    got = sorted(r.pos for r in pos.collect())
    assert got == list(range(1, 5001))
    pos_none = sp.hash_positions(users, None)
    assert [r.user_id for r in pos_none.orderBy("pos").collect()] == list(range(5000))


def test_ranks_run_from_one_to_the_row_count(spark, small_dir):
    ratings = spark.read.schema(RATINGS).parquet(f"{small_dir}/ratings.parquet")
    ranked = sp.recency_rank(ratings)
    assert ranked.count() == ratings.count()
    per_user = ranked.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("recency_rank").alias("lo"),
        F.max("recency_rank").alias("hi"), F.countDistinct("recency_rank").alias("d"),
    )
    assert per_user.where("lo != 1 OR hi != n OR d != n").count() == 0


def test_an_account_of_three_million_rows_is_ranked_whole(spark):
    rows = spark.range(3_000_000).selectExpr(
        "7L as user_id", "id % 1000 as movie_id", "3.5D as rating", "1400000000 + (id * 7919) % 300000000 as ts"
    )
    found = sp.recency_rank(rows).agg(F.count("*"), F.min("recency_rank"), F.max("recency_rank"), F.countDistinct("recency_rank"))
    assert tuple(found.first()) == (3_000_000, 1, 3_000_000, 3_000_000)


def test_light_and_heavy_accounts_rank_alike(spark):
    # Made-up rows: account 0 has half of all, some without a time, and every account has ties.
    rows = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 0, id % 97) as user_id", "id % 50 as movie_id", "id % 3 + 0.5D as rating",
        "if(id % 11 = 0, null, 1400000000 + (id * 7919) % 900 * 5000) as ts",
    )
    cohorts = sp.gated_cohorts(rows)
    by_time = Window.partitionBy("user_id").orderBy(*sp.recency_order())
    want = rows.withColumn("recency_rank", F.row_number().over(by_time)).join(cohorts.select("user_id", "cohort"), "user_id")
    want = sorted(map(str, want.select(*rows.columns, "recency_rank", "cohort").collect()))
    for heavy_rows in (0, 100, 10_000):
        ranked = sp.recency_rank(rows, labels=cohorts.select("user_id", "cohort"), heavy_rows=heavy_rows)
        assert sorted(map(str, ranked.select(*rows.columns, "recency_rank", "cohort").collect())) == want


def test_split_laws(spark, odd_dir):
    ratings = spark.read.schema(RATINGS).parquet(f"{odd_dir}/ratings.parquet")
    cohorts = sp.gated_cohorts(ratings)
    split = sp.leave_last_n_split(ratings, cohorts, 3)
    assert split.count() == ratings.count()
    held = split.where(F.col("split") != "train").groupBy("user_id").count()
    users = cohorts.where(F.col("cohort") != "train").join(sp.user_activity(ratings), "user_id")
    bad = users.join(held, "user_id", "left").where(
        F.coalesce(F.col("count"), F.lit(0)) != F.least(F.lit(3), F.col("n_rows"))
    )
    assert bad.count() == 0
