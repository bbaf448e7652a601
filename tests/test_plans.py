"""Physical plans keep the shapes that make the jobs scale."""

from rankkit.operators import popularity as pop
from rankkit.operators import split as sp
from rankkit.operators.evaluation import user_scores
from rankkit.schemas import RATINGS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_rows_limit_before_shuffle(spark, small_dir):
    ratings = spark.read.schema(RATINGS).parquet(f"{small_dir}/ratings.parquet")
    plan = _plan(sp.newest_rows(ratings, 3))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_popular_is_a_top_k(spark, small_dir):
    ratings = spark.read.schema(RATINGS).parquet(f"{small_dir}/ratings.parquet")
    assert "TakeOrderedAndProject" in _plan(pop.damped_popularity(ratings).orderBy("popularity").limit(5))


def test_split_has_no_cross_join_and_prunes_columns(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ratings = spark.read.schema(RATINGS).parquet(f"{small_dir}/ratings.parquet")
        split = sp.leave_last_n_split(ratings, sp.gated_cohorts(ratings), 3)
        plan = _plan(split)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        users_only = _plan(sp.user_activity(ratings))
        assert "ReadSchema: struct<user_id:bigint>" in users_only
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lists_without_a_hit_are_not_gone_through(spark):
    pairs = spark.sql("select 1L as user_id, array(1L, 2L) as predicted, array(3L) as truth union all select id, array(id), array(id, null) from range(3)")
    assert "arrays_overlap" in _plan(user_scores(pairs))
    assert sorted(r["ap"] for r in user_scores(pairs).collect()) == [0.0, 0.5, 0.5, 0.5]
