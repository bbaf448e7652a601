"""Popularity model on the hand-sized case."""

import pytest

from rankkit.operators import popularity as pop
from rankkit.operators import split as sp
from rankkit.operators.evaluation import ranking_report
from tests.test_split import HAND


@pytest.fixture()
def hand(spark):
    return spark.createDataFrame(HAND, "user_id long, movie_id long, rating double, ts long")


def _train(hand):
    split = sp.leave_last_n_split(hand, sp.gated_cohorts(hand, seed=None), 3)
    return split.where("split = 'train'")


def test_damped_popularity_prior_one(hand):
    got = {r.movie_id: r.popularity for r in pop.damped_popularity(_train(hand), 1).collect()}
    want = {10: 3.4, 15: 10 / 3, 11: 2.5, 12: 2.0, 13: 2.0, 14: 2.0, 16: 11 / 6}
    assert got == pytest.approx(want)


def test_top_popular_ties_to_lower_id(hand):
    top = pop.top_popular(_train(hand), 1, 4).orderBy("pos").collect()
    assert [r.movie_id for r in top] == [10, 15, 11, 12]


def test_negative_prior_rejected(hand):
    with pytest.raises(ValueError):
        pop.damped_popularity(hand, -1)


def test_reports_on_hand_split(hand):
    cohorts = sp.gated_cohorts(hand, seed=None)
    split = sp.leave_last_n_split(hand, cohorts, 3)
    train = split.where("split = 'train'")
    the_list = pop.popular_list(train, 1, 4)
    for which, (m, p, n) in {"validation": (0.083333, 0.25, 0.202107), "test": (0.388889, 0.5, 0.530721)}.items():
        truth = sp.truth_lists(split.where(f"split = '{which}'"), distinct=True)
        r = ranking_report(pop.pair_global(truth, the_list), 4).first()
        assert (r.map, r.precision_at_k, r.ndcg_at_k) == pytest.approx((m, p, n), abs=1e-6)


def test_best_trial_tie_goes_to_larger_prior(spark):
    trials = spark.createDataFrame([(1, 0.5), (5, 0.5 + 1e-15), (10, 0.4)], "prior int, map double")
    assert pop.best_prior(trials).first().prior == 5
