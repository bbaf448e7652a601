"""Split jobs and the user-level steps they are built from.

The full jobs (``split_small_random``, ``split_full_gated``) read the feed,
keep clean rows, cut cohorts, hold out each evaluation user's 3 newest rows
and write the labelled split partitioned by ``split``.  The other jobs expose
the steps on the feed as given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankkit.config import derived_dir, input_signature, is_complete, new_dir, path_exists
from rankkit.functions.ratings import clean_ratings
from rankkit.operators import split as sp
from rankkit.sources.splits import read_split, write_splits
from rankkit.sources.tables import read_ratings

HOLD_OUT = 3
FRACTIONS = (0.6, 0.2, 0.2)
SEED = 42


def labelled_split(ratings: DataFrame, size: str, already_clean: bool = False) -> DataFrame:
    """Clean rows labelled train/validation/test.

    ``size='small'`` shuffles all users 60/20/20; ``size='full'`` fills
    validation and test only from users with at least 5 clean rows.  Pass
    ``already_clean=True`` for a table that is already validated and
    deduplicated (such as ``clean_table``'s) to skip that step.
    """
    clean = ratings if already_clean else clean_ratings(ratings)
    if size == "small":
        cohorts = sp.shuffled_cohorts(clean, FRACTIONS, SEED)
    elif size == "full":
        cohorts = sp.gated_cohorts(clean, FRACTIONS, 5, SEED)
    else:
        raise ValueError(f"size must be 'small' or 'full', got {size!r}")
    return sp.leave_last_n_split(clean, cohorts, HOLD_OUT)


def run_split(spark: SparkSession, ratings: DataFrame, target: str, size: str) -> str:
    """Validate the feed, then write the labelled split to ``target``, which
    must not exist yet.

    The clean rows are written once to the work folder first, so every step
    of the split reads a deduplicated file instead of recomputing it.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"{target} exists; splits are never overwritten")
    clean_path = new_dir(spark, "ratings_clean")
    clean_ratings(ratings).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    return write_splits(labelled_split(clean, size, already_clean=True), target)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rating rows of a data folder, written once per input file."""
    source = f"{data_dir.rstrip('/')}/ratings.parquet"
    target = derived_dir(spark, "ratings_clean", input_signature(spark, source))
    if not is_complete(spark, target):
        clean_ratings(read_ratings(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def written_split(spark: SparkSession, data_dir: str, size: str = "full") -> str:
    """The split of a data folder, written once per input and size.

    Later jobs on the same ratings file read the written table instead of
    recomputing it; a write that did not finish is redone.
    """
    source = f"{data_dir.rstrip('/')}/ratings.parquet"
    target = derived_dir(spark, f"split_{size}", input_signature(spark, source), size, FRACTIONS, HOLD_OUT, SEED)
    if not is_complete(spark, target):
        clean = clean_table(spark, data_dir)
        write_splits(labelled_split(clean, size, already_clean=True), target, mode="overwrite")
    return target


def fresh_split(spark: SparkSession, data_dir: str, size: str) -> str:
    """Write the split into a new folder (the split jobs' own output)."""
    return run_split(spark, read_ratings(spark, data_dir), new_dir(spark, f"split_{size}"), size)


def _split_output(spark: SparkSession, path: str) -> DataFrame:
    return read_split(spark, path).select(
        "user_id", "movie_id", "rating", "ts", "recency_rank", "split"
    )


def split_small_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_output(spark, fresh_split(spark, data_dir, "small"))


def split_full_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_output(spark, fresh_split(spark, data_dir, "full"))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.distinct_users(read_ratings(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.user_activity(read_ratings(spark, data_dir))


def activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.activity_bands(read_ratings(spark, data_dir))


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.recency_rank(read_ratings(spark, data_dir))


def shuffled_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.shuffled_cohorts(read_ratings(spark, data_dir), FRACTIONS, SEED)


def _gated(spark: SparkSession, data_dir: str):
    ratings = read_ratings(spark, data_dir)
    return ratings, sp.gated_cohorts(ratings, FRACTIONS, 5, SEED)


def gated_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gated(spark, data_dir)[1].select("user_id", "cohort")


def leave_last_n_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, cohorts = _gated(spark, data_dir)
    return sp.leave_last_n_split(ratings, cohorts, HOLD_OUT)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, cohorts = _gated(spark, data_dir)
    return sp.train_rows(ratings, cohorts, HOLD_OUT)


def heldout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, cohorts = _gated(spark, data_dir)
    return sp.heldout_rows(ratings, cohorts, "test", HOLD_OUT)


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, cohorts = _gated(spark, data_dir)
    return sp.cohort_members(ratings, cohorts, "validation")


def train_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.train_users(_gated(spark, data_dir)[1])


def truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 3 newest rows' movie ids, sorted, repeats kept."""
    return sp.truth_lists(sp.newest_rows(read_ratings(spark, data_dir), HOLD_OUT))
