"""Streaming jobs end with the batch answer, also across a stop and restart
and when a committed batch is replayed."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from rankkit.config import new_dir
from rankkit.functions.ratings import clean_ratings
from rankkit.operators.split import newest_rows
from rankkit.schemas import RATINGS
from rankkit.streaming import jobs
from rankkit.streaming.batches import compact, read_batches


@pytest.fixture()
def feed(spark, odd_dir, tmp_path):
    """The dirty rating table cut into 6 files in arrival order, plus the
    folder the stream watches (initially holding the first 3)."""
    ratings = spark.read.schema(RATINGS).parquet(f"{odd_dir}/ratings.parquet")
    parts = tmp_path / "parts"
    ratings.repartition(6).write.parquet(str(parts))
    files = sorted(p for p in os.listdir(parts) if p.endswith(".parquet"))
    watched = tmp_path / "watched"
    watched.mkdir()
    for f in files[:3]:
        shutil.copy(parts / f, watched / f)
    return ratings, parts, files, watched


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run_in_two_stages(spark, feed, build_and_start):
    ratings, parts, files, watched = feed
    checkpoint = new_dir(spark, "ckpt")
    build_and_start(checkpoint).awaitTermination()
    for f in files[3:]:
        shutil.copy(parts / f, watched / f)
    build_and_start(checkpoint).awaitTermination()
    return ratings, checkpoint


def test_ingest_survives_restart_and_replay(spark, feed):
    clean, quarantine = new_dir(spark, "clean"), new_dir(spark, "quar")
    watched = str(feed[3])

    def start(checkpoint):
        stream = jobs.rating_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_ingest(stream, clean, quarantine, checkpoint)

    ratings, checkpoint = _run_in_two_stages(spark, feed, start)
    # forget the last commit: the batch runs again and rewrites its own folder
    folder = checkpoint.replace("file:", "") + "/commits"
    last = max(int(c) for c in os.listdir(folder) if c.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{folder}/{name}"):
            os.remove(f"{folder}/{name}")
    start(checkpoint).awaitTermination()
    assert _rows(jobs.read_appended(spark, clean)) == _rows(clean_ratings(ratings))
    got_q = jobs.read_appended(spark, quarantine).drop("reason")
    assert got_q.count() + jobs.read_appended(spark, clean).count() == ratings.distinct().count()


def test_popularity_and_activity_after_restart(spark, feed):
    watched = str(feed[3])
    pop_sink, act_sink = new_dir(spark, "pop"), new_dir(spark, "act")

    def start_pop(checkpoint):
        stream = jobs.rating_stream(spark, watched, max_files_per_trigger=2)
        return jobs.start_update(jobs.damped_popularity_frame(stream), pop_sink, checkpoint)

    ratings, _ = _run_in_two_stages(spark, feed, start_pop)
    clean = clean_ratings(ratings)
    want = clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("t"))
    got = jobs.popularity_table(spark, pop_sink).select("movie_id", "n_ratings", "total")
    assert _rows(got) == _rows(want)

    def start_act(checkpoint):
        stream = jobs.rating_stream(spark, watched, max_files_per_trigger=2)
        return jobs.start_update(jobs.user_activity_frame(stream), act_sink, checkpoint)

    shutil.rmtree(feed[3])
    feed[3].mkdir()
    for f in feed[2][:3]:
        shutil.copy(feed[1] / f, feed[3] / f)
    _run_in_two_stages(spark, feed, start_act)
    got = jobs.latest_by_key(spark, act_sink, ["user_id"]).select("user_id", "n_rows")
    assert _rows(got) == _rows(ratings.groupBy("user_id").count())


def test_latest_ratings_after_restart(spark, feed):
    watched = str(feed[3])
    sink = new_dir(spark, "latest")

    def start(checkpoint):
        stream = jobs.rating_stream(spark, watched, max_files_per_trigger=1)
        return jobs.start_latest_ratings(stream, sink, checkpoint)

    ratings, _ = _run_in_two_stages(spark, feed, start)
    want = _rows(newest_rows(clean_ratings(ratings), 3).select("user_id", "movie_id", "rating", "ts", "recency_rank"))
    assert _rows(jobs.latest_ratings(spark, sink)) == want
    before = read_batches(spark, sink).count()
    assert compact(spark, sink, lambda rows: jobs.newest_candidates(rows).drop("recency_rank"))
    assert _rows(jobs.latest_ratings(spark, sink)) == want
    assert read_batches(spark, sink).count() < before


def test_weekly_counts_and_list_hits_after_restart(spark, feed):
    ratings, parts, files, watched = feed
    lists = ratings.groupBy("user_id").agg(F.array_agg("movie_id").alias("predicted"))
    lists = lists.withColumn("predicted", F.filter("predicted", lambda m: m % 2 == 0))
    frames = {
        "weekly": jobs.weekly_counts_frame,
        "hits": lambda stream: jobs.list_hits_frame(stream, lists, parts=2),
    }
    sinks = {name: new_dir(spark, name) for name in frames}
    checkpoints = {name: new_dir(spark, f"{name}_checkpoint") for name in frames}

    def run():
        for name, frame in frames.items():
            stream = jobs.rating_stream(spark, str(watched), max_files_per_trigger=3)
            jobs.start_update(frame(stream), sinks[name], checkpoints[name]).awaitTermination()

    run()
    for f in files[3:]:
        shutil.copy(parts / f, watched / f)
    run()
    week = F.timestamp_seconds(F.floor(F.col("ts") / 604_800) * 604_800).alias("window_start")
    clean = clean_ratings(ratings).select("movie_id", week)
    got = jobs.latest_by_key(spark, sinks["hits"], ["window_start"]).select("window_start", "n_ratings", "n_hits")
    want = clean.groupBy("window_start").agg(F.count("*"), F.count_if(F.col("movie_id") % 2 == 0))
    assert _rows(got) == _rows(want)
    got = jobs.latest_by_key(spark, sinks["weekly"], ["movie_id", "window_start"])
    repeated = got.groupBy("movie_id", "window_start").count().where("count > 1")
    assert repeated.isEmpty()
    assert got.join(clean.groupBy("movie_id", "window_start").count(), ["movie_id", "window_start"]).where(
        "n_ratings > count"
    ).isEmpty()


def test_weekly_counts_take_rows_of_any_delay_once(spark, tmp_path):
    day = 86_400
    newest, oldest = (1, 7, 4.0, 5000 * day), (2, 7, 2.0, 10 * day)
    batches = [[newest, newest], [oldest, newest], [oldest, (3, 7, 5.0, 10 * day), (3, 7, None, 10 * day)]]
    rows, sink, checkpoint = (new_dir(spark, name) for name in ("rows", "weeks", "weeks_checkpoint"))
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, RATINGS).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        query = jobs.start_weekly_counts(jobs.rating_stream(spark, str(tmp_path / "feed")), rows, sink, checkpoint)
        query.awaitTermination()
        assert query.lastProgress is None or not query.lastProgress["stateOperators"], f"state kept in batch {number}"
    got = jobs.weekly_counts(spark, sink).select(F.unix_timestamp("window_start"), "n_ratings", "mean_rating")
    assert _rows(got) == [(7 * day, 2, 3.5), (4998 * day, 1, 4.0)]


def test_ingest_drops_repeats_across_batches_without_state(spark, tmp_path):
    feed, clean, quarantine, checkpoint = str(tmp_path / "feed"), *(new_dir(spark, n) for n in ("c", "q", "cq"))
    good, bad = (1, 7, 4.0, 100), (1, 7, None, None)
    for batch in ([good, good, bad], [bad, good, (1, 7, 4.0, 101)]):
        spark.createDataFrame(batch, RATINGS).coalesce(1).write.mode("append").parquet(feed)
        query = jobs.start_ingest(jobs.rating_stream(spark, feed), clean, quarantine, checkpoint)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert _rows(jobs.read_appended(spark, clean)) == [good, (1, 7, 4.0, 101)]
    assert _rows(jobs.read_appended(spark, quarantine)) == [(*bad, "null_rating")]
