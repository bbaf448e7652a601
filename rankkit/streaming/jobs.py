"""Structured Streaming jobs over the rating feed.

The feed is read with the file source (a folder or glob of Parquet files, in
arrival order).  Every job writes each micro-batch into its own folder
``<sink>/batch=<id>`` with ``foreachBatch`` in overwrite mode: a batch that
is replayed after a failure rewrites exactly its own folder, and Spark's
checkpoint (offsets, commits and state) decides which batches are replayed.
So a job stopped at any point and restarted from its checkpoint ends with the
same tables as one uninterrupted run.

Ingest and weekly counts drop exact repeats by looking at what earlier batches wrote,
so they keep no rows in the state store.  Running aggregates in update mode use it; their
outputs are read back as the latest emitted row per key.  ``batches.compact``
merges the files of old batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankkit.config import new_dir, written
from rankkit.functions.ratings import is_clean, rejection_reason
from rankkit.operators.split import newest_rows
from rankkit.schemas import RATINGS
from rankkit.sources.dumps import parse_rec_lists
from rankkit.sources.tables import read_table
from rankkit.streaming.batches import batch_writer, compact, newest_by_key, read_batches, unseen_rows

PRIOR = 100
WEEK_SECONDS = 604_800
RATING_COLS = ["user_id", "movie_id", "rating", "ts"]


def feed_path(data_dir: str, table: str = "ratings") -> str:
    """A file-source path matching the one Parquet file of a feed table."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _clean_distinct(stream: DataFrame) -> DataFrame:
    return stream.where(is_clean(F.col("rating"), F.col("ts"))).dropDuplicates(RATING_COLS)


def _start(
    frame: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str,
    available_now: bool = True,
) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_by_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Rows of the greatest batch that emitted each key."""
    return newest_by_key(read_batches(spark, sink), keys).drop("batch")


# ------------------------------------------------------------ clean ingest


def start_ingest(stream: DataFrame, clean_sink: str, quarantine_sink: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Validate, drop exact repeats across batches, and write the clean rows and
    the quarantine (with reason) of every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_rows(batch, batch_id, [clean_sink, quarantine_sink], RATING_COLS, "ts")
        tagged = rows.withColumn("reason", rejection_reason(F.col("rating"), F.col("ts"))).persist()
        try:
            tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                f"{clean_sink}/batch={batch_id:012d}"
            )
            tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
                f"{quarantine_sink}/batch={batch_id:012d}"
            )
        finally:
            tagged.unpersist()

    return _start(stream, write, checkpoint, "append", available_now)


def read_appended(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink).drop("batch")


# ------------------------------------------------------- running aggregates


def damped_popularity_frame(stream: DataFrame) -> DataFrame:
    return _clean_distinct(stream).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total")
    )


def user_activity_frame(stream: DataFrame) -> DataFrame:
    return stream.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))


def weekly_counts_frame(stream: DataFrame, lateness: str = "90 days") -> DataFrame:
    """Counts per movie and UTC week (weeks start at multiples of 7 days
    after the epoch, so on Thursdays).  The watermark trails the newest
    event time by ``lateness`` and only bounds the state kept: it must stay
    above the feed's largest delay so that no late row is dropped."""
    timed = _clean_distinct_with_time(stream, lateness)
    week = F.window("event_time", "7 days")
    return timed.groupBy("movie_id", week.alias("w")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    ).select("movie_id", F.col("w.start").alias("window_start"), "n_ratings", "mean_rating")


def _clean_distinct_with_time(stream: DataFrame, lateness: str) -> DataFrame:
    timed = stream.where(is_clean(F.col("rating"), F.col("ts"))).withColumn(
        "event_time", F.timestamp_seconds("ts")
    ).withWatermark("event_time", lateness)
    return timed.dropDuplicates([*RATING_COLS, "event_time"])


def start_weekly_counts(stream: DataFrame, rows_sink: str, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Write what each batch adds to the counts per movie and week.

    ``rows_sink`` gets the clean rows that are new, so that repeats in later batches
    count once.  A row counts in its own week however late it comes."""
    write_rows, write_counts = batch_writer(rows_sink), batch_writer(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_rows(unseen_rows(batch, batch_id, [rows_sink], RATING_COLS, "ts").select(*RATING_COLS), batch_id)
        new = batch.sparkSession.read.schema(RATINGS).parquet(f"{rows_sink}/batch={batch_id:012d}")
        week = F.timestamp_seconds(F.floor(F.col("ts") / WEEK_SECONDS) * WEEK_SECONDS)
        added = new.groupBy("movie_id", week.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total")
        )
        write_counts(added, batch_id)

    return _start(stream.where(is_clean(F.col("rating"), F.col("ts"))), write, checkpoint, "append", available_now)


def weekly_counts(spark: SparkSession, sink: str) -> DataFrame:
    """movie_id, window_start, n_ratings, mean_rating over all batches so far."""
    return read_batches(spark, sink).groupBy("movie_id", "window_start").agg(
        F.sum("n_ratings").alias("n_ratings"), (F.sum("total") / F.sum("n_ratings")).alias("mean_rating")
    )


def start_update(frame: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(frame, batch_writer(sink), checkpoint, "update", available_now)


def list_hits_frame(stream: DataFrame, lists: DataFrame, parts: int = 16) -> DataFrame:
    """Per UTC week, the ratings of users with a list (user_id, predicted) and how
    many of them are for a movie on it.

    Lists are cut into ``parts`` by movie, so the rows of one busy account meet
    its list in several tasks."""
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    cut = lists.select("user_id", "predicted", part).select(
        "user_id", "part", F.filter("predicted", lambda m: F.pmod(m, F.lit(parts)) == F.col("part")).alias("listed")
    )
    counted = _clean_distinct(stream).withColumn("part", F.pmod("movie_id", F.lit(parts))).join(cut, ["user_id", "part"])
    week = F.timestamp_seconds(F.floor(F.col("ts") / WEEK_SECONDS) * WEEK_SECONDS)
    return counted.groupBy(week.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_if(F.array_contains("listed", F.col("movie_id"))).alias("n_hits")
    )


# ------------------------------------------------------ newest rows per user


def newest_candidates(rows: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` newest distinct rows, whatever batches they came in."""
    return newest_rows(rows.dropDuplicates(RATING_COLS), n)


def start_latest_ratings(stream: DataFrame, sink: str, checkpoint: str, n: int = 3,
                         available_now: bool = True) -> StreamingQuery:
    """Write the ``n`` newest clean rows of each user in each micro-batch.

    A row outside them in its own batch is outside them for good, so these rows are
    all the state there is; compaction with ``newest_candidates`` keeps it small."""
    write = batch_writer(sink)

    def write_newest(batch: DataFrame, batch_id: int) -> None:
        write(newest_candidates(batch, n).select(*RATING_COLS), batch_id)

    return _start(stream.where(is_clean(F.col("rating"), F.col("ts"))), write_newest, checkpoint, "append", available_now)


def latest_ratings(spark: SparkSession, sink: str, n: int = 3) -> DataFrame:
    """Per user, the ``n`` newest distinct clean rows of all batches so far."""
    return newest_candidates(read_batches(spark, sink), n).select(*RATING_COLS, "recency_rank")


# ------------------------------------------------------------ runnable jobs


def _run(spark: SparkSession, name: str, build: Callable[[DataFrame], DataFrame], data_dir: str) -> str:
    sink = new_dir(spark, f"{name}_out")
    checkpoint = new_dir(spark, f"{name}_checkpoint")
    frame = build(rating_stream(spark, feed_path(data_dir)))
    start_update(frame, sink, checkpoint).awaitTermination()
    return sink


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rating table built by the streaming ingest."""
    clean, quarantine = new_dir(spark, "stream_clean"), new_dir(spark, "stream_quarantine")
    checkpoint = new_dir(spark, "stream_ingest_checkpoint")
    start_ingest(rating_stream(spark, feed_path(data_dir)), clean, quarantine, checkpoint).awaitTermination()
    return read_appended(spark, clean).select(*RATING_COLS)


def popularity_table(spark: SparkSession, sink: str, prior: float = PRIOR) -> DataFrame:
    rows = latest_by_key(spark, sink, ["movie_id"])
    return rows.select(
        "movie_id", "n_ratings", "total",
        F.try_divide(F.col("total"), F.col("n_ratings") + F.lit(prior)).alias("popularity"),
    )


def stream_damped_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity_table(spark, _run(spark, "stream_popularity", damped_popularity_frame, data_dir))


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    sink = _run(spark, "stream_activity", user_activity_frame, data_dir)
    return latest_by_key(spark, sink, ["user_id"]).select("user_id", "n_rows")


def stream_weekly_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, sink = new_dir(spark, "stream_weekly_rows"), new_dir(spark, "stream_weekly_out")
    stream = rating_stream(spark, feed_path(data_dir))
    start_weekly_counts(stream, rows, sink, new_dir(spark, "stream_weekly_checkpoint")).awaitTermination()
    return weekly_counts(spark, sink)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    sink, checkpoint = new_dir(spark, "stream_latest"), new_dir(spark, "stream_latest_checkpoint")
    start_latest_ratings(rating_stream(spark, feed_path(data_dir)), sink, checkpoint).awaitTermination()
    return latest_ratings(spark, sink)


def ingest_and_compact(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The clean table after ingesting ``source`` in small batches and merging their files."""
    clean, quarantine = new_dir(spark, "stream_clean"), new_dir(spark, "stream_quarantine")
    stream = rating_stream(spark, source, files_per_batch)
    start_ingest(stream, clean, quarantine, new_dir(spark, "stream_ingest_checkpoint")).awaitTermination()
    compact(spark, clean)
    compact(spark, quarantine)
    return read_appended(spark, clean).select(*RATING_COLS)


def stream_list_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of incoming ratings that fall on the user's dumped list."""
    lists = written(parse_rec_lists(read_table(spark, data_dir, "rec_lines")), "rec_lists")
    sink = _run(spark, "stream_list_hits", lambda stream: list_hits_frame(stream, lists), data_dir)
    return latest_by_key(spark, sink, ["window_start"]).select(
        "window_start", "n_ratings", "n_hits", (F.col("n_hits") / F.col("n_ratings")).alias("hit_share")
    )
