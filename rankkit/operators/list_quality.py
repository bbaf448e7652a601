"""Do recommendation lists open up the catalogue, or repeat the same few hits?"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankkit.config import written


def mean_distances(genres: Sequence[np.ndarray], depths: Sequence[int]) -> list[float | None]:
    """Mean Jaccard distance of all pairs among the first entries, for each depth.

    ``genres`` has the distinct genre numbers of each entry.  Two entries without any
    genre are 0 apart; a depth with fewer than two entries gives None."""
    size = np.array([len(g) for g in genres], dtype=np.int64)
    distinct, at = np.unique(np.concatenate([np.zeros(0, np.int64), *genres]), return_inverse=True)
    has = np.zeros((len(size), len(distinct)), dtype=np.float32)
    has[np.repeat(np.arange(len(size)), size), at] = 1
    common = (has @ has.T).astype(float)
    either = size[:, None] + size - common
    distance = np.where(either > 0, 1 - common / np.maximum(either, 1), 0.0)
    counts = [min(d, len(size)) for d in depths]
    return [float(distance[:n, :n].sum() / (n * (n - 1))) if n > 1 else None for n in counts]


def list_distances(batches: Iterator[pa.RecordBatch], depths: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """``mean_distances`` of each list, a row with the genre numbers of its entries.

    Genres stay in one array for all lists; only one list at a time is cut into entries."""
    for batch in batches:
        lists, entries = batch.column(0), batch.column(0).values
        starts, cuts, flat = lists.offsets.to_numpy(), entries.offsets.to_numpy(), entries.values.to_numpy()
        found = [
            mean_distances([flat[cuts[i]:cuts[i + 1]] for i in range(first, end)], depths)
            for first, end in zip(starts[:-1], starts[1:])
        ]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64()))], names=["distances"])


def list_quality(entries: DataFrame, catalogue: DataFrame, ratings: DataFrame, depths: Sequence[int] = (50, 100, 200)) -> DataFrame:
    """Catalogue use of lists (user_id, pos, movie_id) cut at each depth ``k``.

    Later repeats of a movie and movies missing from ``catalogue`` (movie_id, genres)
    are passed over.  ``coverage`` is the share of the catalogue that is on a list;
    ``gini`` says how unevenly lists use it (0: all movies alike); ``novelty`` is the
    mean of log2(users / raters of the movie) over entries that someone rated;
    ``diversity`` is the mean genre distance of pairs on a list.  Without any list
    there are no rows."""
    first = entries.groupBy("user_id", "movie_id").agg(F.min("pos").alias("pos"))
    coded = catalogue.select("movie_id", F.array_distinct(F.transform("genres", lambda g: F.xxhash64(g))).alias("genres"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("pos"))
    placed = first.join(coded, "movie_id").withColumn("place", place).where(F.col("place") <= max(depths))
    placed = written(placed.select("user_id", "place", "movie_id", "genres"), "placed_entries")

    depth = F.explode(F.filter(F.array(*map(F.lit, depths)), lambda k: k >= F.col("place"))).alias("k")
    on_lists = placed.select("movie_id", depth).groupBy("k", "movie_id").agg(F.count("*").alias("lists"))
    raters = ratings.select("user_id", "movie_id").distinct().groupBy("movie_id").agg(F.count("*").alias("raters"))
    users = ratings.select(F.count_distinct("user_id").alias("n")).scalar()
    on_lists = on_lists.join(raters, "movie_id", "left").withColumn("surprise", F.log2(users / F.col("raters")))

    # Movies on equally many lists hold neighbouring ranks, so their sum needs no global order.
    alike = on_lists.groupBy("k", "lists").agg(
        F.count("*").alias("movies"),
        F.sum("surprise").alias("surprise"),
        F.count("surprise").alias("rated"),
    )
    fewer = Window.partitionBy("k").orderBy(F.col("lists").desc())
    total = catalogue.select(F.count("*").alias("n")).scalar()
    alike = alike.withColumn("more", F.sum("movies").over(fewer) - F.col("movies")).withColumn("total", total)
    used = alike.groupBy("k").agg(
        (F.sum("movies") / F.max("total")).alias("coverage"),
        (
            F.sum(F.col("lists") * F.col("movies") * (F.col("total") - 2 * F.col("more") - F.col("movies")))
            / (F.max("total") * F.sum(F.col("lists") * F.col("movies")))
        ).alias("gini"),
        F.try_divide(F.sum(F.col("lists") * F.col("surprise")), F.sum(F.col("lists") * F.col("rated"))).alias("novelty"),
    )

    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "genres"))), lambda e: e["genres"])
    by_list = placed.groupBy("user_id").agg(in_order.alias("genres")).select("genres")
    by_list = by_list.mapInArrow(lambda batches: list_distances(batches, depths), "distances array<double>")
    spread = by_list.select(F.posexplode("distances").alias("i", "distance")).groupBy("i").agg(
        F.count("*").alias("n_lists"), F.avg("distance").alias("diversity")
    )
    spread = spread.withColumn("k", F.element_at(F.array(*map(F.lit, depths)), F.col("i") + 1))
    return used.join(spread, "k").select("k", "n_lists", "coverage", "gini", "novelty", "diversity")
