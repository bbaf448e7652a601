"""Mix sources of text to target weights.

Targets come from capped water-filling: a source whose share would need more
than the allowed number of epochs stops there, and what is left over goes to the
others by weight.  Documents are then drawn by a seeded hash: everyone gets the
whole epochs, and as many as fit get one more.  All steps are DataFrame
functions; documents that do not fit are passed over until no other fits.  Where
more than half of a source gets one more, the rest is drawn instead, so that one long
document cannot leave a large gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rankkit.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
LANES = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has a row for each source.  Sources in order of code points, null
    last, weigh ``weights``, repeated.  Filled in order of size per weight, the
    sources that reach their cap come first, so running sums find the level."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    left = F.greatest(total - F.coalesce(F.sum("cap").over(before), F.lit(0.0)), F.lit(0.0))
    levelled = weighed.withColumn("level", left / F.sum("weight").over(onward))
    # The first source below its cap sets the level; those after it show less.
    free = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return levelled.withColumn("free_level", free).select(
        "source",
        "source_size",
        F.when(F.col("free_level").isNull(), F.col("cap"))
        .otherwise(F.least("cap", F.col("free_level") * F.col("weight")))
        .alias("target"),
    )


def _take_what_fits(rows: DataFrame, room: DataFrame) -> DataFrame:
    """Set ``more`` for further documents, in drawn order, up to the ``room`` of
    their source (s).  Those larger than the room are passed over.

    ``place_size`` is the size of all rows that share a place in the order."""
    place = Window.partitionBy("source", "lane", "draw", "id", "size")
    placed = rows.withColumn("place_size", F.sum("size").over(place)).join(
        F.broadcast(room), F.col("source").eqNullSafe(F.col("s"))
    ).drop("s")
    fits = ~F.col("more") & (F.col("room") > 0) & (F.col("place_size") <= F.col("room"))
    placed = placed.withColumn("fitting", F.when(fits, F.col("size")).otherwise(0))
    # Running sums inside lanes of a source and over its lanes: no source, however
    # large, is ordered in one task.
    earlier = Window.partitionBy("l_source").orderBy("l").rowsBetween(Window.unboundedPreceding, -1)
    lanes = (
        placed.groupBy(F.col("source").alias("l_source"), F.col("lane").alias("l")).agg(F.sum("fitting").alias("lane_size"))
        .withColumn("offset", F.coalesce(F.sum("lane_size").over(earlier), F.lit(0)))
        .drop("lane_size")
    )
    upto = F.col("offset") + F.sum("fitting").over(Window.partitionBy("source", "lane").orderBy("draw", "id", "size"))
    return (
        placed.join(lanes, F.col("source").eqNullSafe(F.col("l_source")) & (F.col("lane") == F.col("l")))
        .withColumn("upto", upto)
        .withColumn("more", F.col("more") | (fits & (F.col("upto") <= F.col("room"))))
        .select("id", "source", "size", "draw", "lane", "more", "place_size")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """How often a training mix repeats each document.

    Sizes are words.  The mix takes ``share`` times all words in total.  Returns
    a row for each row: the id, ``size``, ``source_size``, ``target`` (of its
    source), ``copies`` and ``taken`` (size times copies).  Within a source, all
    documents get the whole part of target / source_size; in a seeded order of
    ids, those that fit get one more, until no other fits.  Past half of the source,
    documents to leave out are drawn in the same way.  No document gets more than
    ``max_epochs`` copies.  Null sources are one source.  Null and empty texts have size 0.
    Rows that repeat an id and a text share one place in the order."""
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"),
        ).withColumn("lane", F.pmod("draw", F.lit(LANES))),
        "mix-sizes",
    )
    targets = written(
        source_targets(
            rows.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), share, max_epochs
        ),
        "mix-targets",
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn("room", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = targets.withColumn("inverse", 2 * F.col("room") > F.col("source_size"))
    drawn_size = F.when(F.col("inverse"), F.col("source_size") - F.col("room")).otherwise(F.col("room"))
    room = targets.select(F.col("source").alias("s"), drawn_size.alias("room"))
    drawn = written(_take_what_fits(rows.withColumn("more", F.lit(False)), room), "mix-drawn")
    while True:
        used = drawn.where("more").groupBy(F.col("source").alias("u")).agg(F.sum("size").alias("used"))
        left = room.join(used, F.col("s").eqNullSafe(F.col("u")), "left").select(
            "s", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room")
        )
        fitting = drawn.where("not more and place_size > 0").join(F.broadcast(left), F.col("source").eqNullSafe(F.col("s")))
        if fitting.where("place_size <= room").isEmpty():
            break
        drawn = written(_take_what_fits(drawn.drop("place_size"), left), "mix-drawn")
    copies = (F.col("whole") + (F.col("more") != F.col("inverse")).cast("long")).cast("long")
    return drawn.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
