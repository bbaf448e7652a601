"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rankkit.llm.storage import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The least node reachable from each node that has an edge: (node, root).

    Alternates the large-star and small-star steps, which need a number of
    rounds that grows with the logarithm of the longest path.  Every round is
    a grouped minimum and a join, so a node with very many edges is spread over
    tasks; each round's edges are written to the shared folder."""
    links = written(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
        )
        links = written(small.where("u != v").distinct(), "links")
