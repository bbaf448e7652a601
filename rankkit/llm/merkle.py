"""A Merkle manifest of a table: one root digest that vouches for every row.

Rows are the leaves of one tree per source, and the trees' roots are the leaves of
a tree over all sources.  On every level each node sends its digest to the computed
places of its siblings and an equijoin delivers them; the node in slot zero of a run
then emits the parent.  A row's siblings up to the root are its proof: with them,
anyone can check that row alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rankkit.llm.numbering import numbered
from rankkit.llm.storage import written

DIGEST_BYTES = 32
NODE = ["tree", "pos", "size", "hash"]
_PROOF = "array<struct<slot:int,siblings:binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of strings in a row, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row's fields in order.  Each counts as its length in UTF-8
    bytes, a colon and its value, so that no two rows read alike; null is ``-``."""
    text = [field.cast("string") for field in fields]
    return digest(
        *(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)
    )


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add each node's ``slot`` in its run and the digests of the others, in order.

    Further columns of the nodes stay with them."""
    more = [c for c in nodes.columns if c not in NODE]
    slot = F.col("pos") % fanout
    sent = nodes.select(
        "tree", "pos", "size", "hash", F.explode(F.sequence(F.lit(1), F.lit(fanout - 1))).alias("by")
    ).select(
        F.col("tree").alias("to_tree"),
        (F.col("pos") - slot + (slot + F.col("by")) % fanout).alias("to_pos"),
        "size",
        F.struct(slot.cast("int").alias("slot"), "hash").alias("sibling"),
    )
    sent = sent.where("to_pos < size").drop("size")
    met = nodes.join(sent, (F.col("tree") == F.col("to_tree")) & (F.col("pos") == F.col("to_pos")), "left")
    in_order = F.transform(F.array_sort(F.collect_list("sibling")), lambda s: F.hex(s["hash"]))
    siblings = F.unhex(F.array_join(in_order, "")).alias("siblings")
    return met.groupBy(*NODE).agg(siblings, *(F.first(c).alias(c) for c in more)).withColumn("slot", slot.cast("int"))


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the roots of some trees (tree, pos, size, hash), and the roots."""
    levels, roots = [], nodes.where("size = 1").select("tree", "hash")
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        level = written(_with_siblings(nodes.where("size > 1"), fanout), "manifest-level")
        levels.append(level)
        nodes = level.where("slot = 0").select(
            "tree",
            (F.col("pos") / fanout).cast("long").alias("pos"),
            F.ceil(F.col("size") / fanout).alias("size"),
            F.unhex(digest(_hex(F.col("hash")), _hex(F.col("siblings")))).alias("hash"),
        )
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "hash"))
        largest = -(-largest // fanout)
    return levels, written(roots, "manifest-roots")


def _climb(level: DataFrame, parents: DataFrame, fanout: int) -> DataFrame:
    """The proofs of a level's nodes, given their parents' (tree, pos, proof and more)."""
    parents = parents.withColumnsRenamed({"tree": "t", "pos": "p", "proof": "rest"})
    met = level.join(parents, (F.col("tree") == F.col("t")) & ((F.col("pos") / fanout).cast("long") == F.col("p")))
    proof = F.concat(F.array(F.struct("slot", "siblings")), "rest").cast(_PROOF)
    return met.withColumn("proof", proof).drop("t", "p", "rest", "size", "hash", "slot", "siblings")


def _prove(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The proofs of the lowest level's nodes and of lower trees' roots, given each
    root's own in ``tops`` (tree, proof and more)."""
    above = tops.withColumn("pos", F.lit(0).cast("long"))
    for level in reversed(levels):
        # A tree enters at the level below its root; until then its root waits in above.
        taller = level.select(F.col("tree").alias("t")).where("pos = 0")
        waiting = above.where("pos = 0").join(taller, F.col("tree") == F.col("t"), "left_anti")
        above = _climb(level, above, fanout).unionByName(waiting)
    return above


def merkle_manifest(
    leaves: DataFrame, id_col: str = "doc_id", source_col: str = "source", leaf_col: str = "leaf", fanout: int = 16
) -> DataFrame:
    """Build the manifest of a table of row digests (hex, as ``row_digest`` makes them).

    In each source, leaves ascend by id.  While a tree has several nodes, every
    ``fanout`` in a row (at the end perhaps fewer, even one) become the digest of
    their digests.  The sources' roots, ordered by source, likewise give the root.

    Returns all rows and columns as one struct ``row``, with ``subroot`` (of the
    source), ``root`` and ``proof``: per level, the row's ``slot`` and the
    ``siblings``' digests in order.  A null source is a source of its own and comes
    first, and so does a null id.  Rows that share an id are leaves each, ordered by
    digest; equal rows are interchangeable.  An empty table has no rows."""
    rows = written(
        leaves.select(
            F.struct(*(leaves[c] for c in leaves.columns)).alias("row"),
            F.col(source_col).alias("source"),
            F.col(id_col).alias("id"),
            F.unhex(leaf_col).alias("hash"),
        ),
        "manifest-leaves",
    )
    placed = written(numbered(rows, "source", ["id", "hash"]).withColumnRenamed("group_id", "tree"), "manifest-places")
    levels, subroots = _grow(placed.select(*NODE, "row"), fanout)

    over = numbered(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("source_tree"), "hash"), "all", ["source_tree"])
    over = written(over.withColumnRenamed("group_id", "tree"), "manifest-sources")
    upper, root = _grow(over.select(*NODE), fanout)
    top = root.select("tree", F.array().cast(_PROOF).alias("proof"), F.col("hash").alias("root"))
    source_proofs = _prove(upper, top, fanout)
    tops = written(
        over.select("pos", F.col("source_tree").alias("tree"), F.col("hash").alias("subroot"))
        .join(source_proofs.drop("tree"), "pos")
        .select("tree", "proof", "subroot", "root"),
        "manifest-tops",
    )
    # Rows stay with their leaves, so that no whole proof is shuffled.
    proved = placed.where("size = 1").select("tree", "row").join(tops, "tree")
    if levels:
        proved = _climb(levels[0], _prove(levels[1:], tops, fanout), fanout).drop("pos").unionByName(proved)
    return proved.select("row", _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"), "proof")


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings' digests of a proof, from the leaf up."""
    return digest(F.aggregate(proof, F.lit(""), lambda all_, level: F.concat(all_, _hex(level["siblings"]))))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to.  A leaf whose row was changed
    leads to another root than the manifest's."""

    def up(node: Column, level: Column) -> Column:
        digests, left = _hex(level["siblings"]), level["slot"] * (2 * DIGEST_BYTES)
        return digest(F.substring(digests, F.lit(1), left), node, F.substring(digests, left + 1, F.length(digests)))

    return F.aggregate(proof, leaf, up)
