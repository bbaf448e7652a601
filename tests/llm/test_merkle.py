import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankkit.llm.merkle import folded_root, merkle_manifest, proof_digest, row_digest

SCHEMA = "doc_id long, text string, source string, tree int, row string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def grow(nodes, fanout):
    """The root, and for each node the siblings of all levels."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            low = p - p % fanout
            proofs[i] += [d for q, d in enumerate(nodes[low : low + fanout], low) if q != p]
            place[i] = p // fanout
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows, fanout):
    sources = defaultdict(list)
    for row in rows:
        sources[row[2]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((ordered, *grow([leaf_of(r) for r in ordered], fanout)))
    root, upper = grow([subroot for _, subroot, _ in trees], fanout)
    return sorted(
        (str(row[0]), leaf_of(row), subroot, root, sha(*proof, *above))
        for (ordered, subroot, proofs), above in zip(trees, upper)
        for row, proof in zip(ordered, proofs)
    )


def manifest(spark, rows, fanout):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"), F.col("source")))
    return merkle_manifest(leaves, fanout=fanout)


@pytest.mark.parametrize("fanout,n", [(3, 75), (16, 700), (16, 1)])
def test_manifest_matches_recomputation(spark, fanout, n):
    sizes = {"hot": n, None: n // 20, "é": 1, "z": fanout + 1, "Z": 0}
    rows = [
        (1000 * i + j * j, None if j % 7 == 3 else "aB ü" * j, name, 1, "x")
        for i, (name, size) in enumerate(sizes.items())
        for j in range(size)
    ]
    rows += [(None, None, "z", None, None), (5, "twice", "z", 1, "x"), (5, "twice", "z", 1, "x"), (5, "", "z", 1, "x")]
    found = manifest(spark, rows, fanout)
    found = found.withColumn("folded", folded_root(F.col("row.leaf"), F.col("proof")))
    found = found.select("row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("proof")), "folded").collect()
    assert sorted((str(r[0]), *r[1:5]) for r in found) == expected(rows, fanout)
    assert all(r["folded"] == r["root"] for r in found)


def test_changed_row_leads_to_another_root(spark):
    rows = [(i, f"text {i}", f"s{i % 3}", 1, "") for i in range(60)]
    changed = F.when(F.col("row.doc_id") % 5 == 0, F.sha2(F.lit("changed").cast("binary"), 256)).otherwise(F.col("row.leaf"))
    found = manifest(spark, rows, 4).select("row.doc_id", (folded_root(changed, F.col("proof")) == F.col("root")).alias("holds"))
    assert {r["doc_id"]: r["holds"] for r in found.collect()} == {i: i % 5 != 0 for i in range(60)}


def test_empty_table_has_no_rows(spark):
    assert manifest(spark, [], 16).count() == 0
