"""Each stage keeps and drops the documents it should, odd rows and columns included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, row_key int"
WORDS = ["stone", "river", "cloud", "lamp", "seven", "green", "walk", "door", "night", "paper", "glass", "song"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """A made-up benchmark of one item and labels of the made-up documents."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("b1", prose(99, 40))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    rows = [(i, t, None, f"s{i % 2}" if i % 5 else None, None, "own", 7) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def kept(spark, stage, docs, data_dir):
    found = stage(spark, docs, data_dir)
    assert set(found.columns) == set(docs.columns)
    rows = found.collect()
    assert all(r["row_key"] == 7 for r in rows)
    return sorted((r["doc_id"] for r in rows), key=str), rows


def test_low_quality_goes(spark, data_dir):
    texts = [(i, (prose(i, 60) + ".") if i % 2 else "$$ buy now !!! 0000\n" * 9) for i in range(40)]
    found, _ = kept(spark, pipeline.drop_low_quality, frame(spark, texts + [(101, None), (102, "")] + texts[:2]), data_dir)
    assert [i for i in found if i < 100] == sorted([*(i for i in range(40) if i % 2), 1], key=str)


def test_exact_copies_go(spark, data_dir):
    texts = [(1, "Same Text"), (2, "same text"), (3, None), (4, ""), (5, "other"), (5, "other"), (5, "same id")]
    assert kept(spark, pipeline.drop_exact_copies, frame(spark, texts), data_dir)[0] == [2, 4, 5, 5]


def test_near_copies_go(spark, data_dir):
    base = prose(1, 300)
    texts = [(1, base), (2, base + " end"), (3, prose(2, 300)), (4, None), (5, ""), (6, "one")]
    assert kept(spark, pipeline.drop_near_copies, frame(spark, texts), data_dir)[0] == [1, 3, 4, 5, 6]


def test_contaminated_documents_go(spark, data_dir):
    texts = [(1, prose(99, 40) + " more"), (2, prose(3, 200)), (3, None), (4, ""), (2, prose(3, 200))]
    assert kept(spark, pipeline.drop_contaminated, frame(spark, texts), data_dir)[0] == [2, 2, 3, 4]


def test_mix_meets_targets(spark, data_dir):
    texts = [(i, prose(i, 5 + i % 40)) for i in range(300)] + [(900, None), (901, "")]
    _, rows = kept(spark, pipeline.mix_to_weights, frame(spark, texts), data_dir)
    assert {r["copies"] for r in rows} <= {1, 2}
    total = sum(len((t or "").split()) for _, t in texts)
    taken = sum(r["copies"] * len((r["text"] or "").split()) for r in rows)
    assert abs(taken - 1.5 * total) < 0.01 * total


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_empty_tables_stay_empty(spark, data_dir, name, stage):
    assert stage(spark, frame(spark, [(1, "x")]).where(F.lit(False)), data_dir).count() == 0
