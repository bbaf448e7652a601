"""Compaction of tables that streams write: every finished batch counts once."""

import pytest
from pyspark.sql import functions as F

from rankkit.config import finished_children, new_dir
from rankkit.streaming.batches import batch_writer, compact, newest_by_key, read_batches, superseded, unseen_rows


def _write(spark, sink, *batches):
    for b in batches:
        batch_writer(sink)(spark.range(b * 10, b * 10 + 10).coalesce(1), b)


def _ids(spark, sink):
    return sorted(r["id"] for r in read_batches(spark, sink).collect())


def test_each_batch_counts_once_at_every_point(spark):
    sink = new_dir(spark, "batches")
    _write(spark, sink, *range(6))
    reader = read_batches(spark, sink)
    merged = compact(spark, sink)
    assert merged.endswith("000000000000-000000000004")
    assert _ids(spark, sink) == list(range(60))
    assert reader.count() == 60, "who began to read before still finds all files"
    assert compact(spark, sink) is None
    # The newest batch is repeated after a failure, and the stream goes on.
    _write(spark, sink, 5, 6, 7)
    assert _ids(spark, sink) == list(range(80))
    compact(spark, sink)
    assert _ids(spark, sink) == list(range(80))
    assert len(superseded(spark, sink)) >= 7


def test_number_of_files_stays_small(spark):
    sink = new_dir(spark, "many")
    for b in range(17):
        _write(spark, sink, b)
        compact(spark, sink)
    assert _ids(spark, sink) == list(range(170))
    assert len(read_batches(spark, sink).inputFiles()) <= 6


def test_stopped_compaction_is_run_again(spark):
    sink = new_dir(spark, "stopped")
    _write(spark, sink, *range(4))

    def stop(rows):
        return rows.withColumn("id", F.when(F.col("id") == 15, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))

    with pytest.raises(Exception, match="stopped"):
        compact(spark, sink, stop)
    assert not finished_children(spark, f"{sink}.merged")
    assert _ids(spark, sink) == list(range(40))
    assert compact(spark, sink)
    assert _ids(spark, sink) == list(range(40))


def test_replaced_rows_can_be_dropped(spark):
    sink = new_dir(spark, "running")
    for b in range(4):
        batch_writer(sink)(spark.createDataFrame([("a", b), (f"b{b}", b)], "k string, n int"), b)
    want = {("a", 3), ("b0", 0), ("b1", 1), ("b2", 2), ("b3", 3)}
    compact(spark, sink, lambda rows: newest_by_key(rows, ["k"]))
    rows = read_batches(spark, sink)
    assert rows.count() == 6
    assert {(r["k"], r["n"]) for r in newest_by_key(rows, ["k"]).collect()} == want


def test_nothing_written_yet(spark):
    sink = new_dir(spark, "none")
    assert compact(spark, sink) is None
    with pytest.raises(FileNotFoundError):
        read_batches(spark, sink)


def test_repeats_of_earlier_batches_are_found_in_one_grouping(spark, capsys):
    schema = "id long, ts long, note string"
    kept, rejected = new_dir(spark, "kept"), new_dir(spark, "rejected")
    batch_writer(kept)(spark.createDataFrame([(1, 5, "a"), (None, 6, "a")], schema), 0)
    batch_writer(rejected)(spark.createDataFrame([(2, None, "a"), (3, 9, "a")], schema), 0)
    rows = [(1, 5, "b"), (None, 6, "b"), (2, None, "b"), (3, 8, "b"), (4, None, "b"), (4, None, "b"), (None, 7, "b")]
    found = unseen_rows(spark.createDataFrame(rows, schema), 1, [kept, rejected], ["id", "ts"], "ts")
    assert found.columns == ["id", "ts", "note"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(3, 8, "b"), (4, None, "b"), (None, 7, "b")], key=str)
    found.explain()
    assert "Join" not in capsys.readouterr().out
