"""The command-line split job writes a labelled split and never overwrites one."""

import pytest
from pyspark.sql import functions as F

from rankkit import cli
from rankkit.config import new_dir


def test_split_command(spark, small_dir):
    target = new_dir(spark, "cli_split")
    cli.main(["split", "--size", "small", "--data", small_dir, "--out", target])
    split = spark.read.parquet(target)
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "validation", "test"}
    assert split.where(F.col("recency_rank") < 1).count() == 0
    with pytest.raises(FileExistsError):
        cli.main(["split", "--size", "small", "--data", small_dir, "--out", target])
