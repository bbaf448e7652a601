"""Intermediate tables in the shared folder, and small filters built from tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from rankkit.config import new_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and read them back.

    This cuts lineage: a lost executor costs no more than a reread."""
    path = new_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bitmap(rows: DataFrame, hashed: Column, log_bits: int) -> np.ndarray:
    """A filter of ``2**log_bits`` bits with the bit of each hash set.

    At most ``2**(log_bits - 6)`` rows reach the driver, however many hashes
    there are.  Members are always found; others pass at the rate of set bits."""
    bit = F.shiftrightunsigned(hashed, 64 - log_bits)
    words = (
        rows.select(F.shiftright(bit, 6).alias("word"), F.expr("1L").alias("one"), bit.alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(one, cast(bit & 63 as int)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (log_bits - 6), dtype=np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def in_bitmap(table: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Which hashes may be members of a filter that ``bitmap`` built."""
    bit = hashed >> np.uint64(64 - (int(len(table)).bit_length() + 5))
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
