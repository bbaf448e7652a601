"""Seeded, repeatable hashing of ids.

Shuffles order ids by ``md5('<seed>:<id>')`` as lower-case hex text, and
samples or picks read the first 8 hex digits of ``md5('<seed>:<name>:<id>')``
as an unsigned integer.  Both depend only on the id, so adding rows or
repartitioning never changes an earlier choice, and any SQL engine with md5
reproduces them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shuffle_key(seed: int, id_col: Column) -> Column:
    """Lower-case hex md5 of ``'<seed>:<id>'``; sort by it, then by id."""
    return F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))


def draw(seed: int, name: str, id_col: Column) -> Column:
    """Integer in [0, 2^32) from the first 8 hex digits of a named md5."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{name}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def unit_draw(seed: int, name: str, id_col: Column) -> Column:
    """The named draw scaled to [0, 1)."""
    return draw(seed, name, id_col) / F.lit(float(2**32))
