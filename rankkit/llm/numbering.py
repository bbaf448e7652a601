"""Number the rows of groups of any size without ordering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from rankkit.llm.storage import written


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's place in its group from 0 (``pos``), the group's ``size`` and
    its number (``group_id``).  Nulls come first, and ids ascend with the groups.

    Rows are dealt to tasks by ranges of (group, order) and written, so a group of
    any size is sorted by many tasks; only one row per group and task is summed up."""
    by = [F.col(c).asc_nulls_first() for c in (group, *order)]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    dealt = written(dealt.withColumn("at", F.monotonically_increasing_id()), "numbered")
    dealt = dealt.withColumn("part", F.shiftright("at", 33))
    spans = dealt.groupBy(F.col("part").alias("p"), F.col(group).alias("g")).agg(
        F.min("at").alias("first"), F.count("*").alias("n")
    )
    same = Window.partitionBy("g")
    earlier = same.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "p", "g",
        F.min("first").over(same).alias("group_id"),
        F.sum("n").over(same).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    found = dealt.join(spans, (F.col("part") == F.col("p")) & F.col(group).eqNullSafe(F.col("g")))
    return found.select("group_id", (F.col("at") + F.col("shift")).alias("pos"), "size", *rows.columns)
