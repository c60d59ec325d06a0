"""Places of rows in a sorted order, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.store import stored


def numbered(rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """`rows` with the place of each, from 0, among those with equal `by`, in the given order.

    Rows are dealt by ranges of `by` and `order`, so a group of any size is spread over as
    many tasks as it needs; only the number of rows that each task holds of each group is
    summed up. `by` holds no nulls. `rows` is read twice: pass a stored table.
    """
    keys = [*map(F.col, by), *(F.col(c) if isinstance(c, str) else c for c in order)]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # ids rise within a task, and from one task to the next
    dealt = stored(dealt.withColumn("_row", F.monotonically_increasing_id()), "sorted-rows")
    dealt = dealt.withColumn("_task", F.shiftright("_row", 33))
    parts = dealt.groupBy(*by, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    place = F.col("_before") + F.col("_row") - F.col("_first")
    return dealt.join(parts, [*by, "_task"]).select(*rows.columns, place.alias(name))
