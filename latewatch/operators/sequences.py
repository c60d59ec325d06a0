"""Order-dependent operators (previous event, sessions) that scale past hot keys.

A window over a whole key (one revision, one environment) would put all of
its rows in one task. Instead rows are ordered inside (key, time bucket)
partitions, and the only cross-bucket facts needed (the last timestamp of the
previous non-empty bucket, the last session start before a bucket) come from a
small per-(key, bucket) table. Results equal a window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.columns import floor_time, join_null_safe, seconds_between


def with_previous_ts(df: DataFrame, keys: Sequence[str], ts: str, bucket_seconds: int = 3600, out: str = "prev_ts") -> DataFrame:
    """Add `out`: the greatest `ts` strictly before this row's position in `ts` order within `keys`
    (null for the first row of a key). Rows with equal `ts` are consecutive; the later ones get that `ts`."""
    b = df.withColumn("_bucket", floor_time(F.col(ts), bucket_seconds))
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    b = b.withColumn("_lag_in_bucket", F.lag(ts).over(w))
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max(ts).alias("_bucket_max"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_prev_bucket_max", F.lag("_bucket_max").over(wb)).drop("_bucket_max")
    joined = join_null_safe(b, per_bucket, [*keys, "_bucket"])
    return joined.withColumn(out, F.coalesce(F.col("_lag_in_bucket"), F.col("_prev_bucket_max"))).drop(
        "_lag_in_bucket", "_prev_bucket_max"
    )


def with_session_start(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: float, bucket_seconds: int = 3600) -> DataFrame:
    """Add `session_start`: the first `ts` of the activity session holding the row.

    A session is a maximal run of rows (per key, by `ts`) in which each row is at
    most `gap_seconds` after the previous one.
    """
    p = with_previous_ts(df, keys, ts, bucket_seconds)
    starts = p.withColumn(
        "_start",
        F.when(F.col("prev_ts").isNull() | (seconds_between(F.col(ts), F.col("prev_ts")) > F.lit(float(gap_seconds))), F.col(ts)),
    )
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    starts = starts.withColumn("_start_in_bucket", F.max("_start").over(w))
    per_bucket = starts.groupBy(*keys, "_bucket").agg(F.max("_start").alias("_bucket_last_start"))
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_start_before", F.max("_bucket_last_start").over(wb)).drop("_bucket_last_start")
    joined = join_null_safe(starts, per_bucket, [*keys, "_bucket"])
    return joined.withColumn("session_start", F.coalesce(F.col("_start_in_bucket"), F.col("_start_before"))).drop(
        "_start", "_start_in_bucket", "_start_before", "_bucket", "prev_ts"
    )
