"""Deployment history: traffic periods, configured shares and the split in force.

`traffic_splits` is a small, fixed table (one row per deployment change). Its
size is checked before it is broadcast against the log, so joining millions of
log rows to it doesn't shuffle the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch import contract as C

MAX_BROADCAST_SPLITS = 100_000
END_OF_HISTORY = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def checked_small(df: DataFrame, limit: int = MAX_BROADCAST_SPLITS) -> DataFrame:
    """`df`, marked for broadcast if it holds at most `limit` rows; else Spark chooses how to join it."""
    return F.broadcast(df) if df.count() <= limit else df


def distinct_splits(splits: DataFrame) -> DataFrame:
    """One row per (revision, effective_from): rows equal in those are copies."""
    return splits.dropDuplicates(["revision", "effective_from"])


def production_periods(splits: DataFrame, end=END_OF_HISTORY) -> DataFrame:
    """Distinct production effective_from times, each lasting until the next (the last until `end`)."""
    starts = distinct_splits(splits).filter(F.col("environment") == "production").select(
        F.col("effective_from").alias("period_start")
    ).distinct()
    w = Window.orderBy("period_start")
    return starts.withColumn("period_end", F.coalesce(F.lead("period_start").over(w), F.lit(end).cast("timestamp")))


def configured_percent(splits: DataFrame, periods: DataFrame) -> DataFrame:
    """(period_start, period_end, revision, configured_percent): each production revision's
    percent from its latest row at or before the period start."""
    prod = distinct_splits(splits).filter(F.col("environment") == "production")
    pairs = periods.join(F.broadcast(prod), F.col("effective_from") <= F.col("period_start"), "inner")
    latest = pairs.groupBy("period_start", "period_end", "revision").agg(
        F.max_by("traffic_percent", "effective_from").alias("configured_percent")
    )
    return latest


def split_intervals(splits: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (revision, environment) the interval [valid_from, valid_to) of each split row,
    with its traffic percent, expected version label and expected artifact."""
    s = distinct_splits(splits)
    w = Window.partitionBy("revision", "environment").orderBy("effective_from")
    s = s.withColumn("valid_to", F.lead("effective_from").over(w)).withColumnRenamed("effective_from", "valid_from")
    reg = registry.select("artifact_uri", F.col("version").alias("_registry_version"))
    s = s.join(F.broadcast(reg), "artifact_uri", "left")
    expected = F.coalesce(F.col("version_override"), F.col("_registry_version"), F.lit(C.UNKNOWN_VERSION))
    return s.select(
        F.col("revision").alias("_s_revision"),
        F.col("environment").alias("_s_environment"),
        "valid_from",
        "valid_to",
        "traffic_percent",
        expected.alias("expected_version"),
        F.col("artifact_uri").alias("expected_artifact"),
    )


def serving_artifacts(splits: DataFrame) -> DataFrame:
    """(served_from, served_until, serving_artifact): the artifact with most production traffic, change by change.

    Of equal shares the one set last counts, then the one of the first revision by name. The
    artifact is null while no revision has traffic, and the last one serves without an end.
    """
    rows = distinct_splits(splits).filter(F.col("environment") == "production")
    times = rows.select(F.col("effective_from").alias("served_from")).distinct()
    set_by_then = times.join(checked_small(rows), F.col("effective_from") <= F.col("served_from"))
    latest = set_by_then.groupBy("served_from", "revision").agg(F.max_by(F.struct("artifact_uri", "traffic_percent", "effective_from"), "effective_from").alias("s"))
    order = F.struct((-F.col("s.traffic_percent")).alias("p"), (-F.unix_micros("s.effective_from")).alias("t"), "revision")
    chosen = latest.groupBy("served_from").agg(F.min_by("s.artifact_uri", F.when(F.col("s.traffic_percent") > 0, order)).alias("serving_artifact"))
    until = F.lead("served_from").over(Window.orderBy("served_from"))  # a row for each deployment
    return chosen.select("served_from", until.alias("served_until"), "serving_artifact")


def in_force(log: DataFrame, intervals: DataFrame) -> DataFrame:
    """Left-join each log row to the split in force for its revision and environment at its ts."""
    cond = (
        (F.col("revision") == F.col("_s_revision"))
        & (F.col("environment") == F.col("_s_environment"))
        & (F.col("ts") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    )
    return log.join(checked_small(intervals), cond, "left").drop("_s_revision", "_s_environment")


def assign_period(log: DataFrame, periods: DataFrame) -> DataFrame:
    """Inner-join log rows to the period holding their ts (periods are few and broadcast)."""
    cond = (F.col("ts") >= F.col("period_start")) & (F.col("ts") < F.col("period_end"))
    return log.join(checked_small(periods), cond, "inner")
