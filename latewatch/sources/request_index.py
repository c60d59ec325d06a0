"""Where in a log by days a request's events are, so that tracing it reads only those days.

The index holds one row per request id and event day, in folders by a hash of the id. It is a
small part of the log's size, and looking up a few ids reads a few of its folders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.columns import utc_date
from latewatch.sources.sinks import read_if_exists

FOLDERS = 64
ENTRIES = "request_key string, event_date date, part int, batch string"


def request_key(request_id: Column) -> Column:
    """The form in which ids are compared: without surrounding white space or capitals."""
    return F.lower(F.trim(request_id, F.lit(" \t\n\r\u000b\u000c")))


def _part(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FOLDERS)).cast("int")


def index_requests(log: DataFrame, path: str, batch: str | int) -> None:
    """Add the requests of one batch of log rows to the index; a repeated batch replaces its entries."""
    key = request_key(F.col("request_id"))
    entries = log.where("request_id IS NOT NULL").select(key.alias("request_key"), utc_date(F.col("ts")).alias("event_date")).distinct()
    placed = entries.withColumn("part", _part(F.col("request_key"))).withColumn("batch", F.lit(str(batch)))
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch").parquet(path)


def days_of_requests(spark: SparkSession, path: str, keys: DataFrame) -> list[date]:
    """Days on which requests with these keys (`request_key`) have events; no more than the log has days."""
    entries = read_if_exists(spark, path, ENTRIES)
    if entries is None:
        return []
    parts = [r[0] for r in keys.where("request_key IS NOT NULL").select(_part(F.col("request_key"))).distinct().collect()]
    wanted = entries.where(F.col("part").isin(parts)).join(keys.select("request_key").distinct(), "request_key", "left_semi")
    return sorted(r[0] for r in wanted.select("event_date").distinct().collect() if r[0] is not None)
