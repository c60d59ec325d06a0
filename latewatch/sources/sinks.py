"""Table sinks: idempotent appends and keyed tables on Parquet.

Tables live in a folder shared by the cluster. Every write is a whole Spark
job that either commits (Spark's output committer) or leaves no visible files,
so a lost executor only retries tasks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.session import shared_dir


def read_if_exists(spark: SparkSession, path: str, schema=None, format: str = "parquet", **options: str) -> DataFrame | None:
    """The table at `path`, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.options(**options).format(format).load(path)
    except AnalysisException as error:
        # the last one: a text table whose folder has no partitions yet
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE"):
            raise
        return None


def idempotent_append(spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append the distinct rows of `df` that the table does not hold yet.

    Loading the same input twice, or in pieces, leaves the same table: the
    table is always the set of distinct rows ever loaded.
    """
    existing = read_if_exists(spark, path)
    new_rows = df.distinct() if existing is None else df.distinct().subtract(existing.select(*df.columns))
    writer = new_rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


class KeyedTable:
    """A Parquet table with one row per key, partitioned by a hash of the key.

    A merge rewrites only the partitions that its keys fall into. Keys that it removes stay
    as marked rows, hidden from readers, so that each of these partitions is written anew
    and a repeated merge changes nothing. The more a table holds, the more `partitions` it
    wants; a large partition is written by several tasks.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], partitions: int = 16):
        shared_dir(spark)  # merges are checkpointed there
        self.spark, self.path, self.keys, self.partitions = spark, path, list(keys), partitions

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_part", F.pmod(F.xxhash64(*self.keys), F.lit(self.partitions)).cast("int"))

    def _beside(self, placed: DataFrame) -> DataFrame | None:
        """Stored rows of the partitions that `placed` falls into."""
        stored = read_if_exists(self.spark, self.path)
        if stored is None:
            return None
        return stored.where(F.col("_part").isin([r[0] for r in placed.select("_part").distinct().collect()]))

    def current(self) -> DataFrame | None:
        """All rows, or None before the first merge."""
        stored = read_if_exists(self.spark, self.path)
        return None if stored is None else stored.where("not _removed").drop("_removed", "_part")

    def rows_for(self, keys: DataFrame) -> DataFrame | None:
        """Rows whose key is in `keys`, from the partitions that these fall into."""
        stored = self._beside(self._placed(keys))
        if stored is None:
            return None
        return stored.where("not _removed").drop("_removed", "_part").join(keys.select(*self.keys).distinct(), self.keys, "left_semi")

    def merge(self, upserts: DataFrame, deleted_keys: DataFrame | None = None) -> None:
        """Insert or replace `upserts` by key and remove `deleted_keys`."""
        rows = upserts.withColumn("_removed", F.lit(False))
        if deleted_keys is not None:
            gone = deleted_keys.select(*self.keys).distinct().withColumn("_removed", F.lit(True))
            rows = rows.unionByName(gone, allowMissingColumns=True)
        rows = self._placed(rows).checkpoint()
        stored = self._beside(rows)
        if stored is not None:
            # the files read here are replaced below, so the result is cut off from them first
            rows = stored.join(rows, self.keys, "left_anti").select(rows.columns).unionByName(rows).checkpoint()
        writer = rows.hint("rebalance", "_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("_part").parquet(self.path)
