"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from latewatch.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and read only
    the columns that they use. The files stay until the job's result is read, so they
    are compressed well: texts take a third less room than with Spark's default.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
