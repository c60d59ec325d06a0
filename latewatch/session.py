"""Session settings and the shared folder for tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    Timestamps are rendered and parsed in UTC, as the log and ERP extracts are
    stored. Whole-stage code generation is limited to methods HotSpot will
    JIT-compile (8000 bytes of bytecode, as Spark's documentation advises on
    HotSpot): a compiled tree ensemble would otherwise run as one huge
    interpreted method; above the limit Spark compiles each operator on its own.
    A value set by the user is kept.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", "65535") == "65535":
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors: the cluster's `spark.checkpoint.dir`.

    On a local master (one machine) a fresh temporary folder is used when the
    setting is absent; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of that machine.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="latewatch-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job `name`."""
    return os.path.join(shared_dir(spark), "jobs", f"{name}-{uuid.uuid4().hex[:12]}")
