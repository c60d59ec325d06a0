"""Inputs shared by the jobs: current order lines, valid lines, stored models."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from latewatch.operators import orders as O
from latewatch.session import prepare_session
from latewatch.sources import model_store as M
from latewatch.sources.tables import read_table

ARTIFACT_1_0 = "models/delay-risk/1.0.0/model.bin"
ARTIFACT_1_1 = "models/delay-risk/1.1.0/model.bin"
ARTIFACT_1_2 = "models/delay-risk/1.2.0/model.bin"
ARTIFACT_NOT_STORED = "models/delay-risk/2.0.0/model.bin"


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every purchase-order line (latest change, deletes removed)."""
    prepare_session(spark)
    return O.merge_order_changes(read_table(spark, data_dir, "purchase_orders"))


def valid_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose six features are non-null, finite and within bounds."""
    return O.valid_lines(current_lines(spark, data_dir))


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid current lines with a known outcome (delay_risk not null)."""
    return valid_current_lines(spark, data_dir).filter("delay_risk IS NOT NULL")


def model(spark: SparkSession, data_dir: str, artifact_uri: str, required: bool = True) -> M.TreeModel | None:
    """Load one stored model (metadata and trees) once for the job.

    With a broken model a job warns and scores nothing: it gets one without trees.
    """
    try:
        return M.load_model(M.read_registry(spark, data_dir), M.read_trees(spark, data_dir), artifact_uri, required=required)
    except M.BrokenModel as error:
        warnings.warn(f"{error}; no rows are scored")
        return M.TreeModel(artifact_uri, None, None, False)


def servable_models(spark: SparkSession, data_dir: str) -> list[M.TreeModel]:
    """Stored models whose features are all contract fields, in artifact order."""
    models = M.load_all_models(M.read_registry(spark, data_dir), M.read_trees(spark, data_dir))
    return [m for m in models if not m.missing_features()]
