"""Incremental upkeep of the current-state and prediction tables as ERP changes arrive.

Each increment is a time-ordered slice of the change extract. It is merged
into the state table (latest change per line, deletes kept as tombstones so a
replayed increment cannot revive a deleted line), then only the lines it
touched are rescored and merged into the prediction table keyed by
(po_line_id, model_version). Re-running an increment leaves both tables equal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.operators import orders as O
from latewatch.operators import scoring as S
from latewatch.plans import common
from latewatch.session import job_dir, prepare_session, shared_dir
from latewatch.sources.sinks import KeyedTable
from latewatch.sources.tables import read_table

CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
SCORE_COLUMNS = ["po_line_id", "model_version", "risk_score", "delay_risk", "confidence"]


def apply_increment(state: KeyedTable, scores: KeyedTable, changes: DataFrame, models) -> None:
    """Merge one slice of changes into the state, then rescore the touched lines into `scores`.

    Only the lines the slice touches are read back from the state (their
    partitions), merged with the slice and rewritten.
    """
    touched = changes.select("po_line_id").distinct()
    previous = state.rows_for(touched)
    latest = O.latest_changes(changes) if previous is None else O.merge_into(previous, changes)
    latest = latest.checkpoint()
    state.merge(latest)
    alive = latest.filter(F.col("change_type") != "D")
    valid = O.valid_lines(alive)
    upserts = None
    for m in models:
        part = S.score(valid, m).select(*SCORE_COLUMNS)
        upserts = part if upserts is None else upserts.unionByName(part)
    gone = latest.join(valid.select("po_line_id"), "po_line_id", "left_anti").select("po_line_id")
    gone_keys = None
    for m in models:
        k = gone.withColumn("model_version", F.lit(m.served_version()))
        gone_keys = k if gone_keys is None else gone_keys.unionByName(k)
    scores.merge(upserts, gone_keys)


def upsert_order_scores(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Keep a prediction table for models 1.0.0 and 1.1.0 current over two increments of changes."""
    prepare_session(spark)
    shared_dir(spark)
    root = job_dir(spark, "upsert_order_scores")
    changes = read_table(spark, data_dir, "purchase_orders")
    models = [common.model(spark, data_dir, common.ARTIFACT_1_0), common.model(spark, data_dir, common.ARTIFACT_1_1)]
    state = KeyedTable(spark, root + "/order_state", ["po_line_id"])
    scores = KeyedTable(spark, root + "/order_scores", ["po_line_id", "model_version"])
    before = changes.filter(F.col("updated_at") < F.lit(cutoff).cast("timestamp"))
    after = changes.filter(F.col("updated_at") >= F.lit(cutoff).cast("timestamp"))
    for piece in (before, after):
        apply_increment(state, scores, piece, models)
    return scores.current().select(*SCORE_COLUMNS)
