"""Jobs over the ERP order-line extract: current state, quarantine, batch
scoring, evaluation of stored models and vendor risk reports.

Each job takes the Spark session and the folder holding the tables, and
returns a DataFrame; jobs whose purpose is a table also write it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.functions.columns import iso_week_monday, month_start, score_bin
from latewatch.functions.random import hash_uniform
from latewatch.operators import metrics as MT
from latewatch.operators import orders as O
from latewatch.operators import scoring as S
from latewatch.plans import common
from latewatch.session import prepare_session, job_dir, shared_dir
from latewatch.sources.tables import read_table


def merge_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each purchase-order line after applying the change extract,
    written as the current-state table (the latest change per po_line_id; lines
    whose latest change is a delete are absent). `plans.increments` keeps such a
    table current increment by increment."""
    prepare_session(spark)
    path = job_dir(spark, "merge_order_changes") + "/current_state"
    common.current_lines(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path).select(*O.LINE_COLUMNS)


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the order-line quarantine to `path` and return it as written."""
    _, quarantined = O.quarantine_orders(read_table(spark, data_dir, "purchase_orders"))
    quarantined.write.parquet(path)
    return spark.read.parquet(path)


def split_order_changes(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Check all order-line changes once and write them to `out`: (valid rows unchanged, quarantine).

    The two tables together hold every distinct row that was checked.
    """
    changes = read_table(spark, data_dir, "purchase_orders")
    checked = O.checked_changes(changes).withColumn("valid", F.size("errors") == 0)
    checked.write.partitionBy("valid").parquet(out)
    back = spark.read.schema(checked.schema).parquet(out)
    return back.filter("valid").select(changes.columns), back.filter("NOT valid").select("po_line_id", "updated_at", "errors")


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line changes that break the contract, with their errors ('field:type').

    Valid changes are written beside the quarantine, for the jobs that follow."""
    prepare_session(spark)
    _, quarantined = split_order_changes(spark, data_dir, job_dir(spark, "quarantine_orders") + "/changes")
    return quarantined


def _scored_lines(spark: SparkSession, data_dir: str, artifact: str, labelled: bool = False) -> DataFrame:
    lines = common.labelled_lines(spark, data_dir) if labelled else common.valid_current_lines(spark, data_dir)
    return S.score(lines, common.model(spark, data_dir, artifact))


def batch_predictions(spark: SparkSession, data_dir: str, artifact: str = common.ARTIFACT_1_1) -> DataFrame:
    """Predictions of one stored model for every valid current line."""
    return _scored_lines(spark, data_dir, artifact).select(
        "po_line_id", "vendor_id", "risk_score", "delay_risk", "confidence", "model_version"
    )


def batch_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid current lines with model 1.1.0 and write the predictions table
    (partitioned by model_version); returns the table as written."""
    out = job_dir(spark, "batch_score_orders")
    predictions = batch_predictions(spark, data_dir)
    predictions.write.partitionBy("model_version").parquet(out + "/predictions")
    write_quarantine(spark, data_dir, out + "/quarantine")
    # with the schema declared, a label such as 1.10 isn't taken for a number
    return spark.read.schema(predictions.schema).parquet(out + "/predictions").select(
        "po_line_id", "vendor_id", "risk_score", "delay_risk", "confidence", "model_version"
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class (ties at 0.5 go to late) of valid current lines under model 1.0.0."""
    return _scored_lines(spark, data_dir, common.ARTIFACT_1_0).select("po_line_id", "risk_score", "delay_risk")


def confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence (probability of the predicted class) under model 1.0.0."""
    return _scored_lines(spark, data_dir, common.ARTIFACT_1_0).select("po_line_id", "risk_score", "confidence")


def _labelled_scored(spark: SparkSession, data_dir: str, artifact: str) -> DataFrame:
    """Labelled valid lines with `label` (observed outcome) and `pred`/`risk_score` of the model."""
    lines = common.labelled_lines(spark, data_dir).withColumnRenamed("delay_risk", "label")
    scored = S.score(lines, common.model(spark, data_dir, artifact))
    return scored.withColumnRenamed("delay_risk", "pred")


def _plant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _labelled_scored(spark, data_dir, common.ARTIFACT_1_0)
    scored = scored.withColumn("plant", O.normalise_plant(F.col("plant")))
    return MT.with_overall(scored, "label", "pred", "plant", "*")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correctly predicted labelled lines per plant and overall ('*')."""
    return _plant_metrics(spark, data_dir).select("plant", "n", MT.accuracy_expr().alias("accuracy"))


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of the late class per plant and overall ('*')."""
    return _plant_metrics(spark, data_dir).select("plant", "tp", "fp", MT.precision_expr().alias("precision"))


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the late class per plant and overall ('*')."""
    return _plant_metrics(spark, data_dir).select("plant", "tp", "fn", MT.recall_expr().alias("recall"))


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the late class per plant and overall ('*')."""
    return _plant_metrics(spark, data_dir).select("plant", MT.f1_expr().alias("f1_score"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of model 1.0.0 scores per vendor, plus an overall row (vendor_id null)."""
    scored = _labelled_scored(spark, data_dir, common.ARTIFACT_1_0).select("vendor_id", "label", "risk_score")
    counts = MT.score_counts(scored, "label", "risk_score", ["vendor_id"])
    per_vendor = MT.auc_from_counts(counts, "risk_score", ["vendor_id"])
    # the overall counts are the vendor counts summed per score: no second pass over the lines
    all_counts = counts.groupBy("risk_score").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    overall = MT.auc_from_counts(all_counts, "risk_score").select(
        F.lit(None).cast("bigint").alias("vendor_id"), "positives", "negatives", "auc"
    )
    return per_vendor.unionByName(overall)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn of model 1.0.0 per plant and month of creation."""
    scored = _labelled_scored(spark, data_dir, common.ARTIFACT_1_0)
    scored = scored.withColumn("plant", O.normalise_plant(F.col("plant"))).withColumn("month", month_start(F.col("created_at")))
    return MT.confusion_counts(scored, "label", "pred", ["plant", "month"]).drop("n")


def risky_orders_by_vendor(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top vendors by open lines predicted late under model 1.1.0."""
    open_lines = common.valid_current_lines(spark, data_dir).filter("delay_risk IS NULL")
    scored = S.score(open_lines, common.model(spark, data_dir, common.ARTIFACT_1_1))
    per_vendor = scored.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("delay_risk") == 1).alias("n_risky"),
        F.avg("risk_score").alias("mean_score"),
    )
    order = [F.col("n_risky").desc(), F.col("mean_score").desc(), F.col("vendor_id").asc()]
    # top-k: each partition keeps its best `top`, then one small merge
    best = per_vendor.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "vendor_id", "n_lines", "n_risky", "mean_score"
    )


def vendor_risk_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly line count, risky count, mean and max score per vendor under model 1.1.0."""
    scored = _scored_lines(spark, data_dir, common.ARTIFACT_1_1).withColumn("week", iso_week_monday(F.col("created_at")))
    return scored.groupBy("vendor_id", "week").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("delay_risk") == 1).alias("n_risky"),
        F.avg("risk_score").alias("mean_score"),
        F.max("risk_score").alias("max_score"),
    )


def score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score change and class flips from model 1.0.0 to 1.1.0 on the same lines, by old-score band."""
    old = common.model(spark, data_dir, common.ARTIFACT_1_0)
    new = common.model(spark, data_dir, common.ARTIFACT_1_1)
    lines = common.valid_current_lines(spark, data_dir)
    # both models score the same row in one projection: no self-join, no shuffle
    return shift_by_band(lines.select(S.risk_score_expr(old).alias("old"), S.risk_score_expr(new).alias("new")))


def store_predictions(predictions: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Store predictions as catalog table `table` in `path`, bucketed by order line for joins with others.

    Tables with equal numbers of buckets join without a shuffle; a large one wants buckets
    that fit a task each.
    """
    writer = predictions.repartition(buckets, "po_line_id").write.bucketBy(buckets, "po_line_id").sortBy("po_line_id")
    writer.option("path", path).saveAsTable(table)


def stored_score_shift(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Score change and class flips between two stored prediction tables, on the lines that both hold.

    For scores that are no longer to be had from one row, as when the old model or the lines'
    former values are gone.
    """
    before = spark.table(old).select("po_line_id", F.col("risk_score").alias("old"))
    after = spark.table(new).select("po_line_id", F.col("risk_score").alias("new"))
    return shift_by_band(before.join(after.hint("merge"), "po_line_id"))


def shift_by_band(both: DataFrame) -> DataFrame:
    """Differences between the scores `old` and `new`, by band of the old one."""
    band = F.when(F.col("old") < 0.3, "low").when(F.col("old") < 0.7, "medium").when(F.col("old").isNotNull(), "high")
    delta = F.col("new") - F.col("old")
    old_c, new_c = S.predicted_class(F.col("old")), S.predicted_class(F.col("new"))
    return both.where("old IS NOT NULL AND new IS NOT NULL").withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(delta).alias("mean_delta"),
        F.avg(F.abs(delta)).alias("mean_abs_delta"),
        F.max(F.abs(delta)).alias("max_abs_delta"),
        F.count_if(old_c != new_c).alias("flips"),
        F.count_if((old_c == 0) & (new_c == 1)).alias("flips_up"),
    )


def _all_model_scores(lines: DataFrame, models) -> DataFrame:
    """One row per line and model. The lines are written once to the shared
    folder (cutting lineage), then each model scores them in its own projection."""
    lines = lines.checkpoint()
    parts = [
        lines.select(
            "*",
            F.lit(m.artifact_uri).alias("artifact_uri"),
            F.lit(m.served_version()).alias("model_version"),
            S.risk_score_expr(m).alias("risk_score"),
        )
        for m in models
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("delay_risk_pred", S.predicted_class(F.col("risk_score")))


def score_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: every valid current line scored by every servable stored model;
    written partitioned by model_version."""
    shared_dir(spark)
    models = common.servable_models(spark, data_dir)
    lines = common.valid_current_lines(spark, data_dir).select("po_line_id", *C.FIELDS)
    out = _all_model_scores(lines, models).select(
        "po_line_id", "artifact_uri", "model_version", "risk_score", F.col("delay_risk_pred").alias("delay_risk")
    )
    path = job_dir(spark, "score_all_versions") + "/scores"
    out.write.partitionBy("model_version").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select("po_line_id", "artifact_uri", "model_version", "risk_score", "delay_risk")


def metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and exact ROC area of every servable model on labelled lines."""
    shared_dir(spark)
    models = common.servable_models(spark, data_dir)
    lines = common.labelled_lines(spark, data_dir).select("po_line_id", "delay_risk", *C.FIELDS)
    scored = _all_model_scores(lines, models).select(
        "artifact_uri", "model_version", F.col("delay_risk").alias("label"), F.col("delay_risk_pred").alias("pred"), "risk_score"
    )
    # scored once and written to the shared folder; both aggregations read it
    scored = scored.checkpoint()
    counts = MT.confusion_counts(scored, "label", "pred", ["artifact_uri", "model_version"])
    auc = MT.roc_auc(scored, "label", "risk_score", ["artifact_uri"])
    return counts.join(auc, "artifact_uri", "inner").select(
        "artifact_uri",
        "model_version",
        "n",
        "positives",
        MT.accuracy_expr().alias("accuracy"),
        MT.precision_expr().alias("precision"),
        MT.recall_expr().alias("recall"),
        MT.f1_expr().alias("f1_score"),
        "auc",
    )


def calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted risk against observed delay share per score band (model 1.1.0)."""
    scored = _labelled_scored(spark, data_dir, common.ARTIFACT_1_1).withColumn("band", score_bin(F.col("risk_score")))
    return (
        scored.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("risk_score").alias("mean_score"),
            F.avg(F.col("label").cast("double")).alias("observed"),
        )
        .withColumn("gap", F.col("observed") - F.col("mean_score"))
    )


def model_metadata(
    spark: SparkSession,
    data_dir: str,
    artifact: str = common.ARTIFACT_1_1,
    version: str = "1.1.0",
    trained_at: dt.datetime = dt.datetime(2026, 2, 10, 11, 40, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Metadata record (version, trained_at, features, F1, exact ROC area) of a model evaluated on labelled lines."""
    scored = _labelled_scored(spark, data_dir, artifact)
    counts = MT.confusion_counts(scored, "label", "pred")
    auc = MT.overall_auc(scored, "label", "risk_score")
    return _one_row_metadata(counts, auc, version, trained_at)


def _one_row_metadata(counts: DataFrame, auc: DataFrame, version: str, trained_at: dt.datetime) -> DataFrame:
    both = counts.withColumn("_k", F.lit(1)).join(auc.withColumn("_k", F.lit(1)), "_k", "inner")
    return both.select(
        F.lit(version).alias("version"),
        F.lit(trained_at).cast("timestamp").alias("trained_at"),
        F.array(*[F.lit(f) for f in C.FIELDS]).alias("features"),
        MT.f1_expr().alias("f1_score"),
        "auc",
    )


def canary_scoring(
    spark: SparkSession,
    data_dir: str,
    candidate: str = common.ARTIFACT_1_2,
    candidate_label: str = "1.2.0",
    current: str = common.ARTIFACT_1_1,
    current_label: str = "1.1.0",
    weight: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Score a stable tenth of lines (by po_line_id hash) with the candidate, the rest with the current model."""
    cand = common.model(spark, data_dir, candidate)
    cur = common.model(spark, data_dir, current)
    lines = common.valid_current_lines(spark, data_dir)
    is_canary = hash_uniform(F.col("po_line_id"), seed, "canary") < F.lit(weight)
    score = F.when(is_canary, S.risk_score_expr(cand)).otherwise(S.risk_score_expr(cur))
    return lines.select(
        "po_line_id",
        F.when(is_canary, F.lit(candidate_label)).otherwise(F.lit(current_label)).alias("model_version"),
        score.alias("risk_score"),
    ).where("risk_score IS NOT NULL").withColumn("delay_risk", S.predicted_class(F.col("risk_score")))
