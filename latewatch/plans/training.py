"""Jobs that label, split, train and evaluate the delay classifier on ERP history,
and the synthetic-labelling steps over current order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.operators import synthetic as SY
from latewatch.operators import training as TR
from latewatch.operators.scoring import score
from latewatch.operators.split import stratified_split as split_rows
from latewatch.plans import common
from latewatch.session import job_dir, shared_dir
from latewatch.sources import model_store as M

SEED = 42


def clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with lead time, days until due and buffer moved onto the training bounds."""
    lines = common.current_lines(spark, data_dir).select("po_line_id", *C.TRAINING_BOUNDS)
    return SY.clip_features(lines)


def _finite_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = common.current_lines(spark, data_dir)
    cond = None
    for f in C.FIELDS:
        c = F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double")) & (F.abs(F.col(f).cast("double")) != float("inf"))
        cond = c if cond is None else cond & c
    return lines.filter(cond)


def risk_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noise-free and noisy delay logit of each current line with finite features."""
    return SY.risk_logit(_finite_lines(spark, data_dir), "po_line_id", SEED).select("po_line_id", "base_logit", "logit")


def delay_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay probability from the noise-free logit."""
    lines = _finite_lines(spark, data_dir).withColumn("base_logit", SY.base_logit())
    return SY.delay_probability(lines).select("po_line_id", "base_logit", "delay_probability")


def draw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reproducible Bernoulli label per line from its delay probability."""
    lines = _finite_lines(spark, data_dir).withColumn("base_logit", SY.base_logit())
    p = SY.delay_probability(lines)
    return SY.draw_labels(p, "delay_probability", "po_line_id", SEED).select("po_line_id", "delay_probability", "label")


def eligible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with a known outcome and valid features (each line once)."""
    return common.labelled_lines(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 80/20 split of eligible lines that keeps class shares, decided by po_line_id."""
    return split_rows(eligible_lines(spark, data_dir), "delay_risk", "po_line_id", 0.2, SEED).select("po_line_id", "delay_risk", "part")


def _split_written(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The split with features, written once (with po_line_id and part) and read back."""
    rows = eligible_lines(spark, data_dir).select("po_line_id", *C.FIELDS, "delay_risk")
    split = split_rows(rows, "delay_risk", "po_line_id", 0.2, SEED)
    split.write.partitionBy("part").parquet(out + "/split")
    return spark.read.parquet(out + "/split")


def _fit(spark: SparkSession, data_dir: str, out: str):
    split = _split_written(spark, data_dir, out)
    train = split.filter(F.col("part") == "train").withColumnRenamed("delay_risk", "label")
    model = TR.train_classifier(train, C.FIELDS, "label", SEED)
    test = split.filter(F.col("part") == "test")
    scored = TR.predict_scores(model, test.withColumnRenamed("delay_risk", "label"))
    return split, model, scored


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 depth-3 boosted trees on the train part; score the test part.
    The fitted model is stored for reuse."""
    out = job_dir(spark, "train_classifier")
    _, model, scored = _fit(spark, data_dir, out)
    model.write().overwrite().save(out + "/model")
    return scored.select("po_line_id", "risk_score")


def run_training(spark: SparkSession, data_dir: str, version: str, trained_at: dt.datetime | None = None) -> tuple[DataFrame, str]:
    """Split, fit, evaluate and store (model + metadata) one training run on ERP history;
    returns the metrics row and its folder."""
    shared_dir(spark)
    out = job_dir(spark, "train_on_order_history")
    rows = eligible_lines(spark, data_dir).select("po_line_id", *C.FIELDS, "delay_risk")
    metrics = TR.train_and_evaluate(spark, rows, "po_line_id", out, version, "delay_risk", 0.2, SEED, trained_at)
    return metrics, out


def train_on_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on labelled ERP lines, evaluate on the stratified holdout; the model and split are stored."""
    metrics, _ = run_training(spark, data_dir, "1.3.0")
    return metrics


def serve_trained_model(spark: SparkSession, data_dir: str, version: str = "1.3.0") -> DataFrame:
    """Train on order history, publish the model as serving reads it, and score all valid
    current lines with the published one. `fitted_score` is the fit's own, to compare."""
    metrics, out = run_training(spark, data_dir, version)
    fitted, metadata = TR.load_model(spark, out + "/artifact")
    artifact = f"models/delay-risk/{version}/model.bin"
    row = metrics.select(
        F.lit(artifact).alias("artifact_uri"),
        F.lit(version).alias("version"),
        F.lit(metadata["trained_at"]).cast("timestamp").alias("trained_at"),
        F.array(*[F.lit(f) for f in metadata["features"]]).alias("features"),
        "f1_score",
        "auc",
    )
    M.publish_model(row, TR.tree_nodes(spark, fitted, artifact, out + "/boosted"), out + "/models")
    served = common.model(spark, out + "/models", artifact)
    lines = common.valid_current_lines(spark, data_dir).select("po_line_id", *C.FIELDS)
    own = TR.predict_scores(fitted, lines).withColumnRenamed("risk_score", "fitted_score").drop("delay_risk")
    return score(own, served).select("po_line_id", "fitted_score", "risk_score", "delay_risk", "confidence", "model_version")


def check_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored models with their broken trees; one that has any, or no trees, can't serve."""
    registry, trees = M.read_registry(spark, data_dir), M.read_trees(spark, data_dir)
    broken = M.broken_trees(registry, trees).groupBy("artifact_uri").agg(F.array_sort(F.collect_list("tree_id")).alias("broken_trees"))
    counts = trees.groupBy("artifact_uri").agg(F.countDistinct("tree_id").alias("n_trees"))
    found = registry.select("artifact_uri").distinct().join(counts, "artifact_uri", "left").join(broken, "artifact_uri", "left")
    return found.select(
        "artifact_uri",
        F.coalesce("n_trees", F.lit(0)).cast("bigint").alias("n_trees"),
        F.coalesce("broken_trees", F.expr("cast(array() as array<int>)")).alias("broken_trees"),
        (F.col("n_trees").isNotNull() & F.col("broken_trees").isNull()).alias("usable"),
    )


def training_summary(spark: SparkSession, data_dir: str, version: str = "1.3.0") -> DataFrame:
    """Report of a training run: counts, version and metrics rounded half away from zero to 4 places."""
    metrics, _ = run_training(spark, data_dir, version)
    items = [("samples", "n_total"), ("train", "n_train"), ("test", "n_test")]
    entries = [F.struct(F.lit(name).alias("item"), F.col(c).cast("string").alias("value"), F.lit(i + 1).alias("position")) for i, (name, c) in enumerate(items)]
    entries.append(F.struct(F.lit("version").alias("item"), F.lit(version).alias("value"), F.lit(4).alias("position")))
    for i, name in enumerate(["accuracy", "f1_score", "precision", "recall", "auc"]):
        text = F.format_number(F.round(F.col(name).cast("decimal(20,10)"), 4), 4)
        text = F.regexp_replace(text, ",", "")
        entries.append(F.struct(F.lit(name).alias("item"), text.alias("value"), F.lit(5 + i).alias("position")))
    return metrics.select(F.explode(F.array(*entries)).alias("e")).select("e.item", "e.value", F.col("e.position").cast("int").alias("position"))


def save_model(spark: SparkSession, data_dir: str, artifact: str = common.ARTIFACT_1_1) -> DataFrame:
    """Store a stored tree model's nodes with its metadata, reload both and
    return the reloaded metadata with the node count (equal to the stored one)."""
    registry = M.read_registry(spark, data_dir)
    trees = M.read_trees(spark, data_dir)
    out = job_dir(spark, "save_model")
    meta = registry.filter(F.col("artifact_uri") == artifact)
    nodes = trees.filter(F.col("artifact_uri") == artifact)
    meta.write.json(out + "/metadata")
    nodes.write.parquet(out + "/trees")
    back_meta = spark.read.schema(registry.schema).json(out + "/metadata")
    back_nodes = spark.read.parquet(out + "/trees").groupBy("artifact_uri").agg(
        F.count(F.lit(1)).alias("n_nodes"), F.countDistinct("tree_id").alias("n_trees")
    )
    return back_meta.join(back_nodes, "artifact_uri", "left").withColumn("path", F.lit(out))
