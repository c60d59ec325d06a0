"""Jobs over captured scoring requests: decode, validate, score, and report
outcomes per model, calling system and day.

The whole path from raw body to scored row is row-local: one stage, no
shuffle, no Python. Only the reports aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.functions.columns import utc_date
from latewatch.operators import scoring as S
from latewatch.operators import validation as V
from latewatch.operators.audit import audit_records_of
from latewatch.plans import common
from latewatch.session import prepare_session, job_dir
from latewatch.sources import model_store as M
from latewatch.sources.audit_log import append_events, read_events
from latewatch.sources.tables import read_table


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "order_requests")


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """'/predict' rows (repeats kept) with header_id = the request id as sent."""
    return requests_table(spark, data_dir).filter(F.col("path") == C.PREDICT_PATH).withColumn("header_id", F.col("request_id"))


def generated_request_id(df: DataFrame) -> Column:
    """A stable id made from every column of the row: equal rows get equal ids,
    rows differing in any column get different ones (SHA-256)."""
    # as JSON text, timestamps would lose their microseconds
    values = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return F.concat(F.lit("gen-"), F.sha2(F.to_json(F.struct(*values)), 256))


def assign_request_ids_to(df: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Keep the caller's id (even empty); make a stable one when it is null."""
    gen = generated_request_id(df)
    return df.withColumn("header_id", F.col(id_col)).withColumn("generated", F.col(id_col).isNull()).withColumn(
        "request_id", F.coalesce(F.col(id_col), gen)
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and raw values of each '/predict' body; malformed bodies are flagged and kept."""
    out = V.parse_requests(predict_requests(spark, data_dir))
    return out.select("header_id", "received_at", "parsed", "keys", "raw")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.decode_body(predict_requests(spark, data_dir)).filter(F.col("parsed"))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract fields each parsed body lacks, in contract order."""
    return V.check_required(_parsed(spark, data_dir)).select("header_id", "received_at", "missing", F.col("n_missing").cast("int"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six fields converted with the lax rules, and the conversion errors."""
    return V.coerce_types(_parsed(spark, data_dir)).select("header_id", "received_at", *C.FIELDS, "type_errors")


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound violations of the coerced values."""
    return V.check_ranges(V.coerce_types(_parsed(spark, data_dir))).select("header_id", "received_at", "range_errors", "in_range")


def reject_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared top-level keys of each parsed body."""
    return V.reject_unknown_fields(_parsed(spark, data_dir)).select("header_id", "received_at", "extra", F.col("n_extra").cast("int"))


VALIDATED_COLUMNS = ("request_id", "header_id", "received_at", "ingested_at", "client", *C.FIELDS, "errors", "valid")


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every '/predict' row with its assigned request id, `errors`, `valid` and the coerced values.

    For reports that aggregate all rows in one pass.
    """
    reqs = assign_request_ids_to(requests_table(spark, data_dir).filter(F.col("path") == C.PREDICT_PATH))
    return V.validation_errors(reqs).select(*VALIDATED_COLUMNS)


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of `checked_requests` as a table.

    Validated once per job and written to the shared folder partitioned by
    `valid`: the valid part (with coerced values) and the quarantine (with
    errors) together hold every input row, and later steps read the part they
    need instead of validating again.
    """
    checked = checked_requests(spark, data_dir)
    out = job_dir(spark, "validated_requests") + "/requests"
    checked.write.partitionBy("valid").parquet(out)
    # partition values come back as text
    return spark.read.parquet(out).withColumn("valid", F.col("valid").cast("boolean")).select(*VALIDATED_COLUMNS)


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All field errors of every '/predict' body; valid means no error."""
    return validated_requests(spark, data_dir).select("header_id", "received_at", "errors", "valid")


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid '/predict' rows of `checked_requests`, in one pass.

    A plain filter on `valid` would make Spark validate twice: for the filter and for the values.
    """
    checked = checked_requests(spark, data_dir)
    kept = F.when(F.col("valid"), F.array(F.struct(*checked.columns)))
    return checked.select(F.explode_outer(kept).alias("row")).where("row is not null").select("row.*")


def assign_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured request with its id: as sent, or a stable generated one."""
    out = assign_request_ids_to(requests_table(spark, data_dir))
    return out.select("header_id", "received_at", "path", "request_id", "generated")


def check_model_features_of(registry: DataFrame) -> DataFrame:
    """Per artifact: resolved features, the ones contract orders lack, and the serving error message."""
    contract_fields = F.array(*[F.lit(f) for f in C.FIELDS])
    feats = F.coalesce(F.col("features"), contract_fields)
    missing = F.filter(feats, lambda f: ~F.array_contains(contract_fields, f))
    detail = F.when(
        F.size(missing) > 0,
        F.concat(
            F.lit("Missing required features: "),
            F.array_join(missing, ", "),
            F.lit(". Expected: "),
            F.array_join(feats, ", "),
        ),
    )
    return registry.select("artifact_uri", feats.alias("features"), missing.alias("missing"), detail.alias("detail"))


def check_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored model, the features it needs that a contract-valid order lacks."""
    return check_model_features_of(M.read_registry(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str, artifact: str = common.ARTIFACT_1_2) -> DataFrame:
    """Feature vector of each valid request in the stored model's own feature order."""
    m = common.model(spark, data_dir, artifact)
    return valid_requests(spark, data_dir).select("header_id", "received_at", S.feature_vector(m).alias("features"))


def risk_score(spark: SparkSession, data_dir: str, artifact: str = common.ARTIFACT_1_2) -> DataFrame:
    """Delay probability of each valid request under a stored model."""
    m = common.model(spark, data_dir, artifact)
    return valid_requests(spark, data_dir).select("header_id", "received_at", S.risk_score_expr(m).alias("risk_score")).where("risk_score IS NOT NULL")


def score_validated(validated: DataFrame, model: M.TreeModel | None, version_override: str | None = None) -> DataFrame:
    """Outcome and prediction of each validated request.

    status 422 for invalid input, else 503 when no model is loaded, else 422
    when the model needs a feature orders do not carry, else 200. Scores are
    filled for 200 only.
    """
    has_model = model is not None
    needs_other = has_model and bool(model.missing_features())
    status = (
        F.when(~F.col("valid"), F.lit(422))
        .when(F.lit(not has_model), F.lit(503))
        .when(F.lit(needs_other), F.lit(422))
        .otherwise(F.lit(200))
    )
    out = validated.withColumn("status", status.cast("int")).withColumn(
        "error_types", F.array_sort(F.array_distinct(F.transform("errors", lambda e: e["type"])))
    )
    ok = F.col("status") == 200
    if has_model and not needs_other:
        score = F.when(ok, S.risk_score_expr(model))
        version = F.lit(model.served_version(version_override))
    else:
        score = F.lit(None).cast("double")
        version = F.lit(None).cast("string")
    return (
        out.withColumn("risk_score", score)
        .withColumn("delay_risk", F.when(ok, S.predicted_class(F.col("risk_score"))))
        .withColumn("confidence", F.when(ok, S.confidence(F.col("risk_score"))))
        .withColumn("model_version", F.when(ok, version))
    )


SCORED_COLUMNS = ("header_id", "received_at", "status", "error_types", "delay_risk", "risk_score", "confidence", "model_version")


def score_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole prediction path over captured requests with model 1.1.0.

    Writes the quarantine (rejected rows with their errors) and one audit
    event per scored row, and returns one outcome row per '/predict' row.
    """
    m = common.model(spark, data_dir, common.ARTIFACT_1_1, required=False)
    # every row is kept (no filter on validity), so validation runs once inside this write
    reqs = assign_request_ids_to(requests_table(spark, data_dir).filter(F.col("path") == C.PREDICT_PATH))
    scored = score_validated(V.validation_errors(reqs), m)
    out = job_dir(spark, "score_order_requests")
    scored.select(*SCORED_COLUMNS, "request_id", "client", "errors").write.parquet(out + "/outcomes")
    outcomes = spark.read.parquet(out + "/outcomes")
    outcomes.filter(F.col("status") != 200).select("request_id", "header_id", "received_at", "client", "status", "errors").write.parquet(
        out + "/quarantine"
    )
    append_events(audit_records_of(outcomes.filter(F.col("status") == 200)), out + "/audit_log", "order_requests")
    return outcomes.select(*SCORED_COLUMNS)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts (200, 422, 503) that each stored model, or a missing one, would give."""
    registry = M.read_registry(spark, data_dir)
    feats = check_model_features_of(registry).select("artifact_uri", (F.size("missing") > 0).alias("needs_other"))
    artifacts = [(r.artifact_uri, True, r.needs_other) for r in feats.collect()]
    artifacts.append((common.ARTIFACT_NOT_STORED, False, False))
    counts = checked_requests(spark, data_dir).agg(
        F.count_if(~F.col("valid")).alias("n_invalid"), F.count_if(F.col("valid")).alias("n_valid")
    )
    arms = F.array(
        *[F.struct(F.lit(uri).alias("artifact_uri"), F.lit(reg).alias("registered"), F.lit(other).alias("needs_other")) for uri, reg, other in artifacts]
    )
    per_artifact = counts.select("*", F.explode(arms).alias("a")).select("a.*", "n_invalid", "n_valid")
    valid_status = F.when(~F.col("registered"), F.lit(503)).when(F.col("needs_other"), F.lit(422)).otherwise(F.lit(200))
    rows = per_artifact.select(
        "artifact_uri",
        F.explode(
            F.array(
                F.struct(F.lit(422).alias("status"), F.col("n_invalid").alias("n_requests")),
                F.struct(valid_status.alias("status"), F.col("n_valid").alias("n_requests")),
            )
        ).alias("s"),
    ).select("artifact_uri", F.col("s.status").cast("int").alias("status"), F.col("s.n_requests").alias("n_requests"))
    return rows.groupBy("artifact_uri", "status").agg(F.sum("n_requests").cast("bigint").alias("n_requests")).filter("n_requests > 0")


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed '/predict' requests per calling system and day (model 1.1.0)."""
    m = common.model(spark, data_dir, common.ARTIFACT_1_1, required=False)
    scored = score_validated(checked_requests(spark, data_dir), m).withColumn("day", utc_date(F.col("received_at")))
    return scored.groupBy("client", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == 422).alias("n_422"),
        F.count_if(F.col("status") == 503).alias("n_503"),
        (F.count_if(F.col("status") != 200) / F.count(F.lit(1))).alias("error_rate"),
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily n, mean, sample stddev, min and max of each feature over valid requests."""
    rows = checked_requests(spark, data_dir).withColumn("day", utc_date(F.col("received_at")))
    # a filter on `valid` would make Spark validate twice: in the filter and for the values
    valid = rows.select("day", *[F.when(F.col("valid"), F.col(f)).alias(f) for f in C.FIELDS])
    long = valid.select(
        "day", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in C.FIELDS])).alias("x")
    ).select("day", "x.feature", "x.v")
    return long.groupBy("day", "feature").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    ).where("n > 0")


def validation_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation errors counted by day, calling system, field and error type."""
    v = checked_requests(spark, data_dir).withColumn("day", utc_date(F.col("received_at")))
    # a plain explode would first filter on `errors`, and so validate twice
    errs = v.select("day", "client", F.explode_outer("errors").alias("e")).where("e is not null").select("day", "client", "e.field", "e.type")
    return errs.groupBy("day", "client", "field", "type").agg(
        F.count(F.lit(1)).alias("n_errors"), F.count(F.lit(1)).alias("n_requests")
    )


def ingest_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct captured requests with their ids and day, written partitioned by day."""
    from latewatch.sources.sinks import idempotent_append

    rows = requests_table(spark, data_dir)
    with_ids = assign_request_ids_to(rows).withColumn("day", utc_date(F.col("received_at")))
    cols = ["header_id", "request_id", "received_at", "ingested_at", "client", "method", "path", "body", "day"]
    path = job_dir(spark, "ingest_order_requests") + "/order_requests"
    idempotent_append(spark, with_ids.select(*cols), path, partition_by="day")
    return spark.read.parquet(path).select(*cols)


def audit_records(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Append one audit event per scored (200) request to the audit log, and return them as read from it.

    `log` is the log's folder, a new one by default. Loading the same requests again replaces
    their events. Every event has its request's id, as sent or assigned.
    """
    m = common.model(spark, data_dir, common.ARTIFACT_1_1, required=False)
    path = log or job_dir(spark, "audit_records") + "/audit_log"
    append_events(audit_records_of(score_validated(valid_requests(spark, data_dir), m).filter(F.col("status") == 200)), path, "order_requests")
    return read_events(spark, path).drop("event_date", "revision", "environment")


def stamp_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version label each deployed revision stamps: override, else registry version, else 'unknown'."""
    prepare_session(spark)
    splits = read_table(spark, data_dir, "traffic_splits")
    registry = M.read_registry(spark, data_dir).select("artifact_uri", F.col("version").alias("_registry_version"))
    latest = splits.groupBy("revision").agg(
        F.max_by(F.struct("artifact_uri", "environment", "version_override"), F.col("effective_from")).alias("s")
    ).select("revision", "s.*")
    joined = latest.join(registry, "artifact_uri", "left")
    return joined.select(
        "revision",
        "artifact_uri",
        "environment",
        F.coalesce(F.col("version_override"), F.col("_registry_version"), F.lit(C.UNKNOWN_VERSION)).alias("model_version"),
    )


def resolve_model_metadata(spark: SparkSession, data_dir: str, version_override: str | None = None, artifact: str | None = None) -> DataFrame:
    """Metadata of each stored model as serving loads it: features with default,
    version with override precedence, and tree count. A requested artifact that
    is not registered fails before any rows are read."""
    registry = M.read_registry(spark, data_dir)
    if artifact is not None:
        if registry.filter(F.col("artifact_uri") == artifact).limit(1).count() == 0:
            raise M.ModelNotFound(f"Model artifact not found: {artifact}")
        registry = registry.filter(F.col("artifact_uri") == artifact)
    trees = M.read_trees(spark, data_dir).groupBy("artifact_uri").agg(F.countDistinct("tree_id").alias("n_trees"))
    has_meta = ~(F.col("version").isNull() & F.col("trained_at").isNull() & F.col("features").isNull())
    contract_fields = F.array(*[F.lit(f) for f in C.FIELDS])
    override = F.lit(version_override).cast("string")
    return registry.join(trees, "artifact_uri", "left").select(
        "artifact_uri",
        has_meta.alias("has_metadata"),
        F.coalesce(F.col("features"), contract_fields).alias("features"),
        F.coalesce(override, F.col("version"), F.lit(C.UNKNOWN_VERSION)).alias("model_version"),
        F.coalesce(F.col("n_trees"), F.lit(0)).cast("int").alias("n_trees"),
    )
