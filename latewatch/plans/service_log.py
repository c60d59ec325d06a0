"""Jobs over the service's structured log: ingest, audit export, health,
latency and score reports, deployment checks, sessions and disputes.

The sink delivers about 1% of rows twice, so every analysis starts from the
distinct rows of the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.functions.columns import (
    score_bin,
    seconds_between,
    utc_date,
    utc_hour,
)
from latewatch.operators import deployments as D
from latewatch.operators.audit import LOG_COLUMNS, json_line
from latewatch.operators.sequences import with_previous_ts, with_session_start
from latewatch.session import prepare_session, job_dir
from latewatch.sources import model_store as M
from latewatch.sources.audit_log import append_events, read_events, unreadable_lines
from latewatch.sources.request_index import days_of_requests, request_key
from latewatch.sources.sinks import idempotent_append
from latewatch.sources.tables import read_table

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
BASELINE_START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BASELINE_END = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, "service_log")


DISTINCT_LOG_SETTING = "latewatch.serviceLog.distinct"


def distinct_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with sink re-deliveries removed (rows equal in every column count once).

    De-duplicating shuffles the whole log. When `data_dir` holds the log as
    loaded by `ingest_service_log` (already distinct), set the session option
    `latewatch.serviceLog.distinct=true` and the analyses read it as it is.
    """
    log = raw_log(spark, data_dir)
    if spark.conf.get(DISTINCT_LOG_SETTING, "false").lower() == "true":
        return log
    return log.dropDuplicates()


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prediction events."""
    return distinct_log(spark, data_dir).filter(F.col("input_schema") == C.PREDICT_SCHEMA)


def ingest_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into a table partitioned by event_date, each distinct row once (idempotent)."""
    rows = raw_log(spark, data_dir).withColumn("event_date", utc_date(F.col("ts")))
    path = job_dir(spark, "ingest_service_log") + "/service_log"
    idempotent_append(spark, rows, path, partition_by="event_date")
    return spark.read.parquet(path).select(*LOG_COLUMNS, "event_date")


def audit_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct log rows as JSON lines by event_date and read them back with the log's types.

    Returns the lines of the events that were read back. A line that can't be read fails the job.
    """
    path = job_dir(spark, "audit_log_json") + "/audit_log"
    append_events(distinct_log(spark, data_dir), path, "service_log")
    broken = unreadable_lines(spark, path).count()
    if broken:
        raise ValueError(f"{broken} unreadable lines in {path}")
    return json_line(read_events(spark, path))


def health_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Health per environment as of `as_of`: status, current version, uptime, last successful prediction."""
    log = distinct_log(spark, data_dir).filter(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    has_version = F.col("model_version").isNotNull()
    agg = log.groupBy("environment").agg(
        F.max_by(F.when(has_version, F.col("model_version")), F.when(has_version, F.struct("ts", "request_id"))).alias("model_version"),
        F.min("ts").alias("_first"),
        F.max(F.when(F.col("input_schema") == C.PREDICT_SCHEMA, F.col("ts"))).alias("last_prediction_at"),
    )
    return agg.select(
        "environment",
        F.lit("healthy").alias("status"),
        "model_version",
        F.round(seconds_between(F.lit(as_of).cast("timestamp"), F.col("_first")), 2).alias("uptime_seconds"),
        "last_prediction_at",
    )


def _disputed_predictions(preds: DataFrame, disputes: DataFrame) -> DataFrame:
    """Predictions whose request some dispute names, with their `_key`.

    Spark broadcasts the distinct keys if they turn out small, and else shuffles both sides.
    """
    keys = disputes.filter(F.col("_key").isNotNull()).select("_key").distinct()
    return preds.withColumn("_key", F.lower("request_id")).join(keys, "_key", "left_semi")


def traced(disputes: DataFrame, preds: DataFrame) -> DataFrame:
    """For each dispute, every prediction of its request (version, revision, score, time), or one row of nulls."""
    named = disputes.select("dispute_id", request_key(F.col("request_id")).alias("_key"))
    served = preds.select(
        "request_id", "ts", "model_version", "revision",
        F.col("prediction.risk_score").alias("risk_score"), F.col("prediction.delay_risk").alias("delay_risk"),
    )
    return named.join(_disputed_predictions(served, named), "_key", "left").drop("_key")


def trace_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model version and revision gave which score to each disputed request, and when."""
    return traced(read_table(spark, data_dir, "disputes"), predictions(spark, data_dir))


def trace_in_loaded_log(spark: SparkSession, disputes: DataFrame, log: str, index: str) -> DataFrame:
    """As `trace_predictions`, from a log loaded by days and the index of its requests.

    Only the days on which the disputed requests have events are read.
    """
    keys = disputes.select(request_key(F.col("request_id")).alias("request_key"))
    days = days_of_requests(spark, index, keys)
    rows = spark.read.parquet(log).where(F.col("event_date").isin(days) & (F.col("input_schema") == C.PREDICT_SCHEMA))
    return traced(disputes, rows)


def audit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids under which the log has a prediction but no scored order is stored, or the other way round.

    All predictions without an id are one row. Ids compare exactly as written.
    """
    served = predictions(spark, data_dir).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_predictions"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    scored = read_table(spark, data_dir, "score_inputs").select(F.col("request_id").alias("_scored"))
    both = served.join(scored, F.col("request_id") == F.col("_scored"), "full")
    gap = (
        F.when(F.col("n_predictions").isNull(), "no_event")
        .when(F.col("request_id").isNull(), "no_id")
        .when(F.col("_scored").isNull(), "no_inputs")
    )
    found = both.select(
        F.coalesce("request_id", "_scored").alias("request_id"),
        gap.alias("gap"),
        F.coalesce("n_predictions", F.lit(0)).cast("bigint").alias("n_predictions"),
        "first_ts",
        "last_ts",
    )
    return found.filter("gap IS NOT NULL")


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency percentiles (p50, p95, p99), max and share over 1 s per model version and day."""
    p = predictions(spark, data_dir).filter(F.col("latency_ms").isNotNull()).withColumn("day", utc_date(F.col("ts")))
    agg = p.groupBy("model_version", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(F.col("latency_ms"), [0.5, 0.95, 0.99]).alias("_p"),
        F.max("latency_ms").alias("max_ms"),
        F.avg((F.col("latency_ms") > C.SLA_MS).cast("double")).alias("over_sla"),
    )
    return agg.select(
        "model_version", "day", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"), "max_ms", "over_sla"
    )


def _scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = F.col("prediction.risk_score")
    return predictions(spark, data_dir).filter(s.isNotNull() & (s >= 0) & (s <= 1) & ~F.isnan(s))


def score_distribution_of(preds: DataFrame) -> DataFrame:
    """Histogram (10 bins, empty bins included) and late share of served scores per model version."""
    binned = preds.select("model_version", score_bin(F.col("prediction.risk_score")).alias("bin"), F.col("prediction.delay_risk").alias("dr"))
    counts = binned.groupBy("model_version", "bin").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("dr") == 1).alias("_pos"))
    return histogram_from_counts(counts)


def histogram_from_counts(counts: DataFrame) -> DataFrame:
    """Complete a (model_version, bin, n, _pos) count table to all ten bins with shares."""
    totals = counts.groupBy("model_version").agg(F.sum("n").alias("_total"), F.sum("_pos").alias("_pos_total"))
    grid = totals.select("model_version", "_total", "_pos_total", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    from latewatch.functions.columns import join_null_safe

    full = join_null_safe(grid, counts.select("model_version", "bin", "n"), ["model_version", "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return full.select(
        "model_version",
        F.col("bin").cast("int").alias("bin"),
        n.alias("n"),
        (n / F.col("_total")).alias("share"),
        (F.col("_pos_total") / F.col("_total")).alias("positive_share"),
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of served scores and share of late predictions per model version."""
    return score_distribution_of(_scored_predictions(spark, data_dir))


def latest_prediction_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last served prediction per request id (ties: later ingestion, higher score) and times served."""
    p = predictions(spark, data_dir).filter(F.col("request_id").isNotNull())
    order = F.struct("ts", "ingested_at", F.col("prediction.risk_score"))
    agg = p.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_served"),
        F.max_by(F.struct("ts", "model_version", "revision", F.col("prediction.risk_score").alias("risk_score"), F.col("prediction.delay_risk").alias("delay_risk")), order).alias("r"),
    )
    return agg.select("request_id", "n_served", "r.ts", "r.model_version", "r.revision", "r.risk_score", "r.delay_risk")


def dispute_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputes per thousand served predictions for each model version."""
    p = predictions(spark, data_dir)
    served = p.groupBy("model_version").agg(F.countDistinct("request_id").alias("n_predictions"))
    d = read_table(spark, data_dir, "disputes").select("dispute_id", request_key(F.col("request_id")).alias("_key"))
    pairs = _disputed_predictions(p.select("request_id", "model_version"), d).select("_key", "model_version").distinct()
    matched = d.join(pairs, "_key").select("model_version", "dispute_id").distinct()
    disputed = matched.groupBy("model_version").agg(F.count(F.lit(1)).alias("n_disputed"))
    from latewatch.functions.columns import join_null_safe

    out = join_null_safe(served, disputed, ["model_version"], "left")
    n_d = F.coalesce(F.col("n_disputed"), F.lit(0)).cast("bigint")
    return out.select("model_version", "n_predictions", n_d.alias("n_disputed"), (F.lit(1000.0) * n_d / F.col("n_predictions")).alias("per_thousand"))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily predictions, health checks, probes, startups, warnings, errors and rows per environment."""
    log = distinct_log(spark, data_dir).withColumn("day", utc_date(F.col("ts")))
    health = F.col("input_schema") == C.HEALTH_SCHEMA
    return log.groupBy("day", "environment").agg(
        F.count_if(F.col("input_schema") == C.PREDICT_SCHEMA).alias("n_predictions"),
        F.count_if(health).alias("n_health"),
        F.count_if(health & (F.col("request_id") == C.PROBE_ID)).alias("n_probe"),
        F.count_if(F.col("message").startswith("Application startup complete")).alias("n_startups"),
        F.count_if(F.col("level") == "WARNING").alias("n_warnings"),
        F.count_if(F.col("level") == "ERROR").alias("n_errors"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def sla_breaches_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly predictions slower than one second per revision."""
    p = predictions(spark, data_dir).filter(F.col("latency_ms").isNotNull()).withColumn("hour", utc_hour(F.col("ts")))
    return p.groupBy("hour", "revision").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("latency_ms") > C.SLA_MS).alias("n_breach"),
        F.avg((F.col("latency_ms") > C.SLA_MS).cast("double")).alias("breach_share"),
        F.max("latency_ms").alias("worst_ms"),
    )


def traffic_share_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against configured share of production predictions per revision and deployment period."""
    splits = read_table(spark, data_dir, "traffic_splits")
    periods = D.production_periods(splits)
    conf = D.configured_percent(splits, periods)
    prod = predictions(spark, data_dir).filter(F.col("environment") == "production").select("ts", "revision")
    obs = D.assign_period(prod, periods).groupBy("period_start", "revision").agg(F.count(F.lit(1)).alias("n"))
    both = conf.select("period_start", "revision", "configured_percent").join(obs, ["period_start", "revision"], "full")
    both = both.filter((F.col("configured_percent") > 0) | (F.col("n") > 0))
    totals = obs.groupBy("period_start").agg(F.sum("n").alias("_total"))
    out = both.join(totals, "period_start", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "period_start",
        "revision",
        F.coalesce(F.col("configured_percent"), F.lit(0)).cast("int").alias("configured_percent"),
        n.alias("n"),
        F.coalesce(F.lit(100.0) * n / F.col("_total"), F.lit(0.0)).alias("observed_percent"),
    )


def canary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency, scores and late share of the canary and stable revisions in each canary period."""
    splits = read_table(spark, data_dir, "traffic_splits")
    periods = D.production_periods(splits)
    conf = D.configured_percent(splits, periods)
    canary_periods = conf.filter((F.col("configured_percent") > 0) & (F.col("configured_percent") < 50)).select("period_start").distinct()
    roles = conf.join(canary_periods, "period_start", "left_semi").withColumn(
        "role",
        F.when((F.col("configured_percent") > 0) & (F.col("configured_percent") < 50), "canary").when(F.col("configured_percent") > 50, "stable"),
    ).filter(F.col("role").isNotNull())
    p = predictions(spark, data_dir).select("ts", "revision", "latency_ms", F.col("prediction.risk_score").alias("s"), F.col("prediction.delay_risk").alias("dr"))
    in_period = D.assign_period(p, roles.select("period_start", "period_end").distinct())
    tagged = in_period.join(F.broadcast(roles.select("period_start", "revision", "role")), ["period_start", "revision"], "inner")
    agg = tagged.groupBy("period_start", "role", "revision").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("latency_ms", [0.5, 0.95]).alias("_p"),
        F.avg("s").alias("mean_score"),
        (F.count_if(F.col("dr") == 1) / F.count(F.lit(1))).alias("positive_share"),
    )
    return agg.select("period_start", "role", "revision", "n", F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), "mean_score", "positive_share")


def version_by_revision_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction against the split in force for its revision at that moment."""
    splits = read_table(spark, data_dir, "traffic_splits")
    intervals = D.split_intervals(splits, M.read_registry(spark, data_dir))
    p = predictions(spark, data_dir).select("request_id", "ts", "revision", "environment", "model_version")
    j = D.in_force(p, intervals)
    no_split = F.col("valid_from").isNull()
    return j.select(
        "request_id",
        "ts",
        "revision",
        "model_version",
        F.when(~no_split, F.col("expected_version")).alias("expected_version"),
        F.when(~no_split, F.col("traffic_percent")).cast("int").alias("traffic_percent"),
        (no_split | ~F.col("model_version").eqNullSafe(F.col("expected_version"))).alias("version_mismatch"),
        (no_split | (F.col("traffic_percent") == 0)).alias("off_traffic"),
    )


def cold_start_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 15) -> DataFrame:
    """Activity sessions per revision split at idle gaps over 15 minutes, with first prediction latency."""
    log = distinct_log(spark, data_dir).select("revision", "ts", "input_schema", "latency_ms", "request_id")
    s = with_session_start(log, ["revision"], "ts", gap_minutes * 60.0)
    is_pred = F.col("input_schema") == C.PREDICT_SCHEMA
    return s.groupBy("revision", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_pred).alias("n_predictions"),
        F.min_by(F.when(is_pred, F.col("latency_ms")), F.when(is_pred, F.struct("ts", "request_id"))).alias("first_latency_ms"),
    )


def score_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily population stability index of production scores against January."""
    p = _scored_predictions(spark, data_dir).filter(F.col("environment") == "production")
    binned = p.select(utc_date(F.col("ts")).alias("day"), score_bin(F.col("prediction.risk_score")).alias("bin"))
    daily = binned.groupBy("day", "bin").agg(F.count(F.lit(1)).alias("c"))
    base_from, base_to = BASELINE_START.date(), BASELINE_END.date()
    base = daily.filter((F.col("day") >= F.lit(base_from)) & (F.col("day") < F.lit(base_to))).groupBy("bin").agg(F.sum("c").alias("bc"))
    base_total = base.agg(F.sum("bc").alias("bt"))
    bins = base_total.select("bt", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    base_shares = bins.join(base, "bin", "left").select("bin", (F.coalesce(F.col("bc"), F.lit(0)) / F.col("bt")).alias("b"))
    later = daily.filter(F.col("day") >= F.lit(base_to))
    days = later.groupBy("day").agg(F.sum("c").alias("n"))
    grid = days.select("day", "n", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    full = grid.join(later, ["day", "bin"], "left").join(F.broadcast(base_shares), "bin", "inner")
    a = F.greatest(F.coalesce(F.col("c"), F.lit(0)) / F.col("n"), F.lit(0.0))
    a = F.when(a == 0, F.lit(0.0001)).otherwise(a)
    b = F.when(F.col("b") == 0, F.lit(0.0001)).otherwise(F.col("b"))
    psi = full.groupBy("day", "n").agg(F.sum((a - b) * F.ln(a / b)).alias("psi"))
    return psi.select("day", F.col("n").cast("bigint"), "psi", (F.col("psi") > 0.2).alias("drifted"))


def health_probe_gaps(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The longest gaps between consecutive uptime-monitor health checks, per environment."""
    probes = distinct_log(spark, data_dir).filter((F.col("request_id") == C.PROBE_ID) & (F.col("input_schema") == C.HEALTH_SCHEMA))
    g = with_previous_ts(probes.select("environment", "ts"), ["environment"], "ts").filter(F.col("prev_ts").isNotNull())
    gaps = g.select("environment", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), seconds_between(F.col("ts"), F.col("prev_ts")).alias("gap_seconds"))
    order = [F.col("gap_seconds").desc(), F.col("gap_start").asc(), F.col("environment").asc()]
    best = gaps.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "environment", "gap_start", "gap_end", "gap_seconds"
    )


_INFERENCE = r"^Inference completed latency_ms=([0-9.]+) delay_risk=([0-9]+) risk_score=([0-9.]+)"


def inference_line_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover latency, class and score from the unkeyed model lines and pair each with its prediction event."""
    return paired_model_lines(distinct_log(spark, data_dir))


def paired_model_lines(log: DataFrame) -> DataFrame:
    """Each model line of the log with the prediction event that followed it.

    A model line is written just before its request's prediction event, by the same revision,
    with the score rounded to 4 places. Each line is paired with the next prediction of the
    same revision, environment, class and rounded score, however much later it comes:
    `wait_seconds` tells how long that took. Lines that no such event follows stay unpaired.

    Lines and events are put in order day by day, so that a common score is spread over many
    tasks; a line without an event on its own day takes the first one of a later day.
    """
    same = ["revision", "environment", "delay_risk", "risk_score_4dp"]
    lines = log.filter((F.col("logger") == "app.model") & F.col("message").rlike(_INFERENCE)).select(
        "ts",
        "revision",
        "environment",
        F.regexp_extract("message", _INFERENCE, 2).cast("int").alias("delay_risk"),
        F.regexp_extract("message", _INFERENCE, 3).cast("double").alias("risk_score_4dp"),
        F.regexp_extract("message", _INFERENCE, 1).cast("double").alias("model_latency_ms"),
    )
    event = F.struct(F.col("ts").alias("pred_ts"), "request_id", F.col("prediction.risk_score").alias("risk_score"), F.col("latency_ms").alias("request_latency_ms"))
    events = log.filter(F.col("input_schema") == C.PREDICT_SCHEMA).select(
        "ts",
        "revision",
        "environment",
        F.col("prediction.delay_risk").alias("delay_risk"),
        F.round(F.col("prediction.risk_score"), 4).alias("risk_score_4dp"),
        event.alias("event"),
    )
    both = lines.unionByName(events, allowMissingColumns=True).withColumn("_day", utc_date(F.col("ts")))
    # backwards in time, the latest event seen is the next one; of equal times, an event comes before a line
    backwards = Window.partitionBy(*same, "_day").orderBy(F.desc("ts"), F.col("event").isNull(), F.desc("event"))
    found = both.withColumn("_next", F.last("event", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    days = both.groupBy(*same, "_day").agg(F.min("event").alias("_first"))
    later = Window.partitionBy(*same).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*same, "_day", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    paired = found.filter("event IS NULL").join(days, [*same, "_day"], "left").withColumn("p", F.coalesce("_next", "_later"))
    return paired.select(
        F.col("ts").alias("line_ts"), "revision", "environment", "model_latency_ms", "delay_risk", "risk_score_4dp",
        "p.request_id", "p.pred_ts", "p.risk_score", "p.request_latency_ms",
        seconds_between(F.col("p.pred_ts"), F.col("ts")).alias("wait_seconds"),
    )


def check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions that break the response contract, with the problems found."""
    p = predictions(spark, data_dir)
    s, c, k, v = (F.col("prediction.risk_score"), F.col("prediction.confidence"), F.col("prediction.delay_risk"), F.col("prediction.model_version"))

    def out_of_unit(x):
        return x.isNull() | F.isnan(x) | (x < 0) | (x > 1)

    problems = F.array_compact(
        F.array(
            F.when(out_of_unit(s), F.lit("score_range")),
            F.when(out_of_unit(c), F.lit("confidence_range")),
            F.when(k.isNull() | ~k.isin(0, 1), F.lit("class")),
            F.when(v.isNull() | (v == ""), F.lit("version")),
        )
    )
    return p.select("request_id", "ts", problems.alias("problems")).filter(F.size("problems") > 0)


def latency_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per model version (rank error at most 1/accuracy of n)."""
    p = predictions(spark, data_dir).filter(F.col("latency_ms").isNotNull())
    agg = p.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_p")
    )
    return agg.select("model_version", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))


def score_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of served scores per revision."""
    p = predictions(spark, data_dir).filter(F.col("prediction.risk_score").isNotNull())
    qs = [q / 10 for q in range(1, 10)]
    agg = p.groupBy("revision").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("prediction.risk_score", qs, accuracy).alias("_q")
    )
    return agg.select("revision", F.posexplode("_q").alias("_i", "score"), "n").select(
        "revision", (F.col("_i") + 1).cast("int").alias("q"), "n", "score"
    )


def distinct_requests_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct request ids per day and environment (HyperLogLog++)."""
    log = raw_log(spark, data_dir).filter(F.col("request_id").isNotNull())
    return log.groupBy(utc_date(F.col("ts")).alias("day"), "environment").agg(
        F.approx_count_distinct("request_id", rsd).alias("n_ids")
    )


def retry_consistency_of(preds: DataFrame) -> DataFrame:
    """Requests that one revision answered several times, not always with the same class and score.

    Null and NaN are values of their own: each agrees with itself only.
    """
    rows = preds.where("request_id is not null").select(
        "revision", "request_id", F.col("prediction.delay_risk").alias("_class"), F.col("prediction.risk_score").alias("_score")
    )

    def differs(c: str):
        some_null = F.count(c).between(1, F.count(F.lit(1)) - 1)
        return some_null | F.coalesce(F.min(c) != F.max(c), F.lit(False))

    number = F.when(~F.isnan("_score"), F.col("_score"))
    return (
        rows.groupBy("revision", "request_id")
        .agg(
            F.count(F.lit(1)).alias("n_predictions"),
            differs("_class").alias("class_differs"),
            differs("_score").alias("score_differs"),
            F.min(number).alias("min_score"),
            F.max(number).alias("max_score"),
        )
        .where("class_differs or score_differs")
    )


def retry_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried requests whose repeated predictions by the same revision disagree."""
    return retry_consistency_of(predictions(spark, data_dir))
