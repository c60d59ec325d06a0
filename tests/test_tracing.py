"""Requests traced through a log stored by days, score shifts between stored tables, and unkeyed model lines."""

import datetime as dt
import re

from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.plans import common, order_lines, service_log
from latewatch.sources.request_index import days_of_requests, index_requests, request_key
from latewatch.sources.sinks import idempotent_append
from latewatch.sources.tables import read_table, schema_of


def test_disputes_read_only_their_days(spark, sf001, tmp_path):
    log, index = str(tmp_path / "log"), str(tmp_path / "index")
    rows = service_log.raw_log(spark, sf001).withColumn("event_date", F.to_date("ts"))
    idempotent_append(spark, rows, log, partition_by="event_date")
    for _ in range(2):  # a repeated batch changes nothing
        index_requests(rows, index, "first load")
    disputes = read_table(spark, sf001, "disputes").where("dispute_id % 5 = 0")
    want = service_log.traced(disputes, service_log.predictions(spark, sf001))
    got = service_log.trace_in_loaded_log(spark, disputes, log, index)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    days = days_of_requests(spark, index, disputes.select(request_key(F.col("request_id")).alias("request_key")))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert 0 < len(days) < rows.select("event_date").distinct().count() and "PartitionFilters: [event_date" in plan
    assert days_of_requests(spark, str(tmp_path / "none"), disputes.select(F.col("request_id").alias("request_key"))) == []


def test_stored_scores_compare_without_a_shuffle(spark, sf0001, tmp_path):
    tables = []
    for i, artifact in enumerate((common.ARTIFACT_1_0, common.ARTIFACT_1_1)):
        tables.append(f"scores_{i}")
        order_lines.store_predictions(order_lines.batch_predictions(spark, sf0001, artifact), tables[i], str(tmp_path / tables[i]), buckets=4)
    try:
        shift = order_lines.stored_score_shift(spark, *tables)
        below_the_bands = shift._jdf.queryExecution().sparkPlan().toString().partition("SortMergeJoin")[2]
        assert "Exchange" not in shift._jdf.queryExecution().executedPlan().toString().partition("SortMergeJoin")[2] and below_the_bands
        got, want = ({r.band: [round(x, 9) for x in r[1:]] for r in df.collect()} for df in (shift, order_lines.score_shift(spark, sf0001)))
        assert got == want
    finally:
        for table in tables:
            spark.sql(f"DROP TABLE {table}")


def test_model_lines_find_the_next_event_however_late(spark, sf0001):
    # log rows made up for the test
    start, schema = dt.datetime(2026, 3, 1, 23), schema_of("service_log")
    text = service_log.raw_log(spark, sf0001).where("logger = 'app.model'").where(F.col("message").rlike(service_log._INFERENCE)).first().message
    risk, score = re.search(service_log._INFERENCE, text).groups()[1:3]

    def row(minutes, **values):
        values = {"ts": start + dt.timedelta(minutes=minutes), "revision": "a", "environment": "production", **values}
        return tuple(values.get(n) for n in schema.names)

    def served(minutes, request):
        return row(minutes, request_id=request, input_schema=C.PREDICT_SCHEMA, prediction=(int(risk), float(score), 0.9, "1", None))

    line = {"logger": "app.model", "message": text}
    rows = [row(0, **line), served(0, "same time"), row(1, **line), served(50, "soon"), served(51, "later"), row(55, **line), served(3000, "days later"), row(4000, **line)]
    got = service_log.paired_model_lines(spark.createDataFrame(rows, schema)).orderBy("line_ts").collect()
    assert [(r.request_id, r.wait_seconds) for r in got] == [("same time", 0), ("soon", 49 * 60), ("days later", 2945 * 60), (None, None)]
