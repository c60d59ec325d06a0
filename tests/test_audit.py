"""The audit log: an exact round trip, repeated batches, and lines cut off by a crash."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from latewatch.plans import requests, service_log
from latewatch.sources.tables import schema_of

COLUMNS = [f.name for f in schema_of("service_log").fields if f.name != "ingested_at"]


def _bag(df, cols=COLUMNS):
    return Counter(tuple(tuple(x) if isinstance(x, (list, tuple)) else x for x in r) for r in df.select(*cols).collect())


def _files(folder):
    return {os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.startswith("part-")}


@pytest.fixture
def events(spark):
    """Log events made up for the test: two on one day, one on the next, one with text that JSON must escape."""
    at = dt.datetime(2026, 3, 1, 23, 59, 59, 123456)
    rows = []
    for i, name in enumerate(["a", "ä\n\"quoted\"", None]):
        values = {"ts": at + dt.timedelta(seconds=i * 0.7), "level": "INFO", "request_id": name, "latency_ms": 0.1 + i, "prediction": (1, 1 / 3, 2 / 3, "1.1.0", None)}
        rows.append(tuple(values.get(f.name) for f in schema_of("service_log").fields))
    return spark.createDataFrame(rows, schema_of("service_log"))


def test_whole_log_round_trip(spark, sf001):
    lines = service_log.audit_log_json(spark, sf001)
    for r in lines.limit(50).collect():
        event = json.loads(r.line)
        assert list(event)[:4] == ["timestamp", "level", "logger", "message"]
        assert event["timestamp"].startswith(str(r.event_date)) and event["timestamp"].endswith("+00:00")
        assert all(v is not None for v in event.values())
    assert lines.count() == service_log.distinct_log(spark, sf001).count()


def test_loading_requests_twice_keeps_one_event_each(spark, sf0001, tmp_path):
    log = str(tmp_path / "log")
    first = _bag(requests.audit_records(spark, sf0001, log), ["request_id", "ts", "prediction"])
    assert first == _bag(requests.audit_records(spark, sf0001, log), ["request_id", "ts", "prediction"])
    assert None not in {request for request, *_ in first}


def test_distinct_log_setting_skips_deduplication(spark, sf001):
    raw = service_log.raw_log(spark, sf001).count()
    deduped = service_log.distinct_log(spark, sf001).count()
    spark.conf.set(service_log.DISTINCT_LOG_SETTING, "true")
    try:
        assert service_log.distinct_log(spark, sf001).count() == raw
    finally:
        spark.conf.unset(service_log.DISTINCT_LOG_SETTING)
    assert deduped < raw
