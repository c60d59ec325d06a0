"""Monitoring jobs against brute force over small tables made up for the test, and their laws over whole tables."""

import datetime as dt
import math
import random

import pytest
from latewatch.operators import deployments as D
from latewatch.sources.tables import schema_of


def test_serving_artifact_is_the_one_with_most_traffic(spark):
    def split(day, revision, percent, environment="production"):
        return revision, f"m-{revision}", None, percent, dt.datetime(2026, 1, day), environment

    rows = [split(2, "a", 100), split(2, "s", 100, "staging"), split(5, "b", 50), split(5, "a", 50), split(7, "b", 40), split(7, "a", 60), split(9, "a", 0), split(9, "b", 0)]
    got = D.serving_artifacts(spark.createDataFrame(rows, schema_of("traffic_splits"))).orderBy("served_from").collect()
    assert [(r.served_from.day, r.served_until and r.served_until.day, r.serving_artifact) for r in got] == [(2, 5, "m-a"), (5, 7, "m-a"), (7, 9, "m-a"), (9, None, None)]
