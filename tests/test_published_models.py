"""Fitted models serve requests from the tables they are published in; reports on those requests."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import Row

from latewatch import contract as C
from latewatch.operators.scoring import score
from latewatch.plans import requests, service_log
from latewatch.sources import model_store as M
from latewatch.sources.tables import schema_of

ARTIFACT = "models/delay-risk/1.1.0/model.bin"
DAY = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _orders(spark):
    values = [(10 + i, i % 17 * 1.5, i % 10 / 10, i % 23 * 1.0, i * 7 % 11 / 11, i % 5 * 2.0, int(i % 17 + i * 31 % 13 > 14)) for i in range(300)]
    return spark.createDataFrame(values, [*C.FIELDS, "label"])


def _load(spark, folder, **options):
    return M.load_model(M.read_registry(spark, folder), M.read_trees(spark, folder), ARTIFACT, **options)


def test_broken_trees_are_named(spark):
    """Trees made up for the test: whole ones, and ones with each kind of fault."""
    nan, inner, leaf = float("nan"), (C.FIELDS[1], 1.0), (None, None, None, None, 0.5)
    trees = {
        0: {0: leaf},
        1: {0: (*inner, 1, 2, None), 1: leaf, 2: (*inner, 3, 1, None), 3: leaf, 9: (*inner, 8, 8, None)},  # a shared leaf, and a part out of reach
        2: {0: (*inner, 1, 2, None), 1: leaf},
        3: {0: (*inner, 1, 2, None), 1: leaf, 2: (*inner, 0, 1, None)},
        4: {0: ("colour", 1.0, 1, 1, None), 1: leaf},
        5: {0: (C.FIELDS[1], nan, 1, 1, None), 1: leaf},
        6: {1: leaf},
        7: {0: (None, None, None, None, nan)},
    }
    nodes = [("m", t, n, *values, 1.0) for t, tree in trees.items() for n, values in tree.items()]
    registry = spark.createDataFrame([("m", None, None, None, None, None), ("bare", "1", None, None, None, None)], schema_of("model_registry"))
    table = spark.createDataFrame(nodes, schema_of("model_trees"))
    assert sorted(r.tree_id for r in M.broken_trees(registry, table).collect()) == [2, 3, 4, 5, 6, 7]
    model = M.TreeModel("m", None, None, False, {t: (1.0, {n: M.Node(*v) for n, v in tree.items()}) for t, tree in trees.items()})
    assert model.broken_trees() == [2, 3, 4, 5, 6, 7] and not model.is_complete()
    for artifact in ("m", "bare"):
        assert M.load_model(registry, table, artifact, required=False) is None
        with pytest.raises(M.BrokenModel):
            M.load_model(registry, table, artifact)


def test_retries_that_disagree(spark):
    def answer(request, delay_risk, risk_score, revision="a"):
        return Row(revision=revision, request_id=request, prediction=Row(delay_risk=delay_risk, risk_score=risk_score))

    nan = float("nan")
    rows = [answer("same", 1, 0.7), answer("same", 1, 0.7), answer("score", 1, 0.7), answer("score", 1, 0.71)]
    rows += [answer("null", 1, None), answer("null", 1, 0.6), answer("nan", 0, nan), answer("nan", 0, nan)]
    rows += [answer("class", 1, nan), answer("class", 0, nan), answer("other", 1, 0.9), answer("other", 0, 0.1, "b"), answer(None, 1, 0.1)]
    schema = "revision string, request_id string, prediction struct<delay_risk int, risk_score double>"
    got = {tuple(r)[1:] for r in service_log.retry_consistency_of(spark.createDataFrame(rows, schema)).collect()}
    assert got == {("score", 2, False, True, 0.7, 0.71), ("null", 2, False, True, 0.6, 0.6), ("class", 2, True, False, None, None)}
