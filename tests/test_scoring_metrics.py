"""Tree scoring against a brute-force walk of the node table; metrics, split and
sessions against hand-computed or brute-force results."""

import math
import random

import pytest
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.operators import scoring as S
from latewatch.operators.sequences import with_session_start
from latewatch.plans import common
from latewatch.sources.model_store import Node, TreeModel


def _walk(model, row):
    m = 0.0
    for tree_id in sorted(model.trees):
        w, nodes = model.trees[tree_id]
        n = nodes[0]
        while n.feature is not None:
            n = nodes[n.left_id] if float(row[n.feature]) <= n.threshold else nodes[n.right_id]
        m += w * n.leaf_value
    return 1.0 / (1.0 + math.exp(-m))


@pytest.mark.parametrize("artifact", [common.ARTIFACT_1_0, common.ARTIFACT_1_1, common.ARTIFACT_1_2])
def test_scores_equal_tree_walk(spark, sf0001, artifact):
    model = common.model(spark, sf0001, artifact)
    lines = common.valid_current_lines(spark, sf0001)
    rows = S.score(lines, model).select("risk_score", "delay_risk", "confidence", *C.FIELDS).collect()
    assert rows
    for r in rows:
        want = _walk(model, r.asDict())
        assert abs(r.risk_score - want) < 1e-12
        assert r.delay_risk == (1 if r.risk_score >= 0.5 else 0)
        assert r.confidence == max(r.risk_score, 1 - r.risk_score)


def test_many_small_tables_add_up_to_the_model(spark):
    """A made-up ensemble with many thresholds, also cut into tables far smaller than its trees."""
    rnd = random.Random(3)

    def tree(depth):
        if depth == 0 or rnd.random() < 0.1:
            return {0: Node(None, None, None, None, rnd.uniform(-1, 1))}
        below, above = tree(depth - 1), tree(depth - 1)
        nodes = {0: Node(rnd.choice(C.FIELDS), round(rnd.uniform(0, 20), 1), 1, 1 + len(below), None)}
        for first, part in ((1, below), (1 + len(below), above)):
            moved = {i + first: n for i, n in part.items()}
            nodes |= {i: n if n.feature is None else Node(n.feature, n.threshold, n.left_id + first, n.right_id + first, None) for i, n in moved.items()}
        return nodes

    model = TreeModel("m", "1", None, True, {i: (0.3, tree(6)) for i in range(12)})
    rows = [(i, *(round(rnd.uniform(0, 20), 1) for _ in C.FIELDS)) for i in range(200)]
    lines = spark.createDataFrame(rows, ["id", *C.FIELDS])
    want = [_walk(model, dict(zip(["id", *C.FIELDS], r))) for r in rows]
    got = [r.risk_score for r in S.score(lines, model).orderBy("id").collect()]
    assert got == pytest.approx(want, abs=1e-12)
    for whole, part in ((1 << 17, 1 << 12), (0, 64)):
        tables = S.summed_tables(model, whole, part)
        for r in rows[:50]:
            values = dict(zip(["id", *C.FIELDS], r))
            margin = sum(t[tuple(sum(values[f] > c for c in cuts[f]) for f in cuts)] for cuts, t in tables)
            assert 1 / (1 + math.exp(-margin)) == pytest.approx(want[r[0]], abs=1e-12)


def _frame(spark, labels, scores, pred=None):
    rows = [(int(y), float(s), int(s >= 0.5)) for y, s in zip(labels, scores)]
    return spark.createDataFrame(rows, "label int, score double, pred int")


def test_sessions_equal_brute_force(spark):
    import datetime as dt

    rnd = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for rev in ("a", "b"):
        t = base
        for _ in range(400):
            t += dt.timedelta(seconds=rnd.choice([5, 60, 600, 900, 901, 3000, 7200]))
            rows.append((rev, t))
            if rnd.random() < 0.05:
                rows.append((rev, t))
    df = spark.createDataFrame(rows, "revision string, ts timestamp")
    got = {(r.revision, r.ts, r.session_start) for r in with_session_start(df, ["revision"], "ts", 900.0).collect()}
    want = set()
    for rev in ("a", "b"):
        ts = sorted(t for r, t in rows if r == rev)
        start = prev = None
        for t in ts:
            if prev is None or (t - prev).total_seconds() > 900:
                start = t
            want.add((rev, t, start))
            prev = t
    assert got == want


def test_synthetic_orders_distributions(spark):
    from latewatch.operators.synthetic import synthetic_orders

    df = synthetic_orders(spark, 20000, 42)
    s = df.agg(
        F.min("order_qty"), F.max("order_qty"), F.avg("vendor_reliability_score"), F.avg("historical_delay_rate"),
        F.min("lead_time_days"), F.max("lead_time_days"), F.avg("days_until_due"), F.min("inventory_buffer_days"), F.avg("delay_risk"),
    ).first()
    assert s[0] >= 10 and s[1] <= 4999
    assert abs(s[2] - 5 / 7) < 0.01 and abs(s[3] - 2 / 7) < 0.01
    assert s[4] >= 1.0 and s[5] <= 60.0 and abs(s[6] - 10.0) < 0.15 and s[7] >= 0.0
    assert 0.72 < s[8] < 0.84
    again = synthetic_orders(spark, 20000, 42).repartition(5)
    assert sorted(df.collect()) == sorted(again.collect())


def test_unknown_artifact_fails_before_reading_rows(spark, sf0001):
    from latewatch.plans import requests
    from latewatch.sources.model_store import ModelNotFound

    with pytest.raises(ModelNotFound):
        requests.resolve_model_metadata(spark, sf0001, artifact="models/delay-risk/9.9.9/model.bin")
    one = requests.resolve_model_metadata(spark, sf0001, version_override="hotfix", artifact=common.ARTIFACT_1_1).collect()
    assert len(one) == 1 and one[0].model_version == "hotfix" and one[0].n_trees > 0
    assert common.model(spark, sf0001, "models/delay-risk/9.9.9/model.bin", required=False) is None


def test_canary_share_and_stability(spark, sf001):
    from latewatch.plans import order_lines

    rows = order_lines.canary_scoring(spark, sf001).collect()
    n = len(rows)
    share = sum(r.model_version == "1.2.0" for r in rows) / n
    assert abs(share - 0.1) <= max(0.01, 4 * math.sqrt(0.09 / n))
    again = {r.po_line_id: r.model_version for r in order_lines.canary_scoring(spark, sf001).repartition(3).collect()}
    assert again == {r.po_line_id: r.model_version for r in rows}
    assert all(r.delay_risk == (1 if r.risk_score >= 0.5 else 0) for r in rows)
