"""Current order lines: reads only the columns in use, and sorts nothing."""

import datetime as dt

from latewatch.functions.columns import score_bin
from latewatch.operators import orders as O
from latewatch.operators import validation as V
from latewatch.plans import order_lines, requests
from latewatch.sources.tables import schema_of
from pyspark.sql import functions as F


def test_merge_is_pruned_and_hashed(spark, sf0001):
    plan = order_lines.predict_class(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    read = plan[plan.index("ReadSchema") :]
    assert "order_qty" in read and "plant" not in read and "po_number" not in read


def test_ids_differ_by_microseconds(spark):
    rows = spark.sql("SELECT timestamp_micros(1000000 + id) AS t, string(null) AS request_id FROM range(3)")
    assert requests.assign_request_ids_to(rows).select("request_id").distinct().count() == 3


def test_null_scores_have_no_bin(spark):
    assert spark.range(1).select(score_bin(F.lit(None).cast("double"))).first()[0] is None


def test_quantity_with_a_line_break_is_no_integer(spark):
    # a request body made up for the test
    df = spark.createDataFrame([('{"order_qty": "31\\n"}',)], "body string")
    assert ("int_parsing", "order_qty") in [(e.type, e.field) for e in V.validation_errors(df).first().errors]


def test_changes_without_a_type_count_as_updates(spark):
    schema = schema_of("purchase_orders")
    at = [dt.datetime(2026, 1, d) for d in (1, 2)]
    rows = [{"po_line_id": 1, "change_type": "I", "updated_at": at[0]}, {"po_line_id": 1, "change_type": None, "updated_at": at[1]}]
    changes = spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)
    assert [r.updated_at for r in O.merge_order_changes(changes).collect()] == [at[1]]
    assert O.checked_changes(changes).count() == 2
