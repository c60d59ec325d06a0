"""Validation against a brute-force reading of the contract with Python's json module,
over every captured body, plus table-driven cases."""

import json
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.operators import validation as V
from latewatch.sources.tables import read_table

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_NONFINITE = re.compile(r"[+-]?(nan|inf|infinity)", re.I)


def brute_errors(body):
    """Errors of one body as (type, field) pairs, sorted by field then type."""
    invalid = [("json_invalid", None)]
    if body is None:
        return invalid
    flags = {"dup": False, "const": False}

    def pairs_hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            flags["dup"] = True
        return dict(pairs)

    def const(x):
        flags["const"] = True
        return float(x)

    try:
        obj = json.loads(body, object_pairs_hook=pairs_hook, parse_constant=const)
    except ValueError:
        return invalid
    if flags["dup"] or flags["const"] or not isinstance(obj, dict):
        return invalid
    errs = []
    for f in C.FIELDS:
        if f not in obj:
            errs.append(("missing", f))
            continue
        v, value, err = obj[f], None, None
        if f == C.INT_FIELD:
            if isinstance(v, bool) or v is None or not isinstance(v, (int, float, str)):
                err = "int_type"
            elif isinstance(v, int):
                value = v
            elif isinstance(v, float):
                err = "int_from_float" if not (math.isfinite(v) and v.is_integer()) else None
                value = None if err else int(v)
            elif _INT.fullmatch(v):
                value = int(v)
            else:
                err = "int_parsing"
        else:
            if isinstance(v, bool) or v is None or not isinstance(v, (int, float, str)):
                err = "float_type"
            elif isinstance(v, (int, float)):
                value = float(v)
                err = None if math.isfinite(value) else "finite_number"
            else:
                t = v.strip(" \t\n\r\x0b\x0c")
                if _NONFINITE.fullmatch(t):
                    err = "finite_number"
                elif _DEC.fullmatch(t):
                    value = float(t)
                    err = None if math.isfinite(value) else "finite_number"
                else:
                    err = "float_parsing"
        if err is None and value is not None:
            if value < C.LOWER_BOUNDS[f]:
                err = "greater_than_equal"
            elif f in C.UPPER_BOUNDS and value > C.UPPER_BOUNDS[f]:
                err = "less_than_equal"
        if err:
            errs.append((err, f))
    errs += [("extra_forbidden", k) for k in obj if k not in C.FIELDS]
    return sorted(errs, key=lambda e: (e[1], e[0]))


def _compare(spark, data_dir):
    reqs = read_table(spark, data_dir, "order_requests").filter(F.col("path") == "/predict")
    got = V.validation_errors(reqs).select("body", "errors").collect()
    spark_side = Counter((r.body, tuple((e.type, e.field) for e in r.errors)) for r in got)
    py_side = Counter((r.body, tuple(brute_errors(r.body))) for r in reqs.select("body").collect())
    diff = (spark_side - py_side) + (py_side - spark_side)
    assert not diff, list(diff.items())[:5]


def test_validation_matches_brute_force_sf001(spark, sf001):
    _compare(spark, sf001)


def test_validation_matches_brute_force_odd(spark, data_root):
    _compare(spark, os.path.join(data_root, "odd"))


# an order made up for the test
VALID = {"order_qty": 37, "lead_time_days": 21.5, "vendor_reliability_score": 0.64, "days_until_due": 30.0, "historical_delay_rate": 0.07, "inventory_buffer_days": 1.5}


def _with(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


CASES = [
    (json.dumps(VALID), []),
    ('{"order_qty": 9, "lead_time_days": 3.25}', [("missing", f) for f in sorted(C.FIELDS[2:])]),
    (_with(order_qty=1, lead_time_days=0, days_until_due=0, inventory_buffer_days=0, vendor_reliability_score=1, historical_delay_rate=0), []),
    (_with(order_qty=0), [("greater_than_equal", "order_qty")]),
    (_with(vendor_reliability_score=1.01), [("less_than_equal", "vendor_reliability_score")]),
    (_with(vendor_name="x"), [("extra_forbidden", "vendor_name")]),
    (_with(lead_time_days="12.5"), []),
    (_with(order_qty=250.0), []),
    (_with(order_qty="250"), []),
    (_with(order_qty=250.5), [("int_from_float", "order_qty")]),
    (_with(lead_time_days="abc"), [("float_parsing", "lead_time_days")]),
    (_with(lead_time_days="12d"), [("float_parsing", "lead_time_days")]),
    (_with(days_until_due=None), [("float_type", "days_until_due")]),
    (_with(lead_time_days="Infinity"), [("finite_number", "lead_time_days")]),
    (_with(lead_time_days="NaN"), [("finite_number", "lead_time_days")]),
    (_with(order_qty=0, vendor_name="x"), [("greater_than_equal", "order_qty"), ("extra_forbidden", "vendor_name")]),
    ("{bad", [("json_invalid", None)]),
    ('{"order_qty": 1, "order_qty": 2}', [("json_invalid", None)]),
    ("[1, 2]", [("json_invalid", None)]),
    ("", [("json_invalid", None)]),
    (None, [("json_invalid", None)]),
]


@pytest.mark.parametrize("body,expected", CASES)
def test_cases(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    row = V.validation_errors(df).select("errors", "valid").first()
    got = [(e.type, e.field) for e in row.errors]
    assert got == sorted(expected, key=lambda e: (e[1] or "", e[0])) or got == expected
    assert row.valid == (not expected)
    assert brute_errors(body) == got


def test_parse_matches_python_reencoding(spark, sf001):
    reqs = read_table(spark, sf001, "order_requests").filter(F.col("path") == "/predict")
    rows = V.parse_requests(reqs).select("body", "parsed", "keys", "raw").collect()
    assert any(r.parsed for r in rows)
    for r in rows:
        if not r.parsed:
            assert r.keys is None and r.raw is None
            assert brute_errors(r.body) == [("json_invalid", None)]
            continue
        obj = json.loads(r.body)
        assert r.keys == sorted(obj)
        assert dict(r.raw) == {k: json.dumps(v, separators=(",", ":"), ensure_ascii=False) for k, v in obj.items()}


def test_numbers_are_written_in_their_shortest_form(spark):
    """Bodies made up for the test; nested values and text that looks like numbers included."""
    numbers = ["12.50", "250.0", "2.5e2", "0.0005", "12345678.9", "1e-05", "0.0001", "1e16", "1e15", "-1.5E+300", "-0.00001234", "0.0", "-0.0", "7", "123456789012345678901", "0.1"]
    bodies = [f'{{"x": {n}, "y": [{n}, {{"z 1.50": "1.50 \\" 2e5", "n": {n}}}], "s": "1.50"}}' for n in numbers]
    rows = V.parse_requests(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    for r in rows:
        assert dict(r.raw) == {k: json.dumps(v, separators=(",", ":")) for k, v in json.loads(r.body).items()}


def test_step_operators_on_hand_cases(spark):
    # request bodies made up for the test
    bodies = [
        '{"order_qty": null, "Order_Qty": 5, "zeta": 1, "vendor_name": "Łódź", "ärger": true}',
        '{"order_qty": "-7", "lead_time_days": " 1e1 ", "days_until_due": "", "historical_delay_rate": [1]}',
    ]
    df = V.decode_body(spark.createDataFrame([(b,) for b in bodies], "body string"))
    req = V.check_required(df).select("missing").collect()
    assert req[0].missing == list(C.FIELDS[1:])
    assert req[1].missing == ["vendor_reliability_score", "inventory_buffer_days"]
    extra = V.reject_unknown_fields(df).select("extra").collect()
    assert extra[0].extra == sorted(["Order_Qty", "zeta", "vendor_name", "ärger"])
    assert extra[1].extra == []
    coerced = V.check_ranges(V.coerce_types(df)).select("order_qty", "lead_time_days", "type_errors", "range_errors").collect()
    assert coerced[0].type_errors == ["order_qty:int_type"]
    assert coerced[1].order_qty == -7 and coerced[1].lead_time_days == 10.0
    assert coerced[1].type_errors == ["days_until_due:float_parsing", "historical_delay_rate:float_type"]
    assert coerced[1].range_errors == ["order_qty:greater_than_equal"]
