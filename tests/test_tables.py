"""Keyed tables and idempotent appends."""

import os
import tempfile

from latewatch.sources.sinks import KeyedTable, idempotent_append


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _files(root):
    return {part: sorted(os.listdir(os.path.join(root, part))) for part in os.listdir(root) if part.startswith("_part=")}


def test_merge_upserts_deletes_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="keyed-") + "/t"
    t = KeyedTable(spark, root, ["k"], partitions=4)
    assert t.current() is None
    t.merge(spark.createDataFrame([(i, f"v{i}") for i in range(20)], "k long, v string"))
    assert len(t.current().collect()) == 20
    upserts = spark.createDataFrame([(1, "new"), (25, "added")], "k long, v string")
    deletes = spark.createDataFrame([(2,), (3,)], "k long")
    t.merge(upserts, deletes)
    after = _rows(t.current())
    # the same increment again leaves the same rows
    t.merge(upserts, deletes)
    assert _rows(t.current()) == after
    got = dict(after)
    assert got[1] == "new" and got[25] == "added" and 2 not in got and 3 not in got and len(got) == 19


def test_merge_rewrites_only_touched_partitions(spark):
    root = tempfile.mkdtemp(prefix="keyed-") + "/t"
    t = KeyedTable(spark, root, ["k"], partitions=8)
    t.merge(spark.createDataFrame([(i, i) for i in range(200)], "k long, v long"))
    one = spark.createDataFrame([(7, -1)], "k long, v long")
    before = _files(root)
    t.merge(one)
    after = _files(root)
    assert len(before) == 8 and len([part for part in before if before[part] != after[part]]) == 1
    rows = dict(_rows(t.current()))
    assert rows[7] == -1 and len(rows) == 200
    assert _rows(t.rows_for(spark.createDataFrame([(7,), (8,)], "k long"))) == [(7, -1), (8, 8)]


def test_idempotent_append(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    idempotent_append(spark, df, path)
    idempotent_append(spark, df, path)
    idempotent_append(spark, spark.createDataFrame([(3, "c")], "k long, v string"), path)
    assert _rows(spark.read.parquet(path)) == [(1, "a"), (2, None), (3, "c")]
