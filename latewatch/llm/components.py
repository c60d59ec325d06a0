"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of `edges` (a, b: long); the component is its smallest node.

    Alternates two steps (large star, small star) that hang each node's neighbours on the
    smallest of them, until nothing changes: a few rounds, each linear in the edges. Nodes
    with very many neighbours are only ever aggregated and joined, never gathered.
    """

    def star(both: DataFrame) -> DataFrame:
        """Hang the nodes `v` next to `u` on the smallest node around `u`."""
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return both.join(least, "u").select("u", "v", "m")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, after = None, state(now)
    while before != after:
        around = now.select(F.col("a").alias("u"), F.col("b").alias("v"))
        around = around.unionAll(now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = star(around).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small = star(large)
        hung = small.select(F.col("v").alias("a"), F.col("m").alias("b")).unionAll(small.select(F.col("u").alias("a"), F.col("m").alias("b")))
        now = stored(hung.where("a <> b").distinct(), "edges")
        before, after = after, state(now)
    pairs = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
