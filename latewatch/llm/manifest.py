"""A manifest of a dataset: one digest for all rows, and a proof for each row.

Rows are the leaves of hash trees, one tree for each group of rows, whose roots are in turn
the leaves of a tree over the groups. A row's proof holds the digests beside its path, level
by level. Whoever has a row, its proof and the root can tell whether the row was changed.

Spark builds the levels from below, each an eighth of the one before. Proofs come from
pointer jumping: at first each node knows the siblings on the way to its parent; joining the
nodes with themselves doubles that way again and again, until it ends at the root. Leaves
take the last jump only, from their parents, which keeps the long proofs out of the rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.order import numbered
from latewatch.llm.store import stored

FANOUT = 8
#: Levels of the tree over the groups are counted from here.
TOP = 1000
_NODE = "struct<tree: bigint, level: int, at: bigint>"
_NO_STEPS = "cast(array() as array<struct<before: binary, after: binary>>)"


def row_digest(*values: Column) -> Column:
    """SHA-256, as hexadecimal text, of a row's values.

    Each value is written as text behind its size in bytes, and null as '-', so that rows
    which differ anywhere never look alike.
    """

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""

    def parent(below: Column, step: Column) -> Column:
        return F.sha2(F.concat(F.lower(F.hex(step["before"])), below, F.lower(F.hex(step["after"]))), 256)

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.lower(F.hex(F.concat(s["before"], s["after"])))), ""), 256)


def _node(tree: Column, level: Column, at: Column) -> Column:
    return F.struct(tree.alias("tree"), level.alias("level"), at.alias("at")).cast(_NODE)


def _linked(nodes: DataFrame, level: int) -> DataFrame:
    """Add to the nodes of one level, those of all trees that go on, the node `up` and the `steps` there.

    `nodes` has tree, height, at and digest; runs of FANOUT neighbours have one parent, whose
    digest is `above`.
    """
    run = F.floor(F.col("at") / FANOUT)
    beside = Window.partitionBy("tree", "_run").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = (F.col("at") % FANOUT).cast("int")

    def joined(start, length) -> Column:
        return F.unhex(F.array_join(F.slice("_digests", start, length), ""))

    step = F.struct(joined(F.lit(1), place).alias("before"), joined(place + 2, F.lit(FANOUT)).alias("after"))
    # a tree's root is a leaf of the tree over the groups
    last = F.col("height") == level % TOP + 1
    above = F.when(last & F.lit(level < TOP), _node(F.lit(-1), F.lit(TOP), F.col("tree")))
    return (
        nodes.withColumn("_run", run)
        .withColumn("_digests", F.collect_list("digest").over(beside))
        .withColumn("up", above.otherwise(_node(F.col("tree"), F.lit(level + 1), F.col("_run"))))
        .withColumn("steps", F.array(step))
        .withColumn("above", F.when(place == 0, F.sha2(F.array_join("_digests", ""), 256)))
        .drop("_digests")
    )


def _parents(linked: DataFrame) -> DataFrame:
    """The next level: one node for each run."""
    return linked.where("above is not null").select("tree", "height", F.col("_run").alias("at"), F.col("above").alias("digest"))


def _height(leaves: Column) -> Column:
    """Levels above this many leaves: the digits of the last one's place, counted in FANOUTs."""
    return F.when(leaves > 1, F.length(F.conv(leaves - 1, 10, FANOUT))).otherwise(0)


def _inner_levels(nodes: DataFrame, level: int, heights: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Links of the nodes from `level` on, and the roots of the trees that end on the way."""
    links, roots = [], []
    for i in range(level, heights + 1):
        roots.append(nodes.where(F.col("height") == i % TOP).select("tree", "digest"))
        if i == heights:
            break
        linked = stored(_linked(nodes.where(F.col("height") > i % TOP), i), "tree-level")
        links.append(linked.select(_node(F.col("tree"), F.lit(i), F.col("at")).alias("node"), "up", "steps"))
        nodes = _parents(linked)
    return links, roots


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def prove(leaves: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """`leaves` with the root of each one's group (`subroot`), the `root` of all, and a `proof`.

    `leaf` is a digest as hexadecimal text. In a group leaves are ordered by `key` (null
    first), then by digest; repeated rows are leaves of their own. Groups are ordered by their
    text, null first. A proof has a step for each level, with the digests `before` and `after`
    the path's own node; a single row's proof is empty and it is the root itself. No rows have
    no root: the result is empty. `leaves` may have any other columns but `subroot`, `root`
    and `proof`.
    """
    # a key that is never null and sorts as the group does
    text = F.col(group).cast("string")
    named = F.struct(text.isNotNull().alias("given"), F.coalesce(text, F.lit("")).alias("text"))
    rows = stored(leaves.select(named.alias("_group"), F.col(key).alias("_key"), F.col(leaf).alias("digest"), F.struct("*").alias("_own")), "leaves")
    groups = stored(rows.groupBy("_group").agg(_height(F.count(F.lit(1))).cast("int").alias("height")), "groups")
    trees = stored(numbered(groups, [], ["_group"], "tree"), "trees")
    tallest, n_trees = trees.agg(F.max("height"), F.count(F.lit(1))).first()
    typed = leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"))
    if not n_trees:
        return typed.withColumn("proof", F.expr(_NO_STEPS))

    placed = numbered(rows, ["_group"], ["_key", "digest"], "at").join(trees, "_group").drop("_group", "_key")
    # a group of one row has no tree: its leaf stands among the groups' roots
    alone = placed.where("height = 0").select(
        "tree", "digest", "_own", _node(F.lit(-1), F.lit(TOP), F.col("tree")).alias("up"), F.expr(_NO_STEPS).alias("steps")
    )
    linked = stored(_linked(placed.where("height > 0"), 0), "leaf-level")
    links, roots = _inner_levels(_parents(linked), 1, max(tallest, 1))
    subroots = stored(_union([alone.select("tree", "digest"), *roots]), "group-roots")

    height, left = 0, n_trees - 1
    while left:
        height, left = height + 1, left // FANOUT
    over = subroots.select(F.lit(-1).cast("long").alias("tree"), F.lit(height).alias("height"), F.col("tree").alias("at"), "digest")
    top_links, top_root = _inner_levels(over, TOP, TOP + height)
    root = top_root[-1].first()["digest"]

    proven = _union([linked.select("tree", "_own", "up", "steps"), alone.select("tree", "_own", "up", "steps")])
    if links + top_links:
        proven = _joined_to(proven, _to_root(_union(links + top_links), tallest - 1 + height))
    with_subroot = proven.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    return with_subroot.select("_own.*", "subroot", F.lit(root).alias("root"), F.col("steps").alias("proof"))


def _joined_to(rows: DataFrame, links: DataFrame) -> DataFrame:
    """`rows` with the steps of the node that each has reached, and the node that these lead to."""
    further = links.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"))
    steps = F.when(F.col("_steps").isNull(), F.col("steps")).otherwise(F.concat("steps", "_steps"))
    joined = rows.join(further, "up", "left").withColumn("steps", steps).withColumn("up", F.coalesce("_up", "up"))
    return joined.select(rows.columns)


def _to_root(links: DataFrame, depth: int) -> DataFrame:
    """Each inner node's steps to the root, by doubling the way that it knows.

    A node reached from `known` levels below lies itself that much higher, so each round joins
    with a smaller table. Small ones are sent to all tasks by Spark; those that are too large
    for that have too many nodes for one of them to be wanted by a large share of the rows.
    """
    links, known = stored(links, "links"), 1
    while known < depth:
        links = stored(_joined_to(links, links.where(F.col("node.level") > known)), "links")
        known *= 2
    return links
