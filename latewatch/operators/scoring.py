"""Scoring orders with a stored tree ensemble.

The trees are summed into tables before any row is read. All thresholds that a table's trees
test on a feature, sorted, cut its values into ranges; the table holds the trees' total for
every combination of ranges. Scoring a row then means to count, for each feature, the
thresholds below its value, and to add up one entry of each table. That is a short
expression of built-in functions, whatever the number of trees, so it stays small enough for
Spark to compile. The margin's logistic function is the score. Features are looked up by
name, so a model's feature order never matters.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from math import prod
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.functions.columns import sigmoid
from latewatch.sources.model_store import Node, TreeModel

#: A model whose thresholds give up to this many combinations is one table, a megabyte at most.
WHOLE_MODEL = 1 << 17
#: Otherwise its trees are dealt over tables of this size.
PART_OF_MODEL = 1 << 12

#: A leaf's value, or (feature, threshold, what holds up to the threshold, what holds above it).
Tree = float | tuple[str, float, "Tree", "Tree"]
#: The thresholds tested on each feature.
Cuts = dict[str, set[float]]


def _tree(weight: float, nodes: Mapping[int, Node], at: int = 0) -> Tree:
    node = nodes[at]
    if node.leaf_value is not None:
        return weight * node.leaf_value
    return node.feature, node.threshold, _tree(weight, nodes, node.left_id), _tree(weight, nodes, node.right_id)


def _cuts(tree: Tree) -> Cuts:
    if isinstance(tree, float):
        return {}
    feature, threshold, below, above = tree
    return _merged({feature: {threshold}}, _merged(_cuts(below), _cuts(above)))


def _merged(a: Cuts, b: Cuts) -> Cuts:
    return {f: a.get(f, set()) | b.get(f, set()) for f in a.keys() | b.keys()}


def _entries(cuts: Cuts) -> int:
    return prod(len(c) + 1 for c in cuts.values())


def _pieces(tree: Tree, entries: int) -> Iterator[Tree]:
    """Trees that add up to `tree` and need about `entries` each at most."""
    if isinstance(tree, float) or _entries(_cuts(tree)) <= entries:
        yield tree
        return
    feature, threshold, below, above = tree
    for piece in _pieces(below, max(1, entries // 2)):
        yield feature, threshold, piece, 0.0
    for piece in _pieces(above, max(1, entries // 2)):
        yield feature, threshold, 0.0, piece


def _filled(tree: Tree, cuts: Mapping[str, list[float]]) -> np.ndarray:
    """The tree's value for every combination of ranges, with an axis for each feature of `cuts`."""
    if isinstance(tree, float):
        return np.full([1] * len(cuts), tree)
    feature, threshold, below, above = tree
    shape = [len(c) + 1 if f == feature else 1 for f, c in cuts.items()]
    up_to = np.arange(max(shape)) <= bisect_left(cuts[feature], threshold)
    return np.where(up_to.reshape(shape), _filled(below, cuts), _filled(above, cuts))


def summed_tables(model: TreeModel, whole: int = WHOLE_MODEL, part: int = PART_OF_MODEL) -> list[tuple[dict[str, list[float]], np.ndarray]]:
    """Tables whose entries for a row add up to its margin: (sorted thresholds by feature, entries)."""
    trees = [_tree(weight, nodes) for _, (weight, nodes) in sorted(model.trees.items())]
    entries = whole if _entries(reduce(_merged, map(_cuts, trees), {})) <= whole else part
    groups: list[tuple[Cuts, list[Tree]]] = []
    for tree in trees:
        for piece in _pieces(tree, entries):
            own = _cuts(piece)
            fits = [(_entries(_merged(cuts, own)), i) for i, (cuts, _) in enumerate(groups)]
            size, best = min(fits, default=(entries + 1, 0))
            if size > entries:
                groups.append((own, [piece]))
            else:
                groups[best] = _merged(groups[best][0], own), [*groups[best][1], piece]
    tables = []
    for cuts, pieces in groups:
        ordered = {f: sorted(cuts[f]) for f in sorted(cuts)}
        total = np.zeros([len(c) + 1 for c in ordered.values()])
        for piece in pieces:
            total = total + _filled(piece, ordered)
        tables.append((ordered, total))
    return tables


def margin_expr(model: TreeModel) -> Column:
    """The margin: the weighted sum of the leaves that a row reaches.

    It is null for a row that lacks a feature which the trees test, and for a model without trees. The tables' entries are
    scalar subqueries: tasks get them as values, and plans don't spell them out.
    """
    spark = SparkSession.active()

    def entry(cuts: Mapping[str, list[float]], values: np.ndarray) -> Column:
        place = "0"
        for feature, thresholds in cuts.items():
            name = "`" + feature.replace("`", "``") + "`"
            below = " + ".join(f"CAST({name} > {t!r}D AS INT)" for t in thresholds)
            place = f"({place}) * {len(thresholds) + 1} + {below}"
        entries = spark.createDataFrame([(values.ravel().tolist(),)], "entries array<double>")
        return F.get(entries.scalar(), F.expr(place))

    if not model.trees:
        return F.lit(None).cast("double")
    return reduce(add, (entry(*table) for table in summed_tables(model)))


def risk_score_expr(model: TreeModel) -> Column:
    """Probability of delay: 1 / (1 + exp(-margin))."""
    return sigmoid(margin_expr(model))


def score_by_artifact(models: Iterable[TreeModel], artifact: Column) -> Column:
    """Probability of delay under the model that `artifact` names in each row; null if it isn't one of `models`."""
    score = F.lit(None).cast("double")
    for model in models:
        score = F.when(artifact == model.artifact_uri, risk_score_expr(model)).otherwise(score)
    return score


def predicted_class(score: Column) -> Column:
    """The more probable class; a tie at 0.5 goes to late (1)."""
    return (score >= F.lit(0.5)).cast("int")


def confidence(score: Column) -> Column:
    """Probability of the predicted class: max(p, 1 - p)."""
    return F.greatest(score, F.lit(1.0) - score)


def score(df: DataFrame, model: TreeModel, version_override: str | None = None) -> DataFrame:
    """Append risk_score, delay_risk, confidence and model_version to rows holding the features.

    A model without trees scores no rows: the result is empty.
    """
    if not model.trees:
        df = df.where(F.lit(False))
    needed = {n.feature for _, nodes in model.trees.values() for n in nodes.values() if n.feature}
    absent = sorted(needed - set(df.columns))
    if absent:
        raise ValueError(f"input lacks model features {absent}")
    return (
        df.withColumn("risk_score", risk_score_expr(model))
        .withColumn("delay_risk", predicted_class(F.col("risk_score")))
        .withColumn("confidence", confidence(F.col("risk_score")))
        .withColumn("model_version", F.lit(model.served_version(version_override)))
    )


def feature_vector(model: TreeModel) -> Column:
    """The model's features, in its own order, as an array of doubles."""
    return F.array(*[F.col(f).cast("double") for f in model.resolved_features])
