"""Stored tree models: the registry of artifacts and their node tables.

A model is loaded once per job on the driver: its nodes (a few thousand rows)
are read and summed into the tables of a Column expression. Spark ships that expression with every task, so scoring is a
projection inside whole-stage codegen with no join, no shuffle and no UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch import contract as C
from latewatch.functions.columns import is_finite
from latewatch.session import shared_dir
from latewatch.sources.tables import read_table, schema_of, table_path


class ModelNotFound(LookupError):
    """The requested artifact is not in the registry."""


class BrokenModel(ValueError):
    """The requested artifact has no trees, or some that don't lead every order to a score."""


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left_id: int | None
    right_id: int | None
    leaf_value: float | None


@dataclass
class TreeModel:
    """One artifact: its metadata and its weighted trees."""

    artifact_uri: str
    version: str | None
    features: list[str] | None
    has_metadata: bool
    trees: dict[int, tuple[float, dict[int, Node]]] = field(default_factory=dict)

    @property
    def resolved_features(self) -> list[str]:
        """Stored feature order, else the six contract fields in contract order."""
        return list(self.features) if self.features is not None else list(C.FIELDS)

    def served_version(self, override: str | None = None) -> str:
        """Override when given, else the stored version, else 'unknown'."""
        if override is not None:
            return override
        return self.version if self.version is not None else C.UNKNOWN_VERSION

    def broken_trees(self) -> list[int]:
        """Trees in which some path from the root doesn't end at a leaf with a finite value and weight."""

        def finite(x: float | None) -> bool:
            return x is not None and math.isfinite(x)

        def ends(weight: float | None, nodes: dict[int, Node], at: int | None, above: frozenset[int]) -> bool:
            node = nodes.get(at)
            if node is None or at in above:
                return False
            if node.leaf_value is not None:
                return finite(node.leaf_value) and finite(weight)
            if node.feature not in self.resolved_features or not finite(node.threshold):
                return False
            return all(ends(weight, nodes, child, above | {at}) for child in (node.left_id, node.right_id))

        return [tree for tree, (weight, nodes) in sorted(self.trees.items()) if not ends(weight, nodes, 0, frozenset())]

    def is_complete(self) -> bool:
        """True if the model has trees and none of them is broken."""
        return bool(self.trees) and not self.broken_trees()

    def missing_features(self, available=C.FIELDS) -> list[str]:
        """Model features that inputs carrying `available` lack, in model order."""
        return [f for f in self.resolved_features if f not in available]


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def read_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table with repeated rows removed (copies share artifact, tree and node)."""
    return read_table(spark, data_dir, "model_trees").dropDuplicates(["artifact_uri", "tree_id", "node_id"])


def publish_model(registry_row: DataFrame, nodes: DataFrame, models_dir: str) -> None:
    """Add a model to the registry and node tables in `models_dir`.

    Serving looks a model up in the registry, so the row goes there once all nodes are stored.
    """
    for name, rows in (("model_trees", nodes), ("model_registry", registry_row)):
        rows.select(schema_of(name).names).write.mode("append").parquet(table_path(models_dir, name))


def registered_artifacts(registry: DataFrame) -> list[str]:
    """Artifact ids of the registry (a small, fixed table of deployed models)."""
    return [r.artifact_uri for r in registry.select("artifact_uri").distinct().collect()]


def load_model(registry: DataFrame, trees: DataFrame, artifact_uri: str, *, required: bool = True) -> TreeModel | None:
    """Load one artifact's metadata and trees.

    A missing artifact raises `ModelNotFound` before any data is read, and one that can't
    score every order `BrokenModel`: no job writes missing scores. Unless it is `required`,
    None is returned instead (serving answers 503).
    """
    meta = registry.filter(F.col("artifact_uri") == artifact_uri).limit(2).collect()
    if not meta:
        if required:
            raise ModelNotFound(f"Model artifact not found: {artifact_uri}")
        return None
    r = meta[0]
    has_metadata = not (r.version is None and r.trained_at is None and r.features is None)
    nodes = trees.filter(F.col("artifact_uri") == artifact_uri)
    model = TreeModel(artifact_uri, r.version, list(r.features) if r.features is not None else None, has_metadata)
    for row in nodes.collect():
        weight, table = model.trees.setdefault(row.tree_id, (row.tree_weight, {}))
        table[row.node_id] = Node(row.feature, row.threshold, row.left_id, row.right_id, row.leaf_value)
    if model.is_complete():
        return model
    if required:
        raise BrokenModel(f"Model artifact {artifact_uri} has broken trees: {model.broken_trees() or 'none at all'}")
    return None


def load_all_models(registry: DataFrame, trees: DataFrame) -> list[TreeModel]:
    """Every registered artifact that isn't broken, in artifact order."""
    models = (load_model(registry, trees, uri, required=False) for uri in sorted(registered_artifacts(registry)))
    return [m for m in models if m is not None]


def broken_trees(registry: DataFrame, trees: DataFrame) -> DataFrame:
    """(artifact_uri, tree_id) of stored trees in which some path from the root doesn't end at a sound leaf.

    A leaf is sound if its value and weight are finite; a test needs a feature of its model, a
    finite threshold and both children. From the leaves up, each round marks the tests whose
    children are both marked. What stays unmarked, by a gap or a circle below it, leads nowhere.
    """
    shared_dir(trees.sparkSession)  # rounds are checkpointed there
    tree, at = ["artifact_uri", "tree_id"], ["artifact_uri", "tree_id", "node_id"]
    known = registry.select("artifact_uri", F.coalesce("features", F.array(*map(F.lit, C.FIELDS))).alias("_known"))
    leaf = F.col("leaf_value").isNotNull()
    sound = F.when(leaf, is_finite(F.col("leaf_value")) & is_finite(F.col("tree_weight"))).otherwise(
        is_finite(F.col("threshold")) & F.array_contains("_known", F.col("feature"))
    )
    nodes = trees.join(known, "artifact_uri").withColumn("_sound", F.coalesce(sound, F.lit(False)))
    nodes = nodes.select(*at, "left_id", "right_id", (leaf & F.col("_sound")).alias("ends"), (~leaf & F.col("_sound")).alias("_open")).checkpoint()
    marked, before = nodes.where("ends").count(), -1
    while marked != before:
        ended = nodes.where("ends").select(*at)
        left = ended.withColumnsRenamed({"node_id": "left_id"}).withColumn("_left", F.lit(True))
        right = ended.withColumnsRenamed({"node_id": "right_id"}).withColumn("_right", F.lit(True))
        joined = nodes.join(left, [*tree, "left_id"], "left").join(right, [*tree, "right_id"], "left")
        both = F.col("_open") & F.col("_left").isNotNull() & F.col("_right").isNotNull()
        nodes = joined.withColumn("ends", F.col("ends") | both).select(nodes.columns).checkpoint()
        marked, before = nodes.where("ends").count(), marked
    whole = nodes.where("node_id = 0 AND ends").select(*tree)
    return nodes.select(*tree).distinct().join(whole, tree, "left_anti")
