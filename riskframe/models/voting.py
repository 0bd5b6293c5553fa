"""Vectorised batch inference for saved trees.

MLlib evaluates every tree for one row before moving to the next, so nearly every node visit is a
CPU cache miss. Here a task evaluates each distinct split of a subforest once per batch, then routes
the batch through one tree at a time, using one bit per row. Comparisons and summation order match
MLlib, so the risk scores are bit-for-bit identical.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskframe.models.routing import BitRouter

_STORED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>
"""

# Sized so that the CPU cache holds all split outcomes for a scoring batch, or the features for a
# traversal batch.
_SCORING_BATCH_ROWS = 10_000
_TRAVERSAL_BATCH_ROWS = 2500

# Deeper trees have so many nodes that per-row traversal is faster than bit routing.
_ROUTED_MAX_DEPTH = 10


class FlatTree(NamedTuple):
    """A tree as node-indexed arrays. Each node has two ``children``; a leaf points to itself."""

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``feature_matrix``."""
        row_offsets = np.arange(0, feature_matrix.size, feature_matrix.shape[1])
        nodes = np.zeros(len(feature_matrix), np.intp)
        for _ in range(self.depth):
            feature_values = feature_matrix.take(
                row_offsets + self.features.take(nodes, mode="clip"), mode="clip"
            )
            goes_right = feature_values > self.thresholds.take(nodes, mode="clip")
            nodes = self.children.take(nodes + nodes + goes_right, mode="clip")
        return self.values.take(nodes, mode="clip")

    def levels(self) -> list[np.ndarray]:
        """Return the node reached by each left/right path, level by level from the root."""
        levels = [np.zeros(1, np.intp)]
        for _ in range(self.depth):
            levels.append(self.children[2 * levels[-1] + [[0], [1]]].ravel())
        return levels


class FlatSubforest:
    """Trees trained on the same bins, so their nodes share a few hundred distinct splits."""

    def __init__(self, trees: Sequence[FlatTree]) -> None:
        self.trees = trees
        self.depth = max(tree.depth for tree in trees)
        splits = np.vstack(
            [np.column_stack([tree.features, tree.thresholds]) for tree in trees]
        )
        unique_splits, split_ids = np.unique(splits, axis=0, return_inverse=True)
        features, feature_offsets = np.unique(
            unique_splits[:, 0].astype(int), return_index=True
        )
        self.thresholds = dict(
            zip(features, np.split(unique_splits[:, 1:], feature_offsets[1:]))
        )
        self.routes = []
        if self.depth <= _ROUTED_MAX_DEPTH:
            tree_ends = np.cumsum([len(tree.values) for tree in trees])
            for tree, node_split_ids in zip(
                trees, np.split(split_ids.ravel(), tree_ends)
            ):
                *levels, leaves = tree.levels()
                self.routes.append(
                    ([node_split_ids[nodes] for nodes in levels], tree.values[leaves])
                )

    def __len__(self) -> int:
        return len(self.trees)

    def total(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the sum of the tree predictions for each row of ``feature_matrix``."""
        if not self.routes:
            batches = np.split(
                feature_matrix,
                range(
                    _TRAVERSAL_BATCH_ROWS, len(feature_matrix), _TRAVERSAL_BATCH_ROWS
                ),
            )
            return np.hstack(
                [sum(tree.predict(batch) for tree in self.trees) for batch in batches]
            )
        split_masks = (
            feature_matrix[:, feature].copy() > thresholds
            for feature, thresholds in self.thresholds.items()
        )
        packed_masks = np.vstack([np.packbits(mask, axis=1) for mask in split_masks])
        router = BitRouter(packed_masks, len(feature_matrix), self.depth)
        return sum(
            values.take(router.paths(splits), mode="clip")
            for splits, values in self.routes
        )


def read_trees(spark: SparkSession, grove_path: str) -> FlatSubforest:
    """Load the trees of a saved MLlib regression forest with numeric features, ordered by ID."""
    model_df = spark.read.schema(_STORED_NODE_SCHEMA).parquet(f"{grove_path}/data")
    nodes_df = model_df.select("treeID", "nodeData.*").select(
        "treeID",
        "id",
        F.greatest("split.featureIndex", F.lit(0)).cast("long"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)),
        "leftChild",
        "rightChild",
        "prediction",
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    tree_ids, *columns = (column.to_numpy() for column in sorted_nodes.columns)
    tree_offsets = np.flatnonzero(np.diff(tree_ids)) + 1
    return FlatSubforest(
        list(
            map(
                _build_flat_tree,
                *(np.split(column, tree_offsets) for column in columns),
            )
        )
    )


def mean_tree_prediction(subforests: Broadcast, features: Column) -> Column:
    """Return the mean prediction of all trees in ``subforests`` for a feature array column."""

    @F.arrow_udf("double")
    def predict_udf(feature_arrays: pa.Array) -> pa.Array:
        predictions = np.empty(len(feature_arrays))
        for start in range(0, len(feature_arrays), _SCORING_BATCH_ROWS):
            batch = feature_arrays.slice(start, _SCORING_BATCH_ROWS)
            feature_matrix = batch.flatten().to_numpy().reshape(len(batch), -1)
            predictions[start : start + len(batch)] = _predict_mean(
                subforests.value, feature_matrix
            )
        return pa.array(predictions)

    return predict_udf(features)


def _predict_mean(
    subforests: Sequence[FlatSubforest], feature_matrix: np.ndarray
) -> np.ndarray:
    means = (
        subforest.total(feature_matrix) / len(subforest) for subforest in subforests
    )
    return sum(
        mean * len(subforest) for mean, subforest in zip(means, subforests)
    ) / sum(map(len, subforests))


def _build_flat_tree(*columns: np.ndarray) -> FlatTree:
    node_ids, features, thresholds, left, right, values = columns
    children = np.where(left < 0, node_ids, [left, right]).T.astype(np.intp)
    depth, level = 0, node_ids[:1]
    while len(level := children[level[left[level] >= 0]].ravel()):
        depth += 1
    return FlatTree(features, thresholds, children.ravel(), values, depth)
