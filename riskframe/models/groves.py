"""A random forest that is trained, saved and scored as several MLlib subforests (``groves``).

The trees of a forest are independent, so subforests with different seeds combine into one forest.
MLlib caches a bootstrap weight and a node ID per row and tree, and leaves the cluster idle after
every level. On small datasets the subforests train concurrently to fill that idle time. On large
ones maintaining the cache would dominate, so :mod:`riskframe.models.histograms` trains the trees
and MLlib only persists them. :mod:`riskframe.models.voting` scores with a saved forest.

The trees are Gini classification trees, trained with MLlib's regressor on the 0/1 label. The
variance of such a label is half its Gini impurity, so splits and importances are the same, and a
leaf's mean is its positive rate. MLlib's classifier would prune sibling leaves that predict the
same class. That loses the differences between low risk scores, where the express approval cutoff
lies, and reduces every tree to its root if no leaf has a positive majority.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, sqrt
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.histograms import BINS, LEAF, Tree
from riskframe.models.voting import mean_tree_prediction, read_trees
from riskframe.session import run_concurrently
from riskframe.sources.files import Location
from riskframe.sources.scratch import new_scratch_path
from riskframe.sources.shipping import ship_library

FEATURES = "features"
TREES_PER_GROVE = 75

# MLlib adds the partition index to the seed, so subforest seeds must be far apart.
_SEED_STEP = 1_000_000_007
_TASK_OVERHEAD_IN_ROWS = 400
_MAX_ROWS_PER_TASK = 100_000
_TASKS_PER_CORE = 2.5


def subforest_sizes(trees: int) -> list[int]:
    """Return the number of trees in each subforest. Sizes differ by at most one."""
    num_subforests = ceil(trees / TREES_PER_GROVE)
    return [(trees + index) // num_subforests for index in range(num_subforests)]


def num_training_tasks(row_count: int, trees: int) -> int:
    """Return the number of tasks per subforest.

    Partitioning affects the fitted model, so this must not depend on cluster size. Each task sends
    one histogram per open node regardless of its row count, so the optimal task count grows with
    the square root of ``row_count``. Rows per task are capped to limit cache size.
    """
    optimal_tasks = sqrt(row_count / _TASK_OVERHEAD_IN_ROWS) / len(
        subforest_sizes(trees)
    )
    return ceil(max(optimal_tasks, row_count / _MAX_ROWS_PER_TASK, 1))


def fits_at_once(spark: SparkSession, tasks_per_fit: int) -> int:
    """Return the number of concurrent fits needed to keep every core busy.

    Running more would waste memory, since each fit caches its training data.
    """
    return ceil(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism / tasks_per_fit)


def dense_features() -> Column:
    """Convert ``features`` to a dense vector to speed up MLlib's thousands of lookups per row."""
    return array_to_vector(vector_to_array(F.col(FEATURES))).alias(FEATURES)


@dataclass(frozen=True)
class Forest:
    """An ensemble of fitted subforests in which every tree has equal weight.

    A forest loaded from files also broadcasts its trees as arrays in ``flat_groves``.
    """

    groves: tuple[RandomForestRegressionModel, ...]
    flat_groves: Broadcast | None = None

    @classmethod
    def grow(
        cls,
        train_df: DataFrame,
        partitions: int,
        trees: int,
        seed: int,
        **params: object,
    ) -> "Forest":
        """Fit ``trees`` trees, each on a bootstrap sample of the full ``train_df``.

        ``partitions`` is the partition count of ``train_df``. ``params`` are passed to MLlib's
        ``RandomForestRegressor``.
        """
        spark = train_df.sparkSession
        estimators = [
            _SubforestEstimator(
                **params,
                numTrees=size,
                seed=seed + index * _SEED_STEP,
                predictionCol=f"_grove{index}",
                impurity="variance",
                cacheNodeIds=True,
            )
            for index, size in enumerate(subforest_sizes(trees))
        ]
        train_df.persist()
        try:
            fit_fns = [partial(estimator.fit, train_df) for estimator in estimators]
            return cls(
                tuple(run_concurrently(spark, fit_fns, fits_at_once(spark, partitions)))
            )
        finally:
            train_df.unpersist()

    @classmethod
    def of_trees(
        cls, spark: SparkSession, trees: Sequence[Tree], edges: Sequence[np.ndarray]
    ) -> "Forest":
        """Build a forest from histogram-trained trees and their bin ``edges`` via MLlib files."""
        path, start = new_scratch_path(spark, "trees"), 0
        for index, size in enumerate(subforest_sizes(len(trees))):
            _write_subforest(
                Location(spark, f"{path}/grove={index}"), trees[start:][:size], edges
            )
            start += size
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load the subforests written by :meth:`save`."""
        java_class = (
            spark._jvm.org.apache.spark.ml.regression.RandomForestRegressionModel
        )

        def load_subforest(index: int) -> _Grove:
            reader = java_class.read().session(spark._jsparkSession)
            return _Grove(reader.load(f"{path}/grove={index}")).setPredictionCol(
                f"_grove{index}"
            )

        indices = Location(spark, path).partition_values("grove")
        loaders = [partial(load_subforest, index) for index in indices]
        loaders += [
            partial(read_trees, spark, f"{path}/grove={index}") for index in indices
        ]
        results = run_concurrently(spark, loaders)
        subforests = results[: len(indices)]
        flat_subforests = results[len(indices) :]
        return cls(tuple(subforests), spark.sparkContext.broadcast(flat_subforests))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each subforest to a new directory in MLlib's native format."""
        writers = [
            partial(subforest.write().session(spark).save, f"{path}/grove={index}")
            for index, subforest in enumerate(self.groves)
        ]
        run_concurrently(spark, writers)

    @property
    def tree_count(self) -> int:
        """Total number of trees across all subforests."""
        return sum(subforest.getNumTrees for subforest in self.groves)

    @property
    def feature_count(self) -> int:
        """Length of the feature vector."""
        return self.groves[0].numFeatures

    def with_mean_prediction(self, df: DataFrame, name: str) -> DataFrame:
        """Add the column ``name`` with each row's prediction averaged over all trees."""
        if self.flat_groves:
            ship_library(df.sparkSession)
            mean = mean_tree_prediction(
                self.flat_groves, vector_to_array(F.col(FEATURES))
            )
            return df.select(*df.columns, mean.alias(name))
        dense_df = df.withColumn(FEATURES, dense_features())
        predictions_df = reduce(
            lambda acc, model: model.transform(acc), self.groves, dense_df
        )
        weighted_preds = (
            F.col(model.getPredictionCol()) * model.getNumTrees for model in self.groves
        )
        mean = reduce(add, weighted_preds) / self.tree_count
        return predictions_df.select(*df.columns, mean.alias(name))

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances, or zeros if no tree has a split."""
        sums = sum(
            model.featureImportances.toArray() * model.getNumTrees
            for model in self.groves
        )
        return (sums / (sums.sum() or 1)).tolist()


def _write_subforest(
    model_dir: Location, trees: Sequence[Tree], edges: Sequence[np.ndarray]
) -> None:
    def build_metadata_json(model_class: type, **params: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{model_class.__name__}",
            "timestamp": 0,
            "sparkVersion": model_dir.spark.version,
            "uid": model_class.__name__,
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
            "numFeatures": len(edges),
        }
        return json.dumps(metadata | params)

    thresholds = np.array([np.pad(bounds, (0, BINS - len(bounds))) for bounds in edges])
    tree_ids = np.arange(len(trees), dtype="i4")
    tables = {
        "treesMetadata": {
            "treeID": tree_ids,
            "metadata": [build_metadata_json(DecisionTreeRegressionModel)] * len(trees),
            "weights": np.ones(len(trees)),
        },
        "data": {
            "treeID": tree_ids.repeat([len(tree.nodes) for tree in trees]),
            "nodeData": pa.concat_arrays(
                [_node_data(tree.nodes, thresholds) for tree in trees]
            ),
        },
    }
    for name, columns in tables.items():
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table(columns), buffer)
        (model_dir / name / "part-00000.parquet").write_bytes(
            buffer.getvalue().to_pybytes()
        )
    subforest_metadata = build_metadata_json(
        RandomForestRegressionModel, numTrees=len(trees)
    )
    (model_dir / "metadata" / "part-00000").write_text(subforest_metadata)


def _node_data(nodes: np.ndarray, thresholds: np.ndarray) -> pa.StructArray:
    """Convert a tree's nodes to MLlib's ``NodeData`` format for a regression on the 0/1 label."""
    is_leaf = nodes["left"] == LEAF
    left = nodes["left"]
    positives = nodes["positives"]
    counts = nodes["negatives"] + positives
    risk = positives / np.maximum(counts, 1)
    squared_error = positives * (1 - risk)
    gain = (squared_error - squared_error[left] - squared_error[left + 1]) / np.maximum(
        counts, 1
    )
    split_values = thresholds[nodes["feature"], nodes["cut"]].tolist()
    split_fields = {
        "featureIndex": nodes["feature"].astype("i4"),
        "leftCategoriesOrThreshold": pa.array(
            [[] if leaf else [value] for leaf, value in zip(is_leaf, split_values)],
            pa.list_(pa.float64()),
        ),
        "numCategories": np.full(len(nodes), -1, "i4"),
    }
    node_fields = {
        "id": np.arange(len(nodes), dtype="i4"),
        "prediction": risk,
        "impurity": risk * (1 - risk),
        "impurityStats": np.column_stack([counts, positives, positives])
        .astype(float)
        .tolist(),
        "rawCount": counts,
        "gain": np.where(is_leaf, -1.0, gain),
        "leftChild": left.astype("i4"),
        "rightChild": np.where(is_leaf, LEAF, left + 1).astype("i4"),
        "split": pa.record_batch(split_fields).to_struct_array(),
    }
    return pa.record_batch(node_fields).to_struct_array()


class _Grove(RandomForestRegressionModel):
    """A model that fetches its trees lazily. PySpark's eager fetch adds seconds to every fit."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _SubforestEstimator(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _Grove:
        return _Grove(java_model)
