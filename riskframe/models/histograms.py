"""Distributed, level-wise training of Gini trees on large datasets using class count histograms.

Each column is binned, so a cached row takes about one byte per column. For every level, each task
counts its rows by tree, open node (a leaf that may still be split), feature, bin and class. The
histograms are shuffled by tree and summed, and the driver collects only each node's best split.

Bootstrap weights are derived from the row hash and node assignments from the current trees, so no
state is cached per row and tree. All sums are integers, so the trees do not depend on partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import ceil, exp, factorial, prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.routing import BitRouter
from riskframe.sources.shipping import ship_library

BINS = 32
LEAF = -1

# ``left`` is the index of the child for bins <= ``cut``. The right child is at ``left + 1``.
NODE = np.dtype(
    [(name, "i8") for name in ("feature", "cut", "left", "negatives", "positives")]
)

_MAX_CELLS_PER_TASK = 16_000_000
_FEWEST_ROWS_PER_TASK = 50_000

# Poisson(1) lookup table: maps a random index to the number of times a row is sampled.
_BOOTSTRAP_BITS = 12
_POISSON_CDF = np.cumsum([exp(-1) / factorial(count) for count in range(12)])
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**_BOOTSTRAP_BITS) + 0.5) / 2**_BOOTSTRAP_BITS
)
_FIRST_IN_BAG_INDEX = int(np.count_nonzero(_BOOTSTRAP_COUNTS == 0))

# Positive weights are shifted above a block's negative total, so one exact sum holds both counts.
_CLASS_BITS = 26
_WEIGHTS = np.concatenate([_BOOTSTRAP_COUNTS, _BOOTSTRAP_COUNTS << _CLASS_BITS]).astype(
    float
)

# Columns share a joint histogram if it fits in CPU cache and is small relative to the row count.
_MAX_JOINT_BINS = 2**13
_MIN_JOINT_ROWS = 2000
_ONES = np.ones(_MAX_JOINT_BINS)

_BLOCK_COLUMNS = ["hashes", "labels", "bins"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Binning:
    """Bin edges of each numeric column and cardinality of each categorical column.

    The features are the numeric columns followed by one 0/1 indicator per category.
    """

    numeric: tuple[np.ndarray, ...]
    categories: tuple[int, ...] = ()

    @cached_property
    def edges(self) -> list[np.ndarray]:
        """Bin edges of each feature."""
        return [*self.numeric, *[np.array([0.5])] * sum(self.categories)]

    @cached_property
    def used_bins(self) -> np.ndarray:
        """Boolean mask of shape (features, ``BINS``) marking the bins each feature uses."""
        return (
            np.arange(BINS) <= np.array([len(edges) for edges in self.edges])[:, None]
        )

    @cached_property
    def columns(self) -> np.ndarray:
        """Source column index of each feature."""
        features_per_column = [*[1] * len(self.numeric), *self.categories]
        return np.arange(len(features_per_column)).repeat(features_per_column)

    @cached_property
    def slots(self) -> np.ndarray:
        """Category index of each indicator feature, or 0 for a numeric feature."""
        return np.arange(len(self.columns)) - np.searchsorted(
            self.columns, self.columns
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """Number of bins per column. Unknown categories go in the last bin."""
        return np.array([*map(len, self.numeric), *self.categories]) + 1

    @cached_property
    def bin_type(self) -> np.dtype:
        """Smallest dtype that can hold any bin index."""
        return np.min_scalar_type(self.sizes.max())

    @cached_property
    def width(self) -> int:
        """Number of cells a task stores per row: one per column, plus one bit per indicator."""
        return len(self.sizes) + ceil(sum(self.categories) / 8)


@dataclass(frozen=True)
class Tree:
    """Training state of a decision tree.

    ``nodes`` lists parents before children, ``open`` indexes the leaves that may still be split,
    and ``candidates`` holds the candidate split features of each open leaf.
    """

    salt: np.uint32
    nodes: np.ndarray
    open: np.ndarray
    candidates: np.ndarray | None = None

    def lots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each row's pseudorandom index into the bootstrap count table for this tree."""
        return (hashes * self.salt) >> (32 - _BOOTSTRAP_BITS)


def num_histogram_tasks(spark: SparkSession, row_count: int, width: int) -> int:
    """Return the number of tasks for histogram training.

    Small tasks are avoided because each sends full-size histograms regardless of its row count.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = ceil(row_count / _max_rows_per_task(width))
    full_wave_tasks = cores * ceil(min_tasks / cores)
    return max(min(full_wave_tasks, row_count // _FEWEST_ROWS_PER_TASK), min_tasks, 1)


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints that split ``values`` into roughly equal-frequency bins.

    If there are at most ``BINS`` distinct values, each gets its own bin.
    """
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= BINS:
        return midpoints
    midranks = (np.cumsum(counts) - counts / 2)[1:]
    steps = np.arange(1, BINS)
    quantile_indices = np.searchsorted(
        midranks, steps * len(values) / BINS, side="right"
    )
    # Shift duplicate edges caused by a frequent value to the following distinct values.
    edge_indices = np.maximum.accumulate(quantile_indices - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def grow_trees(
    train_df: DataFrame,
    binning: Binning,
    trees: int,
    seed: int,
    min_leaf_rows: int,
    max_depth: int,
    features_per_split: int | None = None,
    tasks: int | None = None,
) -> list[Tree]:
    """Fit each tree on a bootstrap sample of ``train_df``, using ``tasks`` partitions if given.

    The columns must be, in order: the row hash, the 0/1 label, the numeric columns, and the
    category index of each categorical column. ``features_per_split`` defaults to the square root
    of the number of features.
    """
    sc = train_df.sparkSession.sparkContext
    num_features = len(binning.edges)
    ship_library(train_df.sparkSession)
    rng = np.random.default_rng(seed % 2**64)
    num_candidates = features_per_split or ceil(sqrt(num_features))
    salts = rng.integers(2**32, size=trees, dtype=np.uint32) | 1
    forest = [
        Tree(salt, _make_leaves(np.zeros((1, 2))), np.zeros(1, int)) for salt in salts
    ]

    blocks_df = _build_binned_blocks(train_df, binning, tasks).persist()
    try:
        for depth in range(max_depth):
            active_trees = {}
            for tree_id, tree in enumerate(forest):
                if len(tree.open):
                    order = rng.random((len(tree.open), num_features)).argsort(axis=1)
                    active_trees[tree_id] = replace(
                        tree, candidates=order[:, :num_candidates].copy()
                    )
            if not active_trees:
                break
            broadcast_trees = sc.broadcast(active_trees)
            find_splits = partial(
                _find_best_splits, broadcast_trees, binning.used_bins, min_leaf_rows
            )
            build_histograms = partial(
                _build_histograms, broadcast_trees, binning, depth
            )
            best_splits = (
                blocks_df.mapInArrow(build_histograms, "tree int, counts binary")
                .repartition(min(trees, sc.defaultParallelism), "tree")
                .mapInArrow(find_splits, "tree int, splits binary")
                .collect()
            )
            broadcast_trees.destroy()
            for tree_id, splits in best_splits:
                forest[tree_id] = _apply_splits(
                    forest[tree_id], np.frombuffer(splits, "i8").reshape(-1, 6)
                )
    finally:
        blocks_df.unpersist()
    return forest


def _max_rows_per_task(width: int) -> int:
    return ceil(_MAX_CELLS_PER_TASK / max(width, BINS))


def _build_binned_blocks(
    train_df: DataFrame, binning: Binning, tasks: int | None
) -> DataFrame:
    """Bin and pack rows before repartitioning, so only about one byte per column is shuffled.

    A row's target partition depends only on its hash, so a lost block is recomputed from the same
    rows.
    """
    block_schema = ", ".join(f"{name} binary" for name in _BLOCK_COLUMNS)
    partition_keys = (
        _find_partition_keys(train_df.sparkSession, tasks) if tasks else [0]
    )
    packed_df = train_df.mapInArrow(
        partial(_pack_blocks, binning, partition_keys), f"{block_schema}, address long"
    )
    partitioned_df = packed_df.repartition(tasks, "address") if tasks else packed_df
    return partitioned_df.mapInArrow(partial(_merge_blocks, binning), block_schema)


def _find_partition_keys(spark: SparkSession, tasks: int) -> list[int]:
    """Find integer keys that each hash to a different partition.

    Consecutive integers would collide and leave about a third of the partitions empty.
    """
    keys_df = spark.range(32 * tasks, numPartitions=1)
    return sorted(
        row[1] for row in keys_df.groupBy(F.pmod(F.hash("id"), tasks)).min().collect()
    )


def _pack_blocks(binning: Binning, addresses: list[int], batches: Batches) -> Batches:
    """Bin each batch and pack it into one columnar block per partition key in ``addresses``."""
    for batch in batches:
        hashes, labels, *columns = (
            col.to_numpy(zero_copy_only=False) for col in batch.columns
        )
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("A label is neither 0 nor 1")
        if any(np.isnan(values).any() for values in columns):
            raise ValueError("A feature is null or NaN")
        columns[: len(binning.numeric)] = list(
            map(np.searchsorted, binning.numeric, columns)
        )
        arrays = (
            hashes.astype("u4"),
            labels.astype("u1"),
            np.array(columns).astype(binning.bin_type),
        )
        buckets = (hashes >> 32) % len(addresses)
        for bucket in np.unique(buckets):
            row_indices = np.flatnonzero(buckets == bucket)
            block = _block([[array.take(row_indices, axis=-1) for array in arrays]])
            yield block.append_column(
                "address", pa.array([addresses[bucket]], pa.int64())
            )


def _merge_blocks(binning: Binning, batches: Batches) -> Batches:
    """Merge a partition's small blocks, starting a new block whenever the row limit is exceeded."""
    chunks, row_count = [], 0
    for chunk in _unpack_blocks(binning, batches):
        chunks.append(chunk)
        row_count += len(chunk[0])
        if row_count > 2 * _max_rows_per_task(binning.width):
            yield _block(chunks)
            chunks, row_count = [], 0
    if row_count:
        yield _block(chunks)


def _block(chunks: list) -> pa.RecordBatch:
    columns = [[np.concatenate(arrays, axis=-1).tobytes()] for arrays in zip(*chunks)]
    return pa.record_batch(columns, _BLOCK_COLUMNS)


def _unpack_blocks(
    binning: Binning, batches: Batches
) -> Iterator[tuple[np.ndarray, ...]]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        hashes = np.frombuffer(block["hashes"], "u4")
        bins = np.frombuffer(block["bins"], binning.bin_type).reshape(-1, len(hashes))
        yield hashes, np.frombuffer(block["labels"], "u1"), bins


def _build_histograms(
    shared: Broadcast, binning: Binning, depth: int, batches: Batches
) -> Batches:
    """Count in-bag rows by open node, candidate feature, bin and class, for each block and tree."""
    for hashes, labels, bins in _unpack_blocks(binning, batches):
        class_offsets = labels.astype("u4") << _BOOTSTRAP_BITS
        router = _Router(binning, bins, depth)
        for tree_id, tree in shared.value.items():
            bootstrap_idx = tree.lots(hashes)
            rows, starts, ends = router.by_node(
                tree, bootstrap_idx >= _FIRST_IN_BAG_INDEX
            )
            weights = _WEIGHTS.take(
                (bootstrap_idx | class_offsets).take(rows, mode="clip"), mode="clip"
            )
            nodes = [
                (rows[a:b], weights[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
            yield _to_record_batch(
                tree_id, "counts", _class_counts(binning, bins, nodes, tree.candidates)
            )


class _Router:
    """Assigns a block's rows to tree nodes using a precomputed bitmap for every possible split."""

    def __init__(self, binning: Binning, bins: np.ndarray, depth: int) -> None:
        numeric = zip(bins, binning.numeric)
        categorical = zip(bins[len(binning.numeric) :], binning.categories)
        split_bitmaps = np.array(
            [
                np.packbits(values > cut)
                for values, edges in numeric
                for cut in range(len(edges))
            ]
            + [
                np.packbits(values == index)
                for values, size in categorical
                for index in range(size)
            ]
            + [np.packbits(np.zeros(bins.shape[1], bool))]
        )
        self.router = BitRouter(split_bitmaps, bins.shape[1], depth)
        self.depth = depth
        self.first_outcome = np.cumsum([0, *map(len, binning.edges)])

    def by_node(self, tree: Tree, in_bag: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return in-bag row indices sorted by node, and each open node's start and end offsets."""
        node_ids, splits = np.zeros(1, int), []
        for _ in range(self.depth):
            nodes = tree.nodes[node_ids]
            is_leaf = nodes["left"] == LEAF
            split_indices = self.first_outcome[nodes["feature"]] + nodes["cut"]
            splits.append(np.where(is_leaf, -1, split_indices))
            node_ids = np.where(is_leaf, node_ids, nodes["left"] + [[0], [1]]).ravel()
        paths = self.router.paths(splits)
        paths += 1
        paths *= in_bag
        order = paths.argsort(kind="stable")
        num_out_of_bag = len(in_bag) - np.count_nonzero(in_bag)
        node_paths = np.zeros(len(tree.nodes), paths.dtype)
        node_paths[node_ids] = np.arange(len(node_ids)) + 1
        bounds = (
            paths.searchsorted(node_paths[tree.open], side, order)
            for side in ("left", "right")
        )
        return order[num_out_of_bag:], *(offsets - num_out_of_bag for offsets in bounds)


def _class_counts(
    binning: Binning, bins: np.ndarray, nodes: list[tuple], candidates: np.ndarray
) -> np.ndarray:
    """Return weighted negative and positive counts per node, candidate feature and bin.

    A categorical column is aggregated once per node and reused for all of its indicators.
    """
    pair_keys = np.arange(len(nodes))[:, None] * len(bins) + binning.columns[candidates]
    pairs = np.unique(pair_keys)
    pair_ids, (node_ids, column_ids) = pairs.searchsorted(pair_keys), np.divmod(
        pairs, len(bins)
    )
    sizes = binning.sizes[column_ids]
    columns = list(bins)
    histograms = []
    columns_by_node = [[] for _ in nodes]
    # A deep node's rows are scattered in memory, so iterate by column for CPU cache locality.
    for column, node, size in sorted(
        zip(column_ids.tolist(), node_ids.tolist(), sizes.tolist())
    ):
        columns_by_node[node].append(
            (columns[column].take(nodes[node][0], mode="clip"), size)
        )
    for node_columns, (_, weights) in zip(columns_by_node, nodes):
        histograms += _weights_by_bin(node_columns, weights)
    sums = np.concatenate(histograms).astype("i8")
    starts = sizes.cumsum() - sizes

    offsets = starts[pair_ids] + binning.slots[candidates]
    counts = sums.take(offsets[..., None] + np.arange(BINS), mode="clip")
    is_indicator = candidates >= len(binning.numeric)
    ones = sums[offsets[is_indicator]]
    totals = np.add.reduceat(sums, starts)[pair_ids[is_indicator]]
    counts[is_indicator, 0], counts[is_indicator, 1] = totals - ones, ones
    packed = counts[binning.used_bins[candidates]]
    return np.column_stack(
        [packed & (2**_CLASS_BITS - 1), packed >> _CLASS_BITS]
    ).astype("u4")


def _weights_by_bin(columns: list[tuple], weights: np.ndarray) -> list:
    """Sum ``weights`` by bin for each of a node's columns, given as (bin indices, bin count) pairs.

    Accumulation is the bottleneck, so large nodes build one joint histogram for several columns
    and marginalize it to get each column's sums.
    """
    if len(weights) < _MIN_JOINT_ROWS:
        return [np.bincount(bins, weights, size) for bins, size in columns]
    max_bins = min(len(weights) // 2, _MAX_JOINT_BINS)
    sizes, groups = [size for _, size in columns], []
    for col_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        eligible_groups = [
            group
            for group in groups
            if prod(group.values()) * sizes[col_idx] <= max_bins
        ]
        if eligible_groups:
            eligible_groups[0][col_idx] = sizes[col_idx]
        else:
            groups.append({col_idx: sizes[col_idx]})
    sums = [None] * len(columns)
    for group in groups:
        first, *rest = group
        joint_bins = columns[first][0]
        for col_idx in rest:
            joint_bins = joint_bins.astype("u2", copy=False)
            joint_bins *= sizes[col_idx]
            joint_bins += columns[col_idx][0]
        hist = np.bincount(joint_bins, weights, prod(group.values()))
        *outer, last = group
        for col_idx in outer:
            hist = hist.reshape(sizes[col_idx], -1)
            sums[col_idx], hist = hist.dot(_ONES[: hist.shape[1]]), _ONES[
                : len(hist)
            ].dot(hist)
        sums[last] = hist
    return sums


def _find_best_splits(
    shared: Broadcast, used_bins: np.ndarray, min_leaf_rows: int, batches: Batches
) -> Batches:
    """Merge each tree's histograms and find the best split of every open node.

    A split consists of the feature (or ``LEAF``), the threshold bin and each child's class counts.
    """
    histograms = {}
    for batch in batches:
        for tree_id, counts in zip(batch["tree"].to_pylist(), batch["counts"]):
            histograms[tree_id] = histograms.get(tree_id, 0) + np.frombuffer(
                counts.as_py(), "u4"
            ).astype("i8")
    for tree_id, histogram in histograms.items():
        candidates = shared.value[tree_id].candidates
        counts = np.zeros((*candidates.shape, BINS, 2), "i8")
        counts[used_bins[candidates]] = histogram.reshape(-1, 2)
        left = counts.cumsum(axis=2).reshape(len(candidates), -1, 2)
        right = left[:, -1:] - left
        left_rows, right_rows = (side[..., 0] + side[..., 1] for side in (left, right))
        rate_diff = left[..., 1] / np.maximum(left_rows, 1) - right[
            ..., 1
        ] / np.maximum(right_rows, 1)
        # Within a node, this is proportional to the decrease in Gini impurity.
        gain = rate_diff**2 * left_rows * right_rows
        gain[np.minimum(left_rows, right_rows) < min_leaf_rows] = 0
        nodes = np.arange(len(gain))
        best = gain.argmax(axis=1)
        feature = np.where(gain[nodes, best] > 0, candidates[nodes, best // BINS], LEAF)
        splits = np.column_stack(
            [feature, best % BINS, left[nodes, best], right[nodes, best]]
        )
        yield _to_record_batch(tree_id, "splits", splits)


def _apply_splits(tree: Tree, splits: np.ndarray) -> Tree:
    """Return the tree extended by one level. New leaves are open if they contain both classes."""
    nodes = tree.nodes.copy()
    nodes[tree.open] = _make_leaves(splits[:, 2:4] + splits[:, 4:])
    is_split = splits[:, 0] != LEAF
    parents = tree.open[is_split]
    splits = splits[is_split]
    nodes["feature"][parents], nodes["cut"][parents] = splits[:, 0], splits[:, 1]
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))
    class_counts = splits[:, 2:].reshape(-1, 2)
    impure_leaves = len(nodes) + np.flatnonzero(class_counts.all(axis=1))
    return Tree(
        tree.salt, np.concatenate([nodes, _make_leaves(class_counts)]), impure_leaves
    )


def _make_leaves(class_counts: np.ndarray) -> np.ndarray:
    leaves = np.full(len(class_counts), LEAF, NODE)
    leaves["negatives"], leaves["positives"] = class_counts.T
    return leaves


def _to_record_batch(tree_id: int, name: str, array: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": pa.array([tree_id], pa.int32()), name: [array.tobytes()]}
    )
