"""Gradient-boosted oblivious trees with calibrated probabilities.

All nodes on one level of an oblivious tree share the same split, so a leaf index is just the split
outcomes packed as bits. A task can therefore score its candidates with a few array operations
while their texts are still in memory, and redaction needs no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble storing a split feature and threshold per level, and log-odds per leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        y: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the trees with Newton steps on the logistic loss, using histogram-based splits."""
        bin_edges = np.array([_compute_bin_edges(column) for column in x.T])
        bins = np.column_stack(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
        )
        # Most features are sparse, so skip the lowest bin and derive it from the totals.
        rows, columns = np.nonzero(bins)
        flat_bins = columns * _BINS + bins[rows, columns]
        n_flat_bins = x.shape[1] * _BINS
        margins, splits, leaves = np.zeros(len(y)), [], []
        for _ in range(trees):
            p = _sigmoid(margins)
            residuals, hessians, leaf_ids = (
                y - p,
                p * (1 - p),
                np.zeros(len(y), np.int64),
            )
            for level in range(depth):
                hist_indices = leaf_ids[rows] * n_flat_bins + flat_bins
                child_sums = []
                for values in (residuals, hessians):
                    sums = np.bincount(hist_indices, values[rows], n_flat_bins << level)
                    right_sums = sums.reshape(1 << level, -1, _BINS)[..., :0:-1].cumsum(
                        2
                    )[..., ::-1]
                    totals = np.bincount(leaf_ids, values, 1 << level)[:, None, None]
                    child_sums.append(np.concatenate([right_sums, totals - right_sums]))
                gains = (child_sums[0] ** 2 / (child_sums[1] + 1)).sum(axis=0)
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                leaf_ids |= (bins[:, feature] > split_bin) << level
                splits.append((feature, bin_edges[feature, split_bin]))
            sums = [
                np.bincount(leaf_ids, values, 1 << depth)
                for values in (residuals, hessians)
            ]
            leaves.append(learning_rate * sums[0] / (sums[1] + 1))
            margins += leaves[-1][leaf_ids]
        features, thresholds = np.array(splits).T.reshape(2, trees, depth)
        return cls(features.astype(np.int64), thresholds, np.array(leaves))

    def calibrated(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows with Platt scaling (Platt, 1999)."""
        design = np.column_stack([self._margins(x), np.ones(len(y))])
        targets = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
        weights = np.zeros(2)
        for _ in range(30):
            p = _sigmoid(design @ weights)
            hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, design.T @ (targets - p))
        return replace(self, slope=weights[0], intercept=weights[1])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self._margins(x) + self.intercept)

    def _margins(self, x: np.ndarray) -> np.ndarray:
        leaf_ids = np.packbits(
            x[:, self.features] > self.cuts, axis=2, bitorder="little"
        )[..., 0]
        return self.leaves[np.arange(len(self.leaves)), leaf_ids].sum(axis=1)


def precision_threshold(p: np.ndarray, y: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``precision`` on held-out rows."""
    for threshold in np.arange(0.5, 1, 0.01):
        if y[p >= threshold].sum() >= precision * (p >= threshold).sum():
            return float(threshold)
    return 1.0


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges at midpoints between a feature's distinct values, evenly spaced by rank."""
    values = np.unique(column)
    midpoints = np.append((values[1:] + values[:-1]) / 2, np.inf)
    return midpoints[
        np.linspace(0, len(midpoints) - 1, _BINS - 1).round().astype(np.int64)
    ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
