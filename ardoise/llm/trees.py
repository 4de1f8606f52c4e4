"""Gradient-boosted trees and random forests for binary classification, stored as flat arrays for vectorized scoring."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

NUM_BINS = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """Flat node arrays for all trees. A row moves to `left`, or to `left + 1` if its `feature` exceeds `threshold`.

    Leaves point to themselves, so every row reaches a leaf of every tree after `depth` iterations.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def total(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return self.value[nodes].sum(axis=1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    num_trees: int = 40,
    max_depth: int = 4,
) -> TreeEnsemble:
    """Fit gradient-boosted trees with logistic loss. `total` returns the log-odds of label 1, or 0 if fit on no rows.

    `directions` sets each feature's monotonic constraint: 1 is non-decreasing, -1 non-increasing and 0 unconstrained.
    """
    grower = _TreeGrower(
        features, max_depth, np.array(directions), damping=1.0, scale=0.3
    )
    logits = np.zeros(len(labels))
    all_features = np.arange(features.shape[1])
    for _ in range(num_trees):
        probs = sigmoid(logits)
        logits += grower.add_tree(
            labels - probs, probs * (1 - probs), lambda: all_features
        )
    return grower.flattened()


def fit_random_forest(
    features: np.ndarray, labels: np.ndarray, num_trees: int = 50, max_depth: int = 14
) -> TreeEnsemble:
    """Fit a random forest. `total` returns the mean probability of label 1 across trees, or 0 if fit on no rows."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    grower = _TreeGrower(
        features, max_depth, np.zeros(num_features), damping=1e-9, scale=1 / num_trees
    )
    for _ in range(num_trees):
        weights = rng.poisson(1.0, len(labels)).astype(np.float64)
        grower.add_tree(
            weights * labels,
            weights,
            lambda: rng.permutation(num_features)[: 2 * math.isqrt(num_features)],
        )
    return grower.flattened()


class _TreeGrower:
    """Histogram-based tree builder. A node's value is its summed negative gradient over its summed Hessian, clipped."""

    def __init__(
        self,
        features: np.ndarray,
        max_depth: int,
        directions: np.ndarray,
        damping: float,
        scale: float,
    ):
        self._cuts = [_cuts(column) for column in features.T]
        self._bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._cuts, features.T)]
        ).astype(np.uint8)
        self._depth = max_depth
        self._directions = directions
        self._damping = damping
        self._scale = scale
        self._nodes: list[tuple | None] = []
        self._roots: list[int] = []

    def add_tree(
        self,
        neg_grad: np.ndarray,
        hess: np.ndarray,
        select_features: Callable[[], np.ndarray],
    ) -> np.ndarray:
        """Grow a tree, calling `select_features` for each split's candidates, and return each row's fitted value."""
        fitted = np.zeros(len(neg_grad))
        root = len(self._nodes)
        self._roots.append(root)
        self._nodes.append(None)
        stack = [(root, np.flatnonzero(hess), self._depth, (-np.inf, np.inf))]
        while stack:
            node, rows, levels, bounds = stack.pop()
            split = (
                levels
                and len(rows) > 1
                and self._best_split(
                    rows, neg_grad[rows], hess[rows], select_features(), bounds
                )
            )
            if not split:
                value = (
                    self._scale
                    * self._value(neg_grad[rows].sum(), hess[rows].sum(), bounds)[0]
                )
                self._nodes[node], fitted[rows] = (0, np.inf, node, value), value
                continue
            (feature, split_bin, midpoint), left = split, len(self._nodes)
            self._nodes[node] = (feature, self._cuts[feature][split_bin], left, 0.0)
            self._nodes += [None, None]
            # A monotonic constraint bounds one subtree's leaves below the midpoint and the other's above it.
            below = (bounds[0], midpoint)
            above = (midpoint, bounds[1])
            child_bounds = {1: (below, above), -1: (above, below), 0: (bounds, bounds)}[
                self._directions[feature]
            ]
            goes_right = self._bins[rows, feature] > split_bin
            stack += [
                (left + side, rows[goes_right == side], levels - 1, child_bounds[side])
                for side in (0, 1)
            ]
        return fitted

    def flattened(self) -> TreeEnsemble:
        return TreeEnsemble(
            *map(np.array, zip(*self._nodes)), np.array(self._roots), self._depth
        )

    def _value(self, neg_grad, hess, bounds: tuple) -> tuple:
        """Return the optimal node value within `bounds` and its gain (loss reduction)."""
        value = np.clip(neg_grad / (hess + self._damping), *bounds)
        return value, value * (2 * neg_grad - value * (hess + self._damping))

    def _best_split(
        self, rows, neg_grad, hess, features: np.ndarray, bounds: tuple
    ) -> tuple | None:
        flat_bins = (
            self._bins[rows][:, features] + np.arange(len(features)) * NUM_BINS
        ).ravel()
        cum_neg_grad, cum_hess = (
            np.bincount(
                flat_bins, np.repeat(stat, len(features)), len(features) * NUM_BINS
            )
            .reshape(-1, NUM_BINS)
            .cumsum(axis=1)
            for stat in (neg_grad, hess)
        )
        left, left_gain = self._value(cum_neg_grad, cum_hess, bounds)
        right, right_gain = self._value(
            cum_neg_grad[:, -1:] - cum_neg_grad, cum_hess[:, -1:] - cum_hess, bounds
        )
        is_valid = (cum_hess >= 1) & (cum_hess[:, -1:] - cum_hess >= 1)
        is_valid &= self._directions[features, None] * (right - left) >= 0
        gains = np.where(
            is_valid,
            left_gain + right_gain - self._value(neg_grad.sum(), hess.sum(), bounds)[1],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] <= 1e-6:
            return None
        # Among thresholds that split the rows identically, pick the middle one to maximize the margin.
        tied_bins = np.flatnonzero(cum_hess[best[0]] == cum_hess[best])
        return (
            features[best[0]],
            tied_bins[len(tied_bins) // 2],
            (left[best] + right[best]) / 2,
        )


def _cuts(column: np.ndarray) -> np.ndarray:
    """Return fewer than `NUM_BINS` bin edges between adjacent values, placed at quantiles and in the widest gaps."""
    values = np.unique(column)
    if len(values) <= NUM_BINS:
        return (values[:-1] + values[1:]) / 2
    quantiles = np.searchsorted(
        values,
        np.quantile(column, np.linspace(0, 1, 3 * NUM_BINS // 4 - 1), method="lower"),
    )
    lower_idx = np.union1d(
        np.minimum(quantiles, len(values) - 2),
        np.argsort(np.diff(values))[-NUM_BINS // 4 :],
    )
    return (values[lower_idx] + values[lower_idx + 1]) / 2
