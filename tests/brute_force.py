"""Brute-force reference implementations for checking the library's optimised algorithms."""

from collections.abc import Callable, Iterable

import numpy as np


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix of ``points`` (rows) to ``other_points`` (columns)."""
    return np.sqrt(((points[:, None] - other_points[None]) ** 2).sum(axis=2))


def connected_components(
    nodes: Iterable, neighbours: Callable[..., Iterable]
) -> list[list]:
    """Find connected components by breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours(node))
            unvisited -= discovered
            component += discovered
        components.append(component)
    return components


def pairwise_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None]
    return float((margins > 0).mean() + (margins == 0).mean() / 2)


def gaussian_blur(matrix: np.ndarray, sigma: float, radius: int) -> np.ndarray:
    """Apply a two-dimensional Gaussian blur with symmetric padding."""
    offsets = np.arange(-radius, radius + 1)
    kernel = np.exp(-(offsets[:, None] ** 2 + offsets**2) / (2 * sigma**2))
    padded = np.pad(matrix, radius, mode="symmetric")
    windows = np.lib.stride_tricks.sliding_window_view(padded, kernel.shape)
    return (windows * kernel).sum(axis=(2, 3)) / kernel.sum()


def reference_forest(
    features: np.ndarray, labels: np.ndarray, queries: np.ndarray, trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a class-weighted random forest; return ``queries`` probabilities and feature importances.

    Trees have no depth limit and try every threshold, with at least five rows per leaf.
    """
    rng = np.random.default_rng(0)
    n_samples, n_features = features.shape
    class_weights = np.eye(2)[labels] * n_samples / (2 * np.bincount(labels))
    probabilities = np.zeros(len(queries))
    importances = np.zeros(n_features)

    def gini_impurity(weights: np.ndarray) -> np.ndarray:
        return 2 * weights.prod(axis=-1) / weights.sum(axis=-1)

    def find_best_split(weights: np.ndarray, column: np.ndarray) -> tuple[float, float]:
        order = column.argsort()
        column = column[order]
        left = weights[order].cumsum(axis=0)
        total = weights.sum(axis=0)
        split_idx = np.flatnonzero(column[:-1] < column[1:])
        split_idx = split_idx[(split_idx >= 4) & (split_idx < len(column) - 5)]
        if not len(split_idx):
            return 0.0, 0.0
        gains = (
            gini_impurity(total)
            - gini_impurity(left[split_idx])
            - gini_impurity(total - left[split_idx])
        )
        return gains.max(), column[split_idx[gains.argmax()] :][:2].mean()

    for _ in range(trees):
        bootstrap_counts = np.bincount(
            rng.integers(n_samples, size=n_samples), minlength=n_samples
        )
        weights, gains = class_weights * bootstrap_counts[:, None], np.zeros(n_features)
        nodes = [(np.flatnonzero(bootstrap_counts), np.arange(len(queries)))]
        for train_idx, query_idx in nodes:
            candidates = rng.choice(n_features, int(n_features**0.5), replace=False)
            splits = [
                (*find_best_split(weights[train_idx], features[train_idx, f]), f)
                for f in candidates
            ]
            gain, threshold, feature = max(splits)
            if gain <= 1e-9:
                probabilities[query_idx] += (
                    weights[train_idx, 1].sum() / weights[train_idx].sum() / trees
                )
                continue
            gains[feature] += gain
            for op in (np.less_equal, np.greater):
                train_mask = op(features[train_idx, feature], threshold)
                query_mask = op(queries[query_idx, feature], threshold)
                nodes.append((train_idx[train_mask], query_idx[query_mask]))
        importances += gains / gains.sum() / trees
    return probabilities, importances
