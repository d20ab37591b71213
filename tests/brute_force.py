"""Brute-force reference implementations of the models, written directly from their definitions."""

import numpy as np

from pricewright.boosting.settings import Settings


def _node_score(residuals: np.ndarray) -> float:
    return residuals.sum() ** 2 / (len(residuals) + 1)


def find_best_split(x: np.ndarray, residuals: np.ndarray, min_rows: int):
    """Return the best (score, feature, threshold) by exhaustive search, or None if no split is valid."""
    candidates = [
        (
            _node_score(residuals[left_mask]) + _node_score(residuals[~left_mask]),
            feature,
            threshold,
        )
        for feature, column in enumerate(x.T)
        for threshold in np.unique(column[~np.isnan(column)])
        if min((left_mask := column <= threshold).sum(), (~left_mask).sum()) >= min_rows
    ]
    best_score = max((score for score, *_ in candidates), default=0)
    return next(
        (split for split in candidates if split[0] >= best_score * (1 - 1e-9)), None
    )


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, settings: Settings
) -> tuple[list, np.ndarray]:
    """Fit gradient-boosted trees and return their nodes and the final predictions.

    Each node is a tuple of (tree, node, row count, feature, threshold, gain, leaf value).
    """
    nodes, predictions = [], np.full(len(y), y.mean())

    def grow_subtree(tree_id: int, node_id: int, indices: np.ndarray) -> None:
        residuals = y[indices] - predictions[indices]
        split = find_best_split(x[indices], residuals, settings.min_child_weight)
        gain = split[0] - _node_score(residuals) if split else 0
        if node_id < 2**settings.max_depth and gain > max(settings.gamma, 1e-6):
            _, feature, threshold = split
            nodes.append(
                (
                    tree_id,
                    node_id,
                    len(indices),
                    feature,
                    float(threshold),
                    float(gain),
                    None,
                )
            )
            left_mask = x[indices, feature] <= threshold
            grow_subtree(tree_id, 2 * node_id, indices[left_mask])
            grow_subtree(tree_id, 2 * node_id + 1, indices[~left_mask])
        else:
            leaf_value = settings.learning_rate * residuals.sum() / (len(indices) + 1)
            nodes.append(
                (tree_id, node_id, len(indices), None, None, None, float(leaf_value))
            )
            predictions[indices] += leaf_value

    for tree_id in range(1, settings.n_estimators + 1):
        grow_subtree(tree_id, 1, np.arange(len(y)))
    return nodes, predictions


def fit_stumps(
    x: np.ndarray, y: np.ndarray, n_rounds: int, learning_rate: float
) -> list[tuple]:
    """Fit boosted stumps and return (feature, threshold, left value, right value) for each round."""
    stumps, residuals = [], y - y.mean()
    for _ in range(n_rounds):
        _, feature, threshold = find_best_split(x, residuals, 1)
        left_mask = x[:, feature] <= threshold
        leaf_values = [
            float(learning_rate * residuals[mask].sum() / (mask.sum() + 1))
            for mask in (left_mask, ~left_mask)
        ]
        residuals = residuals - np.where(left_mask, *leaf_values)
        stumps.append((feature, float(threshold), *leaf_values))
    return stumps


def histogram(values: np.ndarray) -> list[tuple]:
    """Return (bin number, lower edge, upper edge, count, density) for ten equal-width bins."""
    counts, edges = np.histogram(values)
    densities = counts / len(values) / np.diff(edges)
    return list(
        zip(
            range(1, 11),
            edges.tolist(),
            edges[1:].tolist(),
            counts.tolist(),
            densities.tolist(),
        )
    )


def density(values: np.ndarray) -> list[tuple]:
    """Return (index, x, kernel density estimate, zero-mean normal density) at 200 grid points."""

    def normal_pdf(distance: np.ndarray, stddev: float) -> np.ndarray:
        return np.exp(-0.5 * (distance / stddev) ** 2) / (stddev * np.sqrt(2 * np.pi))

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    kde = normal_pdf(x[:, None] - values, bandwidth).mean(axis=1)
    return list(
        zip(range(200), x.tolist(), kde.tolist(), normal_pdf(x, values.std()).tolist())
    )
