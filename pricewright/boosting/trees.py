"""Array representations of fitted trees, with vectorised traversal for batch prediction."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ROOT = 1
LEAF = -1
# The root is node 1. Node k sends values <= its threshold to node 2k and all others, including
# missing values, to node 2k + 1. A feature is an index into the model's features, or LEAF.
NODE = np.dtype(
    [
        ("node", np.int64),
        ("n", np.int64),
        ("feature", np.int32),
        ("threshold", np.float64),
        ("gain", np.float64),
        ("leaf_value", np.float64),
    ]
)
# Small enough for the traversal arrays to stay in the CPU cache.
_ROWS_PER_CHUNK = 12_000


def get_children(node_ids: np.ndarray) -> np.ndarray:
    """Return the left and right child IDs, one row per node."""
    return 2 * node_ids[:, None] + [0, 1]


def get_sibling(node_id: np.ndarray | int) -> np.ndarray | int:
    return node_id ^ 1


def make_leaves(
    node_ids: Sequence[int],
    row_counts: np.ndarray | int = 0,
    values: np.ndarray | float = np.nan,
) -> np.ndarray:
    """Create leaf node records with the given IDs, row counts and values."""
    nodes = np.full(len(node_ids), np.array((0, 0, LEAF, np.nan, np.nan, np.nan), NODE))
    nodes["node"], nodes["n"], nodes["leaf_value"] = node_ids, row_counts, values
    return nodes


class PackedTree(NamedTuple):
    """A compact, inference-only tree that takes about six bytes per node.

    ``split`` lists the nodes in level order, so the children of the k-th internal node are in
    slots 2k - 1 and 2k. Each entry is an index into ``feature`` and ``threshold``, or 0 for a leaf.
    """

    split: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    leaf_values: np.ndarray
    depth: int

    def values_by_slot(self) -> np.ndarray:
        return self.leaf_values.take(np.cumsum(self.split == 0) - 1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict rows in chunks, one level at a time. A leaf sends all rows right, looping back to itself."""
        is_internal = self.split > 0
        slot_values = self.values_by_slot()
        right_child = np.where(
            is_internal, 2 * np.cumsum(is_internal), np.arange(len(is_internal))
        )
        feature = self.feature.take(self.split)
        threshold = self.threshold.take(self.split)

        predictions = np.empty(len(x), slot_values.dtype)
        for start in range(0, len(x), _ROWS_PER_CHUNK):
            chunk = x[start : start + _ROWS_PER_CHUNK]
            values = chunk.ravel()
            row_offsets = np.arange(len(chunk)) * x.shape[1]
            slot = 0
            for _ in range(self.depth):
                goes_left = values.take(
                    row_offsets + feature.take(slot)
                ) <= threshold.take(slot)
                slot = right_child.take(slot) - goes_left
            predictions[start : start + len(chunk)] = slot_values.take(slot)
        return predictions


class Tree:
    """A possibly incomplete decision tree. Rows that reach a missing node get a NaN prediction."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes[np.argsort(nodes["node"])]

    def n_features_used(self) -> int:
        return len(set(self.nodes["feature"].tolist()) - {LEAF})

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.packed().predict(x)

    def packed(self) -> PackedTree:
        """Pack the reachable nodes, substituting a NaN leaf for each missing node."""
        nodes = np.concatenate([self.nodes, make_leaves([0])])
        is_internal = nodes["feature"] != LEAF
        depth = int(nodes["node"][is_internal].max(initial=0)).bit_length()
        levels = [self._slots(np.array([ROOT]))]
        for _ in range(depth):
            parents = levels[-1][is_internal[levels[-1]]]
            levels.append(self._slots(get_children(nodes["node"][parents]).ravel()))
        slots = np.concatenate(levels)
        is_internal_slot = is_internal[slots]
        # Pack (feature, threshold) pairs into complex numbers to deduplicate them in one pass.
        conditions = nodes["feature"][slots[is_internal_slot]].astype(complex)
        conditions.imag = nodes["threshold"][slots[is_internal_slot]]
        conditions, condition_idx = np.unique(conditions, return_inverse=True)
        split = np.zeros(len(slots), np.min_scalar_type(len(conditions)))
        split[is_internal_slot] = condition_idx + 1
        feature = np.append(0, conditions.real).astype(np.intp)
        threshold = np.append(np.nan, conditions.imag)
        return PackedTree(
            split,
            feature,
            threshold,
            nodes["leaf_value"][slots[~is_internal_slot]],
            depth,
        )

    def _slots(self, node_ids: np.ndarray) -> np.ndarray:
        slots = np.searchsorted(self.nodes["node"], node_ids)
        return np.where(
            np.append(self.nodes["node"], 0)[slots] == node_ids, slots, len(self.nodes)
        )


@dataclass(frozen=True)
class Ensemble:
    """A base prediction plus one leaf value per tree. ``n_rows`` is the training row count, if known."""

    start: float
    trees: Sequence[Tree]
    n_rows: int | None = None
