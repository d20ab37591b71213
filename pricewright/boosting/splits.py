"""Task-local split finding: build histograms from cells and choose the best splits."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

from pricewright.boosting.settings import LEAF_PENALTY, Settings
from pricewright.boosting.trees import (
    LEAF,
    PackedTree,
    get_children,
    make_leaves,
    get_sibling,
)

# Splits within this relative tolerance of the best tie. The first is chosen, so rounding never changes a tree.
TIE_TOLERANCE = 1e-9
# Smaller gains are rounding noise.
MIN_GAIN = 1e-6
# Indices of the statistics along a histogram's first axis.
ROWS, RESIDUAL, CELLS = range(3)
# Limit on the total histogram columns of the nodes that a task splits at once.
_COLUMNS_PER_CHUNK = 2**15

Amount = TypeVar("Amount", float, np.ndarray, Column)


class Cells(NamedTuple):
    """Groups of rows that fall in the same bin of every feature, as arrays with one entry per cell.

    ``graded`` has one row of bin indices per multi-threshold feature. Single-threshold features are
    stored sparsely: ``flags`` lists only those whose threshold the cell exceeds, numbered from 1 and
    zero-padded. ``rows`` is each cell's row count and ``residual`` its residual sum.
    """

    graded: np.ndarray
    flags: np.ndarray
    rows: np.ndarray
    residual: np.ndarray

    def take(self, index: np.ndarray) -> "Cells":
        return Cells(*(array.take(index, axis=-1) for array in self))

    @staticmethod
    def joined(blocks: Sequence["Cells"]) -> "Cells":
        """Concatenate cells from several blocks, padding their ``flags`` to a common length."""
        graded, flags, rows, residual = zip(*blocks)
        max_len = max(map(len, flags))
        flags = [
            (
                array
                if len(array) == max_len
                else np.pad(array, [(0, max_len - len(array)), (0, 0)])
            )
            for array in flags
        ]
        return Cells(
            *(
                np.concatenate(arrays, axis=-1)
                for arrays in (graded, flags, rows, residual)
            )
        )


class HistogramLayout:
    """Column layout of a histogram: the node's totals, then one column per candidate split.

    A candidate's column sums the cells that it sends right. Bin 0 never goes right, so the zeros
    of indicator features are neither stored nor accumulated.
    """

    def __init__(self, n_thresholds: Sequence[int]):
        self.n_features = len(n_thresholds)
        self.starts = 1 + np.cumsum([0, *n_thresholds])
        self.width = int(self.starts[-1])
        self.feature = np.append(0, np.repeat(np.arange(self.n_features), n_thresholds))
        self.last_left_bin = np.arange(self.width) - self.starts[self.feature]

        counts = np.diff(self.starts)
        self._is_graded = counts > 1
        self._graded = np.flatnonzero(counts > 1)
        self._flagged = np.flatnonzero(counts == 1)
        # Each feature's row index in ``Cells.graded``, or its number in ``Cells.flags``.
        self._code = np.where(
            counts > 1, np.cumsum(counts > 1) - 1, np.cumsum(counts == 1)
        )
        # Bucket order: one per flag, one per bin of each multi-threshold feature, then the overall total.
        self._offsets = (
            1 + len(self._flagged) + np.cumsum([0, *(counts[self._graded] + 1)])
        )
        first_bucket = self._code.copy()
        first_bucket[self._graded] = self._offsets[:-1] + 1
        self._tally_of_column = np.append(
            self._offsets[-1], (first_bucket[self.feature] + self.last_left_bin)[1:]
        )

    def cells_of(
        self, bins: np.ndarray, row_counts: np.ndarray, residual: np.ndarray
    ) -> Cells:
        """Build cells from a dense (cell, feature) matrix of bin indices."""
        cell_idx, flag_idx = np.nonzero(bins.take(self._flagged, axis=1) > 0)
        flag_counts = np.bincount(cell_idx, minlength=len(bins))
        flags = np.zeros(
            (flag_counts.max(), len(bins)), np.min_scalar_type(len(self._flagged))
        )
        flags[
            np.arange(len(cell_idx)) - (np.cumsum(flag_counts) - flag_counts)[cell_idx],
            cell_idx,
        ] = (
            flag_idx + 1
        )
        return Cells(
            np.ascontiguousarray(bins[:, self._graded].T), flags, row_counts, residual
        )

    def bins_of(self, cells: Cells) -> np.ndarray:
        """Reconstruct the bin matrix passed to ``cells_of``, plus a trailing column to be ignored."""
        bins = np.zeros((len(cells.rows), self.n_features + 1), np.uint8)
        bins[:, self._graded] = cells.graded.T
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        feature_by_flag = np.append(self.n_features, self._flagged)
        for flags in cells.flags:
            bins.ravel()[row_offsets + feature_by_flag.take(flags)] = 1
        return bins

    def predict(self, tree: PackedTree, cells: Cells) -> np.ndarray:
        """Return each cell's leaf value in a tree whose thresholds are bin indices.

        When slots fit in one byte, testing all cells at every node is faster than per-cell traversal.
        """
        if len(tree.split) > np.iinfo(np.uint8).max:
            return tree.predict(self.bins_of(cells))
        slot = np.zeros(len(cells.rows), np.uint8)
        for k, node_slot in enumerate(np.flatnonzero(tree.split).tolist(), 1):
            goes_right = self._goes_right(
                cells,
                tree.feature[tree.split[node_slot]],
                int(tree.threshold[tree.split[node_slot]]),
            )
            slot += (slot == node_slot).view(np.uint8) * (
                goes_right.view(np.uint8) + (2 * k - 1 - node_slot)
            )
        return tree.values_by_slot().take(slot)

    def _goes_right(self, cells: Cells, feature: int, last_left_bin: int) -> np.ndarray:
        code = int(self._code[feature])
        return (
            cells.graded[code] > last_left_bin
            if self._is_graded[feature]
            else (cells.flags == code).any(axis=0)
        )

    def histograms(
        self,
        cells: Cells,
        slot: np.ndarray | None = None,
        n_slots: int = 1,
        sizes: bool = False,
    ) -> np.ndarray:
        """Build histograms indexed by (statistic, ``slot``, column). ``sizes`` adds the ``CELLS`` statistic."""
        if slot is None:
            slot = np.zeros(len(cells.rows), np.intp)
        n_buckets = self._offsets[-1] + 1
        # Pack row counts and residuals into complex numbers to accumulate both in one pass.
        slot_offsets = slot * n_buckets
        weights = np.empty(len(slot), complex)
        weights.real, weights.imag = cells.rows, cells.residual
        packed_sums = np.zeros(n_slots * n_buckets, complex)
        cell_counts = np.zeros(n_slots * n_buckets)
        for offset, codes in (
            *zip(self._offsets, [*cells.graded, 0]),
            *((0, flags) for flags in cells.flags),
        ):
            bucket_idx = slot_offsets + codes
            np.add.at(packed_sums[offset:], bucket_idx, weights)
            if sizes:
                np.add.at(cell_counts[offset:], bucket_idx, 1.0)
        stats = (
            [packed_sums.real, packed_sums.imag, cell_counts]
            if sizes
            else [packed_sums.real, packed_sums.imag]
        )
        hists = (
            np.stack(stats)
            .reshape(len(stats), n_slots, n_buckets)
            .take(self._tally_of_column, axis=2)
        )
        # Convert per-bin sums to reverse cumulative sums, since a split also sends all higher bins right.
        for feature in self._graded:
            reversed_view = hists[
                :, :, self.starts[feature + 1] - 1 : self.starts[feature] - 1 : -1
            ]
            np.cumsum(reversed_view, axis=2, out=reversed_view)
        return hists


@dataclass(frozen=True)
class SplitRule:
    """Split criteria for one tree. ``usable`` is a mask of the features sampled for it."""

    layout: HistogramLayout
    settings: Settings
    usable: np.ndarray

    def decide(
        self, node_ids: np.ndarray, hists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return node records, with bin indices as thresholds, and the histogram column of each best split."""
        n_right, g_right = hists[ROWS], hists[RESIDUAL]
        n, g = n_right[:, 0], g_right[:, 0]
        n_left = n[:, None] - n_right
        g_left = g[:, None] - g_right
        is_eligible = np.minimum(n_left, n_right) >= max(
            self.settings.min_child_weight, 1
        )
        is_eligible &= self.usable[self.layout.feature]
        scores = (score(n_left, g_left) + score(n_right, g_right)) * is_eligible
        best = argmax_with_tolerance(scores)
        gain = scores[np.arange(len(best)), best] - score(n, g)

        nodes = self.as_leaves(node_ids, hists[:, :, 0])
        is_split = (gain > max(self.settings.gamma, MIN_GAIN)) & self.may_split(
            node_ids
        )
        nodes["feature"][is_split] = self.layout.feature[best[is_split]]
        nodes["threshold"][is_split] = self.layout.last_left_bin[best[is_split]]
        nodes["gain"][is_split] = gain[is_split]
        nodes["leaf_value"][is_split] = np.nan
        return nodes, best

    def as_leaves(self, node_ids: Sequence[int], totals: np.ndarray) -> np.ndarray:
        values = leaf_value(totals[ROWS], totals[RESIDUAL], self.settings.learning_rate)
        return make_leaves(node_ids, totals[ROWS], values)

    def may_split(self, node_ids: np.ndarray | int) -> np.ndarray | bool:
        return node_ids < 2**self.settings.max_depth

    def grow_subtree(self, node_id: int, cells: Cells) -> tuple[np.ndarray, np.ndarray]:
        """Grow the subtree rooted at ``node_id``, returning its nodes and each cell's leaf value.

        Growth is level-wise, and a level is halved if it is too wide for its histograms to be held
        at once. ``active`` indexes the cells that have not reached a leaf, and ``slot`` maps each
        of them to its node in the current chunk.
        """
        node_chunks = []
        leaf_values = np.empty(len(cells.rows))
        all_bins = self.layout.bins_of(cells)
        active = np.arange(len(leaf_values))
        slot = np.zeros(len(leaf_values), np.intp)
        pending = [(np.array([node_id]), self.layout.histograms(cells), active, slot)]
        while pending:
            node_ids, hists, active, slot = pending.pop()
            if len(node_ids) > max(1, _COLUMNS_PER_CHUNK // self.layout.width):
                mid = len(node_ids) // 2
                in_second_half = slot >= mid
                pending.append(
                    (
                        node_ids[mid:],
                        hists[:, mid:].copy(),
                        active[in_second_half],
                        slot[in_second_half] - mid,
                    )
                )
                pending.append(
                    (
                        node_ids[:mid],
                        hists[:, :mid],
                        active[~in_second_half],
                        slot[~in_second_half],
                    )
                )
                continue
            nodes, _ = self.decide(node_ids, hists)
            node_chunks.append(nodes)
            is_split = nodes["feature"] != LEAF
            if not is_split.all():
                still_active = is_split.take(slot)
                leaf_values[active[~still_active]] = nodes["leaf_value"].take(
                    slot[~still_active]
                )
                active = active[still_active]
                slot = (np.cumsum(is_split) - 1).take(slot[still_active])
                nodes, hists = nodes[is_split], hists[:, is_split]
            if is_split.any():
                bins = all_bins.take(
                    active * all_bins.shape[1] + nodes["feature"].take(slot)
                )
                slot = 2 * slot + (bins > nodes["threshold"].take(slot))
                hists = self._child_histograms(hists, cells, active, slot)
                pending.append(
                    (get_children(nodes["node"]).ravel(), hists, active, slot)
                )
        return np.concatenate(node_chunks), leaf_values

    def _child_histograms(
        self,
        parent_hists: np.ndarray,
        cells: Cells,
        active: np.ndarray,
        slot: np.ndarray,
    ) -> np.ndarray:
        """Build each smaller child's histogram, and derive its sibling's by subtraction from the parent's."""
        n_parents = parent_hists.shape[1]
        parent_slot = slot // 2
        sizes = np.bincount(slot, minlength=2 * n_parents).reshape(-1, 2)
        smaller_slots = 2 * np.arange(n_parents) + sizes.argmin(axis=1)
        smaller_idx = np.flatnonzero(smaller_slots.take(parent_slot) == slot)
        smaller_hists = self.layout.histograms(
            cells.take(active[smaller_idx]), parent_slot[smaller_idx], n_parents
        )
        child_hists = np.empty((len(parent_hists), 2 * n_parents, self.layout.width))
        child_hists[:, smaller_slots], child_hists[:, get_sibling(smaller_slots)] = (
            smaller_hists,
            parent_hists - smaller_hists,
        )
        return child_hists


def score(n: Amount, residual: Amount) -> Amount:
    """Return the reduction in regularised squared error from a leaf of ``n`` rows."""
    return residual * residual / (n + LEAF_PENALTY)


def leaf_value(n: Amount, residual: Amount, learning_rate: float) -> Amount:
    return learning_rate * residual / (n + LEAF_PENALTY)


def argmax_with_tolerance(scores: np.ndarray) -> np.ndarray:
    """Return the index of the first score within ``TIE_TOLERANCE`` of the maximum, along the last axis."""
    return np.argmax(
        scores >= scores.max(axis=-1, keepdims=True) * (1 - TIE_TOLERANCE), axis=-1
    )
