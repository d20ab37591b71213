"""Spark jobs for one boosting round: aggregate histograms for large nodes, then build small subtrees.

Rounds run on an RDD of cached numpy blocks, as in Spark ML's own trainers. Training makes hundreds
of short passes, and planning a query for each would take as long as the pass itself.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from pricewright.boosting import blocks
from pricewright.boosting.blocks import NodeKey, LeafRequest, RowSampler
from pricewright.boosting.splits import CELLS, ROWS, HistogramLayout, SplitRule
from pricewright.boosting.trees import LEAF, ROOT, Tree, make_leaves, get_sibling

CHECKPOINT_INTERVAL = 10
# Up to this depth, one pass per level is cheaper than shuffling a large number of cells.
SHALLOW_DEPTH = 8
# Subtree depth that ``cells_worth_a_pass`` assumes.
_TYPICAL_DEPTH = 5
# Per-cell memory for indices and weights while growing a subtree, excluding copies of the cell.
_WORKING_BYTES = 120


@dataclass(frozen=True)
class ResourceLimits:
    """Memory and task size limits. These affect where work runs, but not which splits are chosen."""

    task_bytes: int = 128 * 2**20
    subtree_bytes: int = 32 * 2**20
    histogram_bytes: int = 32 * 2**20
    # Above this total size, partial histograms are merged on the executors before being collected.
    unmerged_bytes: int = 2**18
    # Minimum cell counts that justify a separate task or an extra pass.
    cells_worth_a_task: int = 25_000
    cells_worth_a_pass: int = 100_000


@dataclass
class GrowingTree:
    """A partially built tree for one fit in the current round, with its pending nodes.

    ``awaited`` nodes need a histogram aggregated across all partitions, as the root always does. Only
    the smaller sibling is aggregated; it maps to its parent's histogram, so the other's can be derived
    by subtraction. ``small`` maps nodes that fit in a single task to their cell counts.
    """

    rule: SplitRule
    sample: RowSampler
    decided: list[np.ndarray] = field(default_factory=list)
    awaited: dict[int, np.ndarray | None] = field(default_factory=lambda: {ROOT: None})
    small: dict[int, int] = field(default_factory=dict)

    def request(self, fit: int, node_ids: Iterable[int]) -> LeafRequest:
        node_ids = sorted(node_ids)
        nodes = np.concatenate(
            [*self.decided, make_leaves(node_ids, values=np.arange(len(node_ids)))]
        )
        nodes["leaf_value"][: -len(node_ids)] = np.nan
        tree = Tree(nodes).packed()
        leaf_indices = np.nan_to_num(tree.leaf_values, nan=-1).astype(np.intp)
        return LeafRequest(fit, tree._replace(leaf_values=leaf_indices), node_ids)

    def receive(
        self, histograms: Mapping[int, np.ndarray], max_cells_by_level: Sequence[int]
    ) -> None:
        """Choose splits for awaited nodes and their siblings, and queue any resulting children."""
        all_histograms = dict(histograms)
        for node_id, histogram in histograms.items():
            if (parent_histogram := self.awaited.pop(node_id)) is not None:
                all_histograms[get_sibling(node_id)] = (
                    parent_histogram[: len(histogram)] - histogram
                )
        node_ids = [node_id for node_id in all_histograms if node_id not in self.small]
        nodes, best_splits = self.rule.decide(
            np.array(node_ids), np.stack([all_histograms[n] for n in node_ids], axis=1)
        )
        self.decided.append(nodes)
        for node_id, feature, split_idx in zip(node_ids, nodes["feature"], best_splits):
            if feature != LEAF:
                self._queue_children(
                    node_id, all_histograms[node_id], split_idx, max_cells_by_level
                )

    def _queue_children(
        self,
        node_id: int,
        histogram: np.ndarray,
        split_idx: int,
        max_cells_by_level: Sequence[int],
    ) -> None:
        children = [2 * node_id, 2 * node_id + 1]
        totals = np.stack(
            [histogram[:, 0] - histogram[:, split_idx], histogram[:, split_idx]], axis=1
        )
        if not self.rule.may_split(children[0]):
            self.decided.append(self.rule.as_leaves(children, totals))
            return
        limit = max_cells_by_level[node_id.bit_length()]
        sizes = totals[CELLS if len(totals) > CELLS else ROWS]
        self.small.update(
            {child: int(size) for child, size in zip(children, sizes) if size <= limit}
        )
        if sizes.max() > limit:
            self.awaited[children[sizes.argmin()]] = histogram

    def hands_out_every_row(self) -> bool:
        no_leaves = all((nodes["feature"] != LEAF).all() for nodes in self.decided)
        return no_leaves and self.sample.share == 1


class TreeGrower:
    """Caches the residuals of multiple fits and grows each round's trees from them."""

    def __init__(
        self,
        cells: DataFrame,
        n_cells: int,
        layout: HistogramLayout,
        subset_by_fit: Sequence[int],
        means: Sequence[float],
        limits: ResourceLimits,
    ):
        """``subset_by_fit`` maps each fit to the ``subset`` of cells it trains on."""
        self._context = cells.sparkSession.sparkContext
        self._layout, self._limits = layout, limits
        self._cores = self._context.defaultParallelism
        fits_per_cell = math.ceil(len(subset_by_fit) / len(means))
        self._cells_per_round = n_cells * fits_per_cell
        self._cells_per_core = self._cells_per_round // self._cores
        cell_bytes = layout.n_features + 8 * (fits_per_cell + 1)
        subtree_bytes = min(limits.subtree_bytes, limits.task_bytes)
        self._task_cells = max(
            1, subtree_bytes // (3 * layout.n_features + _WORKING_BYTES)
        )
        self._histogram_size = 3 * 8 * layout.width
        self._max_histograms = max(1, limits.histogram_bytes // self._histogram_size)

        target_partitions = max(2, self._cells_per_round // limits.cells_worth_a_task)
        min_partitions = math.ceil(n_cells * cell_bytes / limits.task_bytes)
        # If there are more partitions than cores, use a multiple of the core count to balance the load.
        n_partitions = min(
            max(target_partitions, min_partitions),
            math.ceil(min_partitions / self._cores) * self._cores,
        )
        self._samples_rows = "key" in cells.columns
        serialized_rdd = (
            _repartition_cells(cells, n_partitions)
            .mapInArrow(blocks.serialize, "cells binary")
            .rdd
        )
        self._cached: list[RDD] = []
        self._n_rounds = 0
        self._next_roots: dict[int, np.ndarray] = {}
        self._advance(
            serialized_rdd.mapPartitions(
                partial(blocks.pack, layout, subset_by_fit, means)
            )
        )

    def grow(self, trees: Mapping[int, GrowingTree]) -> dict[int, Tree]:
        """Grow one tree per fit and subtract its predictions from the residuals."""
        max_cells_by_level = self._small_by_level(
            max(t.rule.settings.max_depth for t in trees.values())
        )
        self._round = self._state
        if self._samples_rows:
            samplers = {fit: tree.sample for fit, tree in trees.items()}
            self._round = self._cache(
                self._state.map(partial(blocks.draw_rows, samplers))
            )
        for fit in trees.keys() & self._next_roots.keys():
            trees[fit].receive({ROOT: self._next_roots.pop(fit)}, max_cells_by_level)
        while any(tree.awaited for tree in trees.values()):
            for fit, histograms in self._sum_histograms(
                trees, sizes=any(max_cells_by_level)
            ).items():
                trees[fit].receive(histograms, max_cells_by_level)
        if unfinished := {fit: tree for fit, tree in trees.items() if tree.small}:
            self._finish_subtrees(unfinished)
        finished = {
            fit: Tree(np.concatenate(tree.decided)) for fit, tree in trees.items()
        }
        if self._samples_rows:
            self._cached.pop().unpersist()

        self._n_rounds += 1
        broadcast_trees = self._context.broadcast(
            {fit: tree.packed() for fit, tree in finished.items()}
        )
        self._advance(
            self._state.map(
                partial(blocks.subtract_trees, self._layout, broadcast_trees)
            )
        )
        return finished

    def release(self, keep: int = 0) -> None:
        """Unpersist all but the latest ``keep`` cached RDDs."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _cache(self, state: RDD) -> RDD:
        self._cached.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        return state

    def _advance(self, state: RDD) -> None:
        """Set the current state, checkpointing periodically to limit recomputation after executor loss.

        Label groups are much larger than their cells, so a state that has them is only persisted at
        checkpoints. Reapplying the trees since the last checkpoint is cheaper than copying the groups.
        """
        self._state, should_checkpoint = (
            state,
            self._n_rounds % CHECKPOINT_INTERVAL == 0,
        )
        if should_checkpoint or not self._samples_rows:
            self._cache(state)
        if should_checkpoint:
            state.checkpoint()

    def _collect(self, rdd: RDD) -> list:
        """Collect ``rdd``, then unpersist older states, since the job caches the current state and sample."""
        collected = rdd.collect()
        self.release(keep=2 if self._samples_rows else 1)
        return collected

    def _small_by_level(self, max_depth: int) -> list[int]:
        """Return, for each level, the maximum cell count for building a node's subtree in a single task.

        Nodes are split using distributed histograms until there is work for every core, or until
        building a subtree, at a cost of cells times remaining levels, is cheaper than another pass.
        """
        if (
            max_depth <= SHALLOW_DEPTH
            and self._cells_per_core > self._limits.cells_worth_a_pass
        ):
            return [0] * max_depth
        pass_cost = self._limits.cells_worth_a_pass * _TYPICAL_DEPTH
        return [
            min(
                max(pass_cost // (max_depth - level), self._cells_per_core),
                self._task_cells,
            )
            for level in range(max_depth)
        ]

    def _sum_histograms(
        self, trees: Mapping[int, GrowingTree], sizes: bool
    ) -> dict[int, dict[int, np.ndarray]]:
        """Aggregate pending histograms by fit and node, deepest first, up to the memory limit.

        Partial histograms are merged in a shuffle unless their total size is small, so the data
        collected to the driver does not grow with the partition count. Cell counts are only computed
        when ``sizes`` is set, which is required if any subtree may be built in a single task.
        """
        pending_keys = [
            (fit, node_id) for fit, tree in trees.items() for node_id in tree.awaited
        ]
        keys = sorted(pending_keys, key=operator.itemgetter(1))[-self._max_histograms :]
        sums = defaultdict(dict)
        for fit, node_id in keys:
            sums[fit][node_id] = 0
        requests = [trees[fit].request(fit, node_ids) for fit, node_ids in sums.items()]
        partials_rdd = self._round.mapPartitions(
            partial(blocks.sum_histograms, self._layout, requests, sizes=sizes)
        )
        n_partials = len(keys) * partials_rdd.getNumPartitions()
        if n_partials * self._histogram_size > min(
            self._limits.unmerged_bytes, self._limits.histogram_bytes
        ):
            n_tasks = min(
                len(keys), self._cores, math.ceil(n_partials / self._max_histograms)
            )
            partials_rdd = partials_rdd.reduceByKey(operator.add, n_tasks)
        for (fit, node_id), histogram in self._collect(partials_rdd):
            sums[fit][node_id] = sums[fit][node_id] + histogram
        return sums

    def _finish_subtrees(self, trees: Mapping[int, GrowingTree]) -> None:
        """Shuffle the small nodes' cells and build their subtrees, assigning nodes round-robin, largest first."""
        sizes: dict[NodeKey, int] = {
            (fit, node_id): n
            for fit, tree in trees.items()
            for node_id, n in tree.small.items()
        }
        min_tasks = math.ceil(sum(sizes.values()) / self._task_cells)
        n_tasks = min(len(sizes), max(self._cores, min_tasks))
        sorted_keys = sorted(sizes, key=sizes.get, reverse=True)
        partition_by_node = {
            key: rank % n_tasks for rank, key in enumerate(sorted_keys)
        }
        # If the subtrees cover every row, the tasks can also compute the next root histogram, saving a pass.
        look_ahead = len(sizes) <= self._max_histograms and all(
            tree.hands_out_every_row() for tree in trees.values()
        )
        requests = [tree.request(fit, tree.small) for fit, tree in trees.items()]
        rules = {fit: tree.rule for fit, tree in trees.items()}
        subtrees_rdd = (
            self._round.flatMap(partial(blocks.hand_out_cells, self._layout, requests))
            .partitionBy(n_tasks, partition_by_node.get)
            .mapPartitions(partial(blocks.finish_subtrees, rules, look_ahead))
        )
        for fit, nodes, next_root_histogram in self._collect(subtrees_rdd):
            trees[fit].decided.append(nodes)
            if look_ahead:
                self._next_roots[fit] = (
                    self._next_roots.get(fit, 0) + next_root_histogram
                )


def _repartition_cells(cells: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition the cells evenly and sort them so that their order is deterministic across task retries.

    Range partitioning co-locates a cell's label groups, unless it has enough to fill several partitions.
    """
    cell_hash = xxhash64("subset", "bins")
    key_cols = cells.drop("rows", "label_sum").columns
    hashed_df = cells.withColumn("place", cell_hash)
    if "key" in key_cols:
        hashed_df = hashed_df.repartitionByRange(n_partitions, "place", "key")
    else:
        hashed_df = hashed_df.repartition(n_partitions, "place")
    return hashed_df.sortWithinPartitions("place", *reversed(key_cols)).drop("place")
