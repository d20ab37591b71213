"""Cached blocks of cells, and the map and reduce functions applied to them in each boosting round."""

import functools
import gc
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from pricewright.boosting.splits import Cells, HistogramLayout, SplitRule
from pricewright.boosting.trees import ROOT, PackedTree

# Identifies a node as (fit index, node id).
NodeKey = tuple[int, int]
# Larger groups are sampled with one binomial draw instead of a Bernoulli trial per row.
_MAX_BERNOULLI_ROWS = 32
# Workers process a partition one block at a time, so this bounds their memory usage.
_BLOCK_BYTES = 2 * 2**20


class LabelGroups(NamedTuple):
    """Rows grouped by cell and label, stored in cell order with ``per_cell`` groups for each cell.

    Each group has a content hash key, a row count, and the offset of its label from the
    cell's mean label.
    """

    per_cell: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Block:
    """Cells from one training subset, keyed by fit, with label ``groups`` if row sampling is enabled.

    The fits share all arrays except the residuals.
    """

    cells: Mapping[int, Cells]
    groups: LabelGroups | None = None


@dataclass(frozen=True)
class RowSampler:
    """Samples a fraction of the training rows for one tree.

    Selection depends on a hash of the seed, the group key and the row's index within the group, so
    sampling is deterministic across task retries and independent of block boundaries.
    """

    share: float
    seed: tuple[int, ...]

    def draw(self, groups: LabelGroups) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of sampled rows and the sum of their label offsets for each cell."""
        states = _splitmix64(
            groups.keys ^ np.random.SeedSequence(self.seed).generate_state(1, np.uint64)
        )
        threshold = int(self.share * 2**64)
        counts = (_splitmix64(states) < threshold).astype(np.int64)
        pending = np.flatnonzero(
            (groups.rows > 1) & (groups.rows <= _MAX_BERNOULLI_ROWS)
        )
        for row_idx in range(1, _MAX_BERNOULLI_ROWS):
            counts[pending] += (
                _splitmix64(states[pending] + np.uint64(row_idx)) < threshold
            )
            pending = pending[groups.rows[pending] > row_idx + 1]
        for group_idx in np.flatnonzero(groups.rows > _MAX_BERNOULLI_ROWS):
            counts[group_idx] = np.random.default_rng(states[group_idx]).binomial(
                int(groups.rows[group_idx]), self.share
            )
        starts = np.cumsum(groups.per_cell, dtype=np.intp) - groups.per_cell
        return _downcast_counts(np.add.reduceat(counts, starts)), np.add.reduceat(
            counts * groups.offsets, starts
        )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))


def _splitmix64(states: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood 2014)."""
    states = (states ^ states >> 30) * 0xBF58476D1CE4E5B9
    states = (states ^ states >> 27) * 0x94D049BB133111EB
    return states ^ states >> 31


@dataclass(frozen=True)
class LeafRequest:
    """A request for the cells in selected leaves of a partially built tree.

    ``numbers`` holds the sorted node ids. Each leaf value is an index into it, or -1 if not requested.
    """

    fit: int
    tree: PackedTree
    numbers: list[int]

    def cells_in(
        self, layout: HistogramLayout, block: Block
    ) -> tuple[Cells, np.ndarray]:
        """Return the block's cells in the requested leaves, and each cell's index into ``numbers``."""
        cells = block.cells[self.fit]
        if self.numbers == [ROOT]:
            return cells, np.zeros(len(cells.rows), np.intp)
        leaf_indices = layout.predict(self.tree, cells)
        cell_indices = np.flatnonzero((leaf_indices >= 0) & (cells.rows > 0))
        return cells.take(cell_indices), leaf_indices[cell_indices]


def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each batch of cells as one Arrow IPC value to avoid row-by-row conversion to an RDD."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write(batch)
        yield pa.record_batch({"cells": [sink.getvalue().to_pybytes()]})


def pack(
    layout: HistogramLayout,
    subset_of: Sequence[int],
    means: Sequence[float],
    serialized: Iterable[tuple[bytes]],
) -> Iterator[Block]:
    """Pack a partition of ``serialize`` output into blocks of about ``_BLOCK_BYTES``.

    Each fit's initial prediction is the mean label of its subset.
    """
    _prepare_worker()
    fits = [
        [fit for fit, fit_subset in enumerate(subset_of) if fit_subset == subset]
        for subset in range(len(means))
    ]
    pieces = defaultdict(list)
    sizes = defaultdict(int)
    for (payload,) in serialized:
        table = pa.ipc.open_stream(payload).read_all()
        for subset in table["subset"].unique().to_pylist():
            cells, groups = _unpack_cells(
                table.filter(pc.equal(table["subset"], subset)), layout, means[subset]
            )
            pieces[subset].append((cells, groups))
            extra_residual_bytes = (len(fits[subset]) - 1) * cells.residual.nbytes
            sizes[subset] += extra_residual_bytes + sum(
                array.nbytes for array in (*cells, *(groups or ()))
            )
            if sizes[subset] >= _BLOCK_BYTES:
                del sizes[subset]
                yield _build_block(pieces.pop(subset), fits[subset])
    yield from (
        _build_block(remaining, fits[subset]) for subset, remaining in pieces.items()
    )


def _build_block(
    pieces: Sequence[tuple[Cells, LabelGroups | None]], fits: Sequence[int]
) -> Block:
    cells, groups = zip(*pieces)
    merged_groups = (
        LabelGroups(*map(np.concatenate, zip(*groups))) if groups[0] else None
    )
    return Block(dict.fromkeys(fits, Cells.joined(cells)), merged_groups)


def _unpack_cells(
    table: pa.Table, layout: HistogramLayout, mean: float
) -> tuple[Cells, LabelGroups | None]:
    """Convert a table to cells. With a ``key`` column, adjacent label groups with equal bins form one cell."""
    buffer = (
        table["bins"].cast(pa.binary(layout.n_features)).combine_chunks().buffers()[1]
    )
    bins = np.frombuffer(buffer, np.uint8, len(table) * layout.n_features).reshape(
        -1, layout.n_features
    )
    counts = table["rows"].to_numpy()
    label_sum = table["label_sum"].to_numpy()
    groups = None
    if "key" in table.column_names:
        starts = np.flatnonzero(np.append(True, (bins[1:] != bins[:-1]).any(axis=1)))
        per_cell = np.diff(starts, append=len(bins))
        sizes = _downcast_counts(counts)
        labels = label_sum / counts
        bins = bins[starts]
        counts = np.add.reduceat(counts, starts)
        label_sum = np.add.reduceat(label_sum, starts)
        offsets = labels - np.repeat(label_sum / counts, per_cell)
        groups = LabelGroups(
            _downcast_counts(per_cell),
            table["key"].to_numpy().astype(np.uint64),
            sizes,
            offsets,
        )
    return (
        layout.cells_of(bins, _downcast_counts(counts), label_sum - counts * mean),
        groups,
    )


def draw_rows(samples: Mapping[int, RowSampler], block: Block) -> Block:
    """Subsample the block's rows for each fit. Fits with equal samplers reuse the same sample."""
    _prepare_worker()
    cached_draw = functools.cache(lambda sampler: sampler.draw(block.groups))

    def subsample(cells: Cells, sampler: RowSampler) -> Cells:
        if sampler.share == 1:
            return cells
        counts, offsets = cached_draw(sampler)
        return cells._replace(
            rows=counts, residual=cells.residual * counts / cells.rows + offsets
        )

    return Block(
        {
            fit: subsample(cells, samples[fit])
            for fit, cells in block.cells.items()
            if fit in samples
        }
    )


def subtract_trees(layout: HistogramLayout, trees: Broadcast, block: Block) -> Block:
    """Return the block with the predictions of each fit's latest tree subtracted from its residuals."""
    _prepare_worker()

    def update_residuals(cells: Cells, tree: PackedTree) -> Cells:
        return cells._replace(
            residual=cells.residual - cells.rows * layout.predict(tree, cells)
        )

    fits = block.cells.keys() & trees.value.keys()
    return replace(
        block,
        cells={
            fit: update_residuals(block.cells[fit], trees.value[fit]) for fit in fits
        },
    )


def _filter_block_requests(
    block: Block, requests: Sequence[LeafRequest]
) -> list[LeafRequest]:
    return [request for request in requests if request.fit in block.cells]


def sum_histograms(
    layout: HistogramLayout,
    requests: Sequence[LeafRequest],
    partition: Iterable[Block],
    sizes: bool = True,
) -> Iterator[tuple[NodeKey, np.ndarray]]:
    """Yield this partition's partial histogram for each requested node."""
    _prepare_worker()
    sums = {}
    for block in partition:
        for request in _filter_block_requests(block, requests):
            histograms = layout.histograms(
                *request.cells_in(layout, block), len(request.numbers), sizes
            )
            sums[request.fit] = sums.get(request.fit, 0) + histograms
    for request in requests:
        if request.fit in sums:
            yield from (
                ((request.fit, node_id), sums[request.fit][:, i])
                for i, node_id in enumerate(request.numbers)
            )


def hand_out_cells(
    layout: HistogramLayout, requests: Sequence[LeafRequest], block: Block
) -> Iterator[tuple[NodeKey, Cells]]:
    """Yield the block's cells for each requested node, keyed by fit and node id."""
    for request in _filter_block_requests(block, requests):
        cells, leaf_indices = request.cells_in(layout, block)
        ends = np.cumsum(np.bincount(leaf_indices, minlength=len(request.numbers)))
        for node_id, cell_indices in zip(
            request.numbers, np.split(np.argsort(leaf_indices, kind="stable"), ends)
        ):
            if len(cell_indices):
                yield (request.fit, node_id), cells.take(cell_indices)


def finish_subtrees(
    rules: Mapping[int, SplitRule],
    look_ahead: bool,
    pieces: Iterable[tuple[NodeKey, Cells]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    """Grow a subtree for each node in the partition and yield its fit index and node records.

    With ``look_ahead``, the third item is the subtree's partial histogram for the next tree's root.
    """
    _prepare_worker()
    chunks_by_node = defaultdict(list)
    for key, chunk in pieces:
        chunks_by_node[key].append(chunk)
    for (fit, node_id), chunks in sorted(chunks_by_node.items()):
        cells = Cells.joined(chunks)
        nodes, predictions = rules[fit].grow_subtree(node_id, cells)
        updated_cells = cells._replace(
            residual=cells.residual - cells.rows * predictions
        )
        next_root_histogram = (
            rules[fit].layout.histograms(updated_cells, sizes=True)[:, 0]
            if look_ahead
            else None
        )
        yield fit, nodes, next_root_histogram


@functools.cache
def _prepare_worker() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after each task.

    Scanning them takes longer than most tasks in a boosting round.
    """
    gc.freeze()
