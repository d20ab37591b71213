"""Test that boosting keeps worker memory, scanned data and collected results bounded."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, pmod, sqrt, xxhash64

from pricewright.boosting import blocks, scoring
from pricewright.boosting.growing import TreeGrower, GrowingTree, ResourceLimits
from pricewright.boosting.settings import Settings
from pricewright.boosting.splits import CELLS, ROWS, Cells, HistogramLayout, SplitRule
from pricewright.boosting.training import FitSpec, train
from pricewright.boosting.trees import ROOT, Ensemble, Tree, make_leaves

MB = 2**20


@pytest.fixture
def collected(monkeypatch) -> list[list]:
    """Record the result of each boosting job as it is collected to the driver."""
    results = []
    original_collect = TreeGrower._collect

    def collect_and_record(grower, result):
        results.append(original_collect(grower, result))
        return results[-1]

    monkeypatch.setattr(TreeGrower, "_collect", collect_and_record)
    return results


def random_rows(spark, n_rows: int, n_features: int, n_values: int):
    features = array(
        *(pmod(xxhash64("id", lit(i)), n_values) for i in range(n_features))
    )
    return spark.range(n_rows).select(
        features.cast("array<double>").alias("features"), sqrt("id").alias("label")
    )


def make_serialized_partition(
    bins: np.ndarray, labels: np.ndarray
) -> list[tuple[bytes]]:
    """Build a serialized partition with one row per cell."""
    ones = np.ones(len(bins), np.int64)
    table = pa.table(
        {
            "subset": ones - 1,
            "bins": list(map(bytes, bins)),
            "rows": ones,
            "label_sum": labels,
        }
    )
    return [
        (batch["cells"][0].as_py(),)
        for batch in blocks.serialize(table.to_batches(10_000))
    ]


def measure_peak_memory(func) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def deep_growth() -> tuple:
    """Grow a tree with nearly one leaf per cell and return (bins, nodes, predictions, peak_bytes)."""
    bins = np.random.default_rng(1).integers(0, 64, (30_000, 8), np.uint8)
    layout = HistogramLayout([63] * 8)
    packed = blocks.pack(
        layout, [0], [0.0], make_serialized_partition(bins, np.zeros(len(bins)))
    )
    cells = Cells.joined([block.cells[0] for block in packed])
    cells = cells._replace(
        rows=np.full(len(bins), 10**6), residual=1e6 * (bins.sum(axis=1) - 252.0)
    )
    rule = SplitRule(layout, Settings(max_depth=16), np.ones(8, bool))
    (nodes, predictions), peak_bytes = measure_peak_memory(
        lambda: rule.grow_subtree(ROOT, cells)
    )
    return bins, nodes, predictions, peak_bytes


def test_subsampled_trees_are_grown_from_aggregated_cells(spark, collected):
    fit = FitSpec(Settings(n_estimators=1, max_depth=1, subsample=0.8))
    train(
        random_rows(spark, 5000, 2, 3),
        2,
        [fit],
        limits=ResourceLimits(cells_worth_a_task=1),
    )
    root_histogram = sum(histogram for _, histogram in collected[0])
    assert 3850 < root_histogram[ROWS, 0] < 4150 and 9 <= root_histogram[CELLS, 0] <= 12


def test_growing_wide_levels_uses_bounded_memory(deep_growth):
    bins, nodes, predictions, peak_bytes = deep_growth
    assert len(nodes) > 30_000 and np.array_equal(
        Tree(nodes).predict(bins), predictions
    )
    assert np.abs(predictions - 0.3 * (bins.sum(axis=1) - 252.0)).mean() < 1
    assert peak_bytes < 20 * MB


def test_serialized_model_uses_few_bytes_per_node(deep_growth):
    bins, nodes, predictions, _ = deep_growth
    (page,) = scoring._paginate_stages(
        scoring.iter_stages([Ensemble(5.0, [Tree(nodes)])]), scoring.NODES_PER_PAGE
    )
    assert np.array_equal(
        sum(stage.tree.predict(bins) for stage in page), 5.0 + predictions
    )
    assert len(pickle.dumps(page)) < 7 * len(nodes)


def test_packed_tree_predicts_nan_for_missing_nodes():
    nodes = make_leaves([1, 2, 3, 7, 4, 12], values=np.array([0.0, 20, 0, 70, 40, 120]))
    nodes["feature"][[0, 2]], nodes["threshold"][[0, 2]] = 0, [1.0, 2.0]
    x = np.array([[1.0], [2.0], [3.0], [np.nan]])
    np.testing.assert_array_equal(Tree(nodes).predict(x), [20, np.nan, 70, 70])
    assert (
        np.isnan(Tree(nodes[1:]).predict(x)).all()
        and np.isnan(Tree(nodes[:0]).predict(x)).all()
    )


def test_block_size_is_bounded_when_fits_share_a_partition():
    bins = np.random.default_rng(2).integers(0, 64, (200_000, 8), np.uint8)
    layout = HistogramLayout([63] * 8)
    labels = np.arange(200_000.0)
    packed = list(
        blocks.pack(layout, [0] * 4, [1.0], make_serialized_partition(bins, labels))
    )
    assert (
        max(
            sum(cells.residual.nbytes for cells in block.cells.values())
            for block in packed
        )
        <= 2 * MB
    )
    for fit_index in range(4):
        assert np.array_equal(
            np.concatenate([block.cells[fit_index].residual for block in packed]),
            labels - 1,
        )


def test_large_histograms_are_merged_across_partitions_before_collect(spark, collected):
    fit = FitSpec(Settings(n_estimators=1, max_depth=1))
    train(
        random_rows(spark, 3000, 16, 255),
        16,
        [fit],
        max_bins=255,
        limits=ResourceLimits(cells_worth_a_task=1),
    )
    assert [histogram[ROWS, 0] for _, histogram in collected[0]] == [3000]


def test_histogram_pass_memory_does_not_grow_with_partition_size():
    bins = np.random.default_rng(3).integers(0, 64, (10_000, 8), np.uint8)
    layout = HistogramLayout([63] * 8)
    batch = make_serialized_partition(bins, np.ones(len(bins)))
    tree = GrowingTree(
        SplitRule(layout, Settings(), np.ones(8, bool)), blocks.RowSampler(1.0, (0,))
    )

    def count_root_rows(n_batches: int) -> float:
        partition = blocks.pack(layout, [0], [0.0], batch * n_batches)
        ((_, root_histogram),) = blocks.sum_histograms(
            layout, [tree.request(0, [ROOT])], partition
        )
        return root_histogram[ROWS, 0]

    (small_count, small_peak), (large_count, large_peak) = measure_peak_memory(
        lambda: count_root_rows(40)
    ), measure_peak_memory(lambda: count_root_rows(200))
    assert (small_count, large_count) == (
        400_000,
        2_000_000,
    ) and large_peak < 1.2 * small_peak


@pytest.mark.parametrize("depth", [7, 12])
def test_wide_one_hot_features_use_few_bytes_per_cell(depth):
    rng = np.random.default_rng(4)
    layout = HistogramLayout([1] * 150 + [63, 0] + [1] * 150)
    one_hot = np.eye(150, dtype=np.uint8)[rng.zipf(1.5, (2, 20_000)) % 150]
    numeric_bins = rng.integers(0, [64, 1], (20_000, 2)).astype(np.uint8)
    bins = np.hstack([one_hot[0], numeric_bins, one_hot[1]])
    labels = bins @ rng.normal(size=302)
    packed = list(
        blocks.pack(
            layout, [0], [labels.mean()], make_serialized_partition(bins, labels)
        )
    )
    assert len(pickle.dumps(packed)) < 20 * len(bins)

    cells = Cells.joined([block.cells[0] for block in packed])
    nodes, predictions = SplitRule(
        layout, Settings(max_depth=depth), np.ones(302, bool)
    ).grow_subtree(ROOT, cells)
    assert np.array_equal(Tree(nodes).predict(bins), predictions)
    assert np.array_equal(layout.predict(Tree(nodes).packed(), cells), predictions)
