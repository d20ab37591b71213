"""The boosting loop: aggregate labelled rows into cells, then grow one tree per model each round."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pricewright.boosting.binning import (
    DEFAULT_MAX_BINS,
    aggregate_cells,
    find_thresholds,
)
from pricewright.boosting.blocks import RowSampler
from pricewright.boosting.growing import TreeGrower, GrowingTree, ResourceLimits
from pricewright.boosting.settings import Settings
from pricewright.boosting.splits import HistogramLayout, SplitRule
from pricewright.boosting.trees import LEAF, Ensemble, Tree
from pricewright.functions.numbers import is_finite
from pricewright.sources.scratch import checkpoint_dataframe


class EmptyTrainingDataError(ValueError):
    """Raised when there are no rows or no features to train on."""


@dataclass(frozen=True)
class FitSpec:
    """One model to train, either on all rows or with one fold held out."""

    settings: Settings
    held_out_fold: int | None = None


def train(
    df: DataFrame,
    n_features: int,
    fits: Sequence[FitSpec],
    max_bins: int = DEFAULT_MAX_BINS,
    seed: int = 0,
    limits: ResourceLimits = ResourceLimits(),
) -> list[Ensemble]:
    """Train models on ``label`` and the ``features`` array, sharing each Spark job across all fits.

    Rows without a finite label are dropped. If a fit holds out a fold, ``df`` needs a ``fold_no``
    column, and that fold has no influence on the fit, including its bin thresholds. The input is
    scanned twice, so materialise it first if it is expensive to compute.
    """
    if not n_features:
        raise EmptyTrainingDataError("There are no features to train on.")
    df = df.filter(is_finite(col("label")))
    held_out_folds = list(dict.fromkeys(fit.held_out_fold for fit in fits))
    subset_by_fit = [held_out_folds.index(fit.held_out_fold) for fit in fits]
    thresholds = find_thresholds(df, n_features, max_bins, held_out_folds)
    layout = HistogramLayout(
        [max(map(len, feature_thresholds)) for feature_thresholds in zip(*thresholds)]
    )
    samples_rows = any(fit.settings.subsample < 1 for fit in fits)
    cells_df = checkpoint_dataframe(
        aggregate_cells(df, thresholds, held_out_folds, keep_labels_apart=samples_rows)
    )
    n_cells, n_rows, label_means = _compute_subset_stats(cells_df, len(held_out_folds))

    grower = TreeGrower(
        cells_df, sum(n_cells), layout, subset_by_fit, label_means, limits
    )
    trees_by_fit = [[] for _ in fits]
    try:
        for round_no in range(max(fit.settings.n_estimators for fit in fits)):
            active_trees = {
                fit_idx: _init_tree(fit, layout, (seed % 2**64, round_no))
                for fit_idx, fit in enumerate(fits)
                if round_no < fit.settings.n_estimators
            }
            for fit_idx, tree in grower.grow(active_trees).items():
                trees_by_fit[fit_idx].append(
                    _with_real_thresholds(
                        tree, layout, thresholds[subset_by_fit[fit_idx]]
                    )
                )
    finally:
        grower.release()
    return [
        Ensemble(label_means[subset], trees, n_rows[subset])
        for subset, trees in zip(subset_by_fit, trees_by_fit)
    ]


def _compute_subset_stats(cells_df: DataFrame, n_subsets: int) -> list[tuple]:
    """Return the cell counts, row counts and mean labels, each as a tuple ordered by subset."""
    stats_df = cells_df.groupBy("subset").agg(
        count("*"), F.sum("rows"), F.sum("label_sum") / F.sum("rows")
    )
    subset_stats = sorted(stats_df.collect())
    if len(subset_stats) < n_subsets:
        raise EmptyTrainingDataError("There are no rows to train on.")
    return list(zip(*subset_stats))[1:]


def _init_tree(
    fit: FitSpec, layout: HistogramLayout, seed: tuple[int, int]
) -> GrowingTree:
    n_sampled_features = max(1, int(fit.settings.colsample_bytree * layout.n_features))
    feature_mask = (
        np.random.default_rng(seed).permutation(layout.n_features) < n_sampled_features
    )
    row_sampler = RowSampler(fit.settings.subsample, seed)
    return GrowingTree(SplitRule(layout, fit.settings, feature_mask), row_sampler)


def _with_real_thresholds(
    tree: Tree, layout: HistogramLayout, thresholds: Sequence[np.ndarray]
) -> Tree:
    nodes = tree.nodes.copy()
    is_internal = nodes["feature"] != LEAF
    column_idx = layout.starts[nodes["feature"][is_internal]] + nodes["threshold"][
        is_internal
    ].astype(int)
    nodes["threshold"][is_internal] = np.concatenate([[np.nan], *thresholds])[
        column_idx
    ]
    return Tree(nodes)
