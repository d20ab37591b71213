"""Cross-validated grid search, with many fits sharing each pass over the data."""

from collections import ChainMap, Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple, replace
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricewright.boosting import scoring
from pricewright.boosting.binning import DEFAULT_MAX_BINS
from pricewright.boosting.settings import SETTINGS_SCHEMA, Settings
from pricewright.boosting.training import FitSpec, train
from pricewright.boosting.trees import Ensemble
from pricewright.sources.tables import create_small_table

Grid = Mapping[str, Sequence[float | None]]
FITS_PER_BATCH = 64
# A batch's models are held in memory until they are scored; a node takes 44 bytes.
NODES_PER_BATCH = 16_000_000


def expand_grid(grid: Grid) -> dict[Settings, int]:
    """Return the distinct candidates in sorted order, each mapped to its number of grid points.

    None means the default value, so several grid points can resolve to the same candidate.
    """
    points = (
        Settings.from_values(dict(zip(grid, point)))
        for point in product(*grid.values())
    )
    return dict(sorted(Counter(points).items()))


def build_candidate_table(spark: SparkSession, grid: Grid) -> DataFrame:
    """Return ``expand_grid`` as a DataFrame: a 1-based ``candidate`` ID, the settings and ``n_points``."""
    rows = [
        (candidate_id, *astuple(settings), n_points)
        for candidate_id, (settings, n_points) in enumerate(
            expand_grid(grid).items(), 1
        )
    ]
    return create_small_table(
        spark, rows, f"candidate int, {SETTINGS_SCHEMA}, n_points int"
    )


def plan_batches(
    grid: Grid, n_folds: int, fits_per_batch: int = FITS_PER_BATCH
) -> list[dict[int, Settings]]:
    """Split the candidates, keyed by ID, into batches for ``cross_validate``.

    Candidates that share a fit stay together. Those that subsample rows are batched separately,
    because they prevent a batch from aggregating rows with different labels.
    """
    fit_groups = _group_by_shared_fit(dict(enumerate(expand_grid(grid), 1)))
    batches: list[list[Settings]] = []
    for settings in sorted(fit_groups, key=_samples_rows):
        if batches and _can_share_batch(
            [*batches[-1], settings], n_folds, fits_per_batch
        ):
            batches[-1].append(settings)
        else:
            batches.append([settings])
    return [
        dict(ChainMap(*(fit_groups[settings] for settings in batch)))
        for batch in batches
    ]


def cross_validate(
    rows: DataFrame,
    n_features: int,
    candidates: Mapping[int, Settings],
    n_folds: int,
    seed: int = 0,
    max_bins: int = DEFAULT_MAX_BINS,
) -> DataFrame:
    """Return the ``score`` (negative held-out MSE) for each ``candidate`` and ``fold_no``.

    ``row_share`` is the mean fraction of training rows sampled per tree, and ``max_features`` is
    the most features any one tree splits on. ``rows`` must have ``label``, ``features`` and
    ``fold_no`` columns. Candidates that differ only in ``n_estimators`` share one fit, which is
    evaluated at each candidate's tree count.
    """
    fit_groups = _group_by_shared_fit(candidates)
    fits = [
        FitSpec(settings, fold) for fold in range(n_folds) for settings in fit_groups
    ]
    ensembles = dict(zip(fits, train(rows, n_features, fits, max_bins, seed)))
    candidate_stages_df = create_small_table(
        rows.sparkSession,
        [
            (
                candidate_id,
                fold,
                model_idx,
                candidate.n_estimators,
                *_get_sampling_stats(
                    ensembles[FitSpec(fit_settings, fold)], candidate.n_estimators
                ),
            )
            for model_idx, (fit_settings, group) in enumerate(fit_groups.items())
            for candidate_id, candidate in group.items()
            for fold in range(n_folds)
        ],
        "candidate int, fold_no int, model int, stage int, row_share double, max_features int",
    )

    def compute_fold_errors(fold: int) -> DataFrame:
        models = [ensembles[FitSpec(settings, fold)] for settings in fit_groups]
        held_out_df = rows.filter(col("fold_no") == fold).withColumn(
            "part", lit(str(fold))
        )
        return scoring.compute_stage_errors(
            held_out_df, scoring.iter_stages(models), len(models), ["mse"]
        )

    errors_df = reduce(DataFrame.union, map(compute_fold_errors, range(n_folds)))
    stage_scores_df = errors_df.withColumns(
        {"fold_no": col("part").cast("int"), "score": -col("mse")}
    )
    candidate_scores_df = stage_scores_df.join(
        candidate_stages_df, ["fold_no", "model", "stage"]
    )
    return candidate_scores_df.select(
        "candidate", "fold_no", "score", "row_share", "max_features"
    )


def _get_sampling_stats(ensemble: Ensemble, n_trees: int) -> tuple[float, int]:
    trees = ensemble.trees[:n_trees]
    n_sampled = sum(int(tree.nodes["n"][0]) for tree in trees)
    return n_sampled / (n_trees * ensemble.n_rows), max(
        tree.n_features_used() for tree in trees
    )


def _samples_rows(settings: Settings) -> bool:
    return settings.subsample < 1


def _can_share_batch(
    batch: Sequence[Settings], n_folds: int, fits_per_batch: int
) -> bool:
    max_nodes = n_folds * sum(s.n_estimators * 2 ** (s.max_depth + 1) for s in batch)
    same_sampling_mode = len(set(map(_samples_rows, batch))) == 1
    return (
        same_sampling_mode
        and len(batch) * n_folds <= fits_per_batch
        and max_nodes <= NODES_PER_BATCH
    )


def _group_by_shared_fit(
    candidates: Mapping[int, Settings],
) -> dict[Settings, dict[int, Settings]]:
    """Group candidates that differ only in ``n_estimators``, keyed by the one with the most trees."""
    fit_groups = defaultdict(dict)
    for candidate_id, settings in candidates.items():
        fit_groups[replace(settings, n_estimators=1)][candidate_id] = settings
    return {max(group.values()): group for group in fit_groups.values()}
