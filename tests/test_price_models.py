"""Tests for the ML jobs at full settings, checking holdout accuracy and recomputing their exported results."""

import functools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from pricewright.equivalent_sql import load_sql
from pricewright.plans import end_to_end, refresh, scoring, training, tuning
from pricewright.plans.offers import FROZEN_FEATURES
from pricewright.streaming.features import stream_price_scoring
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql


def reference_split(data_dir: str) -> pd.DataFrame:
    """Return the usable offers with ``split_name``, ``features`` and ``label``, computed by DuckDB."""
    tables = [
        run_sql(data_dir, load_sql(name)).df()
        for name in ("train_val_test_split", "feature_vectors")
    ]
    return pd.merge(*tables)


@pytest.fixture(scope="module")
def small_split(small_data) -> pd.DataFrame:
    return reference_split(small_data)


@pytest.fixture(scope="module")
def split(larger_data) -> pd.DataFrame:
    offers = reference_split(larger_data)
    assert (offers.split_name == "train").sum() > 10_000
    return offers


@pytest.fixture(scope="module")
def result_of(spark, larger_data, empty_data):
    """Return a cached report runner that also asserts empty input yields no rows and the same columns and types."""

    @functools.cache
    def run_report(report, data_dir: str = larger_data) -> DataFrame:
        result_df = report(spark, data_dir)
        empty_df = report(spark, empty_data)
        assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()
        return result_df

    return run_report


def part(split: pd.DataFrame, split_name: str) -> tuple[np.ndarray, np.ndarray]:
    subset = split[split.split_name == split_name]
    return np.stack(subset.features), subset.label.to_numpy()


def linear_fit_mae(split: pd.DataFrame) -> float:
    (x, y), (test_x, test_y) = part(split, "train"), part(split, "test")
    weights, *_ = np.linalg.lstsq(np.c_[x, np.ones(len(x))], y)
    return np.abs(test_y - test_x @ weights[:-1] - weights[-1]).mean()


def compute_relative_mae(scored: pd.DataFrame, mean_price: float) -> float:
    """Return the MAE relative to a mean-price baseline, over scored rows with a positive actual price."""
    valid = scored[scored.actual > 0].dropna(subset="predicted")
    return (valid.actual - valid.predicted).abs().mean() / (
        valid.actual - mean_price
    ).abs().mean()


@pytest.mark.parametrize(
    "job",
    [
        training.baseline_training_job,
        training.tuned_training_job,
        training.log_price_training_job,
    ],
    ids=lambda job: job.__name__,
)
def test_models_meet_accuracy_thresholds_on_test_set(result_of, split, job):
    scored = result_of(job).toPandas()
    test = split[split.split_name == "test"]
    assert dict(zip(scored.laptop_id, scored.actual)) == dict(
        zip(test.laptop_id, test.label)
    )
    assert compute_relative_mae(scored, part(split, "train")[1].mean()) <= 0.4
    assert (scored.residual.abs() / scored.actual).mean() <= 0.2
    assert scored.residual.abs().mean() < linear_fit_mae(split)


@pytest.mark.parametrize(
    ("query", "settings"),
    [
        (training.baseline_learning_curve, training.BASELINE_SETTINGS),
        (training.tuned_learning_curve, training.TUNED_SETTINGS),
    ],
    ids=["baseline", "tuned"],
)
def test_learning_curve_mae_decreases(
    result_of, small_data, small_split, query, settings
):
    n_rounds = settings.n_estimators
    curves = result_of(query, small_data).orderBy("round").toPandas()
    for name in ("train", "validation"):
        curve = curves[curves.split_name == name]
        labels = part(small_split, name)[1]
        mean_only_mae = np.abs(labels - part(small_split, "train")[1].mean()).mean()
        assert list(curve["round"]) == list(range(1, n_rounds + 1)) and set(
            curve.n
        ) == {len(labels)}
        np.testing.assert_allclose(curve.mean_only_mae, mean_only_mae)
        assert (
            curve.mae.iloc[-1]
            <= 0.4 * mean_only_mae
            < curve.mae.iloc[0]
            < 0.97 * mean_only_mae
        )
    train = curves[curves.split_name == "train"]
    relative_mae = (train.mae / train.mean_only_mae).to_numpy()
    assert (
        relative_mae[0] >= 0.99 - settings.learning_rate
        and relative_mae[-1] < relative_mae[n_rounds // 2 - 1]
    )
    if settings == training.TUNED_SETTINGS:
        assert (np.diff(relative_mae) < 0).all()


def test_exported_trees_match_statistics_recomputed_from_training_data(
    result_of, small_data, small_split
):
    x, y = part(small_split, "train")
    indicators = x[:, x.max(axis=0) <= 1]
    nodes = {
        (row.tree, row.node): row
        for row in result_of(training.tuned_trees, small_data).collect()
    }
    residuals = y - y.mean()

    def score_node(indices: np.ndarray) -> float:
        return residuals[indices].sum() ** 2 / (len(indices) + 1)

    def verify_subtree(tree_id: int, node_id: int, indices: np.ndarray) -> None:
        node = nodes.pop((tree_id, node_id))
        best_indicator_split = brute_force.find_best_split(
            indicators[indices], residuals[indices], 10
        )
        best_indicator_gain = (
            best_indicator_split[0] - score_node(indices) if best_indicator_split else 0
        )
        assert node.n == len(indices) >= 10 and node_id < 2**17
        if node.feature is None:
            assert node.leaf_value == pytest.approx(
                0.05 * residuals[indices].sum() / (node.n + 1)
            )
            assert best_indicator_gain <= 0.5 or node_id >= 2**16
            residuals[indices] -= node.leaf_value
            return
        is_left = x[indices, FROZEN_FEATURES.index(node.feature)] <= node.threshold
        assert node.gain == pytest.approx(
            score_node(indices[is_left])
            + score_node(indices[~is_left])
            - score_node(indices)
        )
        assert node.gain > 0.5 and node.gain >= best_indicator_gain * (1 - 1e-6)
        verify_subtree(tree_id, 2 * node_id, indices[is_left])
        verify_subtree(tree_id, 2 * node_id + 1, indices[~is_left])

    for tree_id in range(1, 71):
        verify_subtree(tree_id, 1, np.arange(len(y)))
    assert not nodes


def test_stumps_match_exhaustive_search(result_of, small_data, small_split):
    x, y = part(small_split, "train")
    actual = result_of(training.boosted_stumps, small_data).orderBy("round").toPandas()
    expected = np.array(brute_force.fit_stumps(x, y, 40, 0.3))
    feature_indices, (threshold, left, right) = (
        expected[:, 0].astype(int),
        expected[:, 1:].T,
    )
    assert list(actual.feature) == [FROZEN_FEATURES[i] for i in feature_indices]
    np.testing.assert_allclose(
        actual[["threshold", "left_step", "right_step"]], expected[:, 1:]
    )
    for name in ("train", "validation"):
        features, labels = part(small_split, name)
        staged_predictions = y.mean() + np.where(
            features[:, feature_indices] <= threshold, left, right
        ).cumsum(axis=1)
        np.testing.assert_allclose(
            actual[f"{name}_mae"],
            np.abs(labels[:, None] - staged_predictions).mean(axis=0),
        )


def test_grid_search_prefers_learning_rate_that_converges(
    result_of, small_data, small_split
):
    results = (
        result_of(tuning.grid_search_job, small_data).orderBy("candidate").toPandas()
    )
    relative_mse = -results.mean_score / np.log(part(small_split, "train")[1]).var()
    is_high_rate = results.learning_rate == 0.2
    fold_scores = results.filter(regex="^score_")
    assert list(results.max_depth) == [5, 5, 7, 7] and list(is_high_rate) == [
        False,
        True,
        False,
        True,
    ]
    assert (
        relative_mse[is_high_rate].between(0, 0.15).all()
        and relative_mse[~is_high_rate].between(0.45, 0.65).all()
    )
    assert list(results["rank"]) == [
        1 + (results.mean_score > s).sum() for s in results.mean_score
    ]
    np.testing.assert_allclose(results.mean_score, fold_scores.mean(axis=1))
    np.testing.assert_allclose(results.std_score, fold_scores.std(axis=1, ddof=0))


def test_saved_model_scores_delivered_offers(result_of, larger_data, split):
    scored = result_of(scoring.score_new_listings).toPandas()
    assert len(scored) == len(run_sql(larger_data, load_sql("csv_scan")).fetchall())
    assert scored.valid.sum() == len(
        run_sql(larger_data, load_sql("feature_job")).fetchall()
    )
    assert compute_relative_mae(scored, part(split, "train")[1].mean()) <= 0.45


def test_streamed_offers_are_scored_exactly_once(result_of, larger_data, split):
    scored = result_of(stream_price_scoring).toPandas()
    events = run_sql(larger_data, load_sql("stream_feature_job")).df()
    assert (
        sorted(scored.event_id) == sorted(events.event_id)
        and scored.predicted.notna().all()
    )
    assert compute_relative_mae(scored, part(split, "train")[1].mean()) <= 0.4


def test_end_to_end_pipeline_meets_accuracy_threshold_on_test_set(
    result_of, larger_data
):
    scored = result_of(end_to_end.raw_to_predictions_job).toPandas()
    n = (run_sql(larger_data, load_sql("feature_job")).df().price_euros > 0).sum()
    train, test = (scored[scored.split_name == name] for name in ("train", "test"))
    assert (len(scored), len(train), len(test)) == (
        n,
        n - math.ceil(n / 5),
        math.ceil(n / 5) // 2,
    )
    assert compute_relative_mae(test, train.actual.mean()) <= 0.45


def test_subsampling_respects_fractions_and_changes_scores(
    result_of, small_data, small_split
):
    results = (
        result_of(tuning.sampled_grid_search, small_data)
        .orderBy("subsample", "colsample_bytree")
        .toPandas()
    )
    assert list(zip(results.subsample, results.colsample_bytree)) == [
        (0.8, 0.8),
        (0.8, 1),
        (1, 0.8),
        (1, 1),
    ]
    np.testing.assert_allclose(results.row_share, results.subsample, atol=0.01)
    assert results.max_features.between(1, 20 * results.colsample_bytree).all()
    assert (
        (-results.mean_score / np.log(part(small_split, "train")[1]).var())
        .between(0, 0.15)
        .all()
    )
    assert sorted(results["rank"]) == [1, 2, 3, 4]
    unsampled = (
        result_of(tuning.grid_search_job, small_data)
        .where("candidate = 4")
        .toPandas()
        .filter(like="score")
    )
    np.testing.assert_allclose(results.filter(like="score").iloc[-1], unsampled.iloc[0])


def test_residual_diagnostics_match_test_set_residuals(result_of, split):
    diagnostics_df = result_of(training.training_residual_diagnostics)
    scored = diagnostics_df.where("part = 'residual'").toPandas()
    test = split[split.split_name == "test"]
    assert dict(zip(scored.i, scored.actual)) == dict(zip(test.laptop_id, test.label))
    assert (
        compute_relative_mae(
            scored.assign(predicted=scored.actual - scored.x),
            part(split, "train")[1].mean(),
        )
        <= 0.4
    )
    histogram_df = diagnostics_df.where("part = 'histogram'").select(
        "i", "lo", "hi", "n", "density"
    )
    density_df = diagnostics_df.where("part = 'density'").select(
        "i", "x", "density", "normal_density"
    )
    assert_same_rows(histogram_df.collect(), brute_force.histogram(scored.x.to_numpy()))
    assert_same_rows(density_df.collect(), brute_force.density(scored.x.to_numpy()))


def test_training_on_other_numeric_tables_uses_same_split(
    result_of, larger_data, split
):
    scored = result_of(training.numeric_table_training_job).toPandas()
    measured = split.merge(
        run_sql(larger_data, "SELECT laptop_id FROM laptop_measures").df()
    )
    for name, table, n_features, threshold in (
        ("selected", split, 20, 0.4),
        ("measures", measured, 9, 0.65),
    ):
        subset = scored[scored.table_name == name]
        test = table[table.split_name == "test"]
        assert sorted(subset.laptop_id) == sorted(test.laptop_id) and set(
            subset.n_features
        ) == {n_features}
        assert (
            np.isfinite(subset.predicted).all()
            and compute_relative_mae(subset, part(table, "train")[1].mean())
            <= threshold
        )


def test_refresh_evaluates_all_models_on_merged_catalogue(result_of, larger_data):
    metrics = result_of(refresh.model_refresh_job).toPandas()
    merged_sql = f"WITH offers AS ({load_sql('catalogue_upsert')}) FROM ({load_sql('valid_offers')})"
    prices = (
        run_sql(larger_data, f"{merged_sql} SELECT price_euros WHERE price_euros > 0")
        .df()
        .price_euros
    )
    n_holdout = math.ceil(len(prices) / 5)
    fresh = metrics[metrics.candidate == "fresh"]
    assert set(zip(metrics.split_name, metrics.n)) == {
        ("validation", (n_holdout + 1) // 2),
        ("test", n_holdout // 2),
    }
    assert (fresh.n_scored == fresh.n).all() and (
        fresh.mae <= 0.4 * (prices - prices.mean()).abs().mean()
    ).all()
    eligible = metrics[
        (metrics.split_name == "validation") & (metrics.n == metrics.n_scored)
    ]
    assert set(metrics[metrics.chosen].candidate) == {
        eligible.candidate[eligible.mae.idxmin()]
    }
