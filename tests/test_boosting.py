from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from pricewright.boosting import search
from pricewright.boosting.binning import find_thresholds
from pricewright.boosting.estimator import BoostedTrees, BoostedTreesModel
from pricewright.boosting.growing import TreeGrower, ResourceLimits
from pricewright.boosting.node_tables import ExternalModels, to_node_table
from pricewright.boosting.settings import Settings
from pricewright.boosting.stumps import boost_stumps
from pricewright.boosting.training import FitSpec, train
from pricewright.operators.columns import assemble_features
from pricewright.operators.encoding import IndicatorEncoder
from pricewright.operators.scaling import ColumnScaler
from pricewright.operators.selection import CorrelationSelector
from tests import brute_force
from tests.helpers import assert_same_rows, rows

FEATURE_NAMES = ["size", "flag", "opposite", "patchy", "constant"]
SETTINGS = Settings(n_estimators=3, max_depth=5, min_child_weight=4, gamma=2.0)


@pytest.fixture(scope="module")
def sample() -> tuple[np.ndarray, np.ndarray]:
    """Return (features, labels) with ties, missing values and a constant column; a third of the rows have identical features."""
    rng = np.random.default_rng(7)
    size = rng.integers(-5, 20, 300) / 2
    flag = rng.integers(0, 2, 300)
    nullable_feature = np.where(rng.random(300) < 0.2, np.nan, rng.integers(0, 4, 300))
    x = np.column_stack([size, flag, 1 - flag, nullable_feature, np.full(300, 229.9)])
    x[:100] = x[0]
    return x, 3 * x[:, 0] * x[:, 1] + 9 * np.isnan(x[:, 3]) + rng.normal(0, 2, 300)


@pytest.fixture(scope="module")
def table(spark, sample):
    x, y = sample
    records = [
        (*(None if np.isnan(v) else float(v) for v in features), float(label), i % 3)
        for i, (features, label) in enumerate(zip(x, y))
    ]
    schema = (
        ", ".join(f"{name} double" for name in [*FEATURE_NAMES, "label"])
        + ", fold_no int"
    )
    return spark.createDataFrame(records, schema).checkpoint()


@pytest.fixture(scope="module")
def vectors(table):
    return assemble_features(table, FEATURE_NAMES, label="label", fold_no="fold_no")


@pytest.fixture(scope="module")
def model(table):
    return BoostedTrees(inputCols=FEATURE_NAMES, **vars(SETTINGS)).fit(table)


def node_rows(spark, ensemble) -> list[tuple]:
    return to_node_table(spark, ensemble, FEATURE_NAMES).filter("tree > 0").collect()


def expected_node_rows(x, y, settings) -> list[tuple]:
    nodes, _ = brute_force.fit_boosted_trees(x, y, settings)
    return [
        (*node[:3], None if node[3] is None else FEATURE_NAMES[node[3]], *node[4:])
        for node in nodes
    ]


def predict(ensemble, x) -> np.ndarray:
    return ensemble.start + sum(tree.predict(x) for tree in ensemble.trees)


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param(ResourceLimits(), id="subtrees in tasks"),
        pytest.param(
            ResourceLimits(cells_worth_a_task=1, cells_worth_a_pass=40), id="both ways"
        ),
        pytest.param(ResourceLimits(cells_worth_a_pass=1), id="histograms only"),
        pytest.param(
            ResourceLimits(task_bytes=600, histogram_bytes=2000), id="little memory"
        ),
    ],
)
def test_trees_match_brute_force_regardless_of_resource_limits(
    spark, sample, vectors, limits
):
    (ensemble,) = train(vectors, len(FEATURE_NAMES), [FitSpec(SETTINGS)], limits=limits)
    assert ensemble.start == pytest.approx(sample[1].mean())
    assert_same_rows(node_rows(spark, ensemble), expected_node_rows(*sample, SETTINGS))


def test_batched_fits_are_independent(spark, sample, vectors):
    x, y = sample
    fits = [
        FitSpec(replace(SETTINGS, n_estimators=12, max_depth=2), 0),
        FitSpec(replace(SETTINGS, max_depth=1), 1),
        FitSpec(replace(SETTINGS, gamma=1e9), 2),
    ]
    for fit, ensemble in zip(fits, train(vectors, len(FEATURE_NAMES), fits)):
        train_mask = np.arange(len(y)) % 3 != fit.held_out_fold
        expected = expected_node_rows(x[train_mask], y[train_mask], fit.settings)
        assert_same_rows(node_rows(spark, ensemble), expected)


@pytest.mark.parametrize(
    ("gamma", "expected"), [(0.0, [5, 5, 7, 7]), (70.0, [6, 6, 6, 6])]
)
def test_single_split_matches_hand_computed_predictions(spark, gamma, expected):
    df = spark.createDataFrame([(0, 0), (0, 2), (1, 10), (1, 12)], "x int, label int")
    fitted = BoostedTrees(n_estimators=1, max_depth=1, gamma=gamma).fit(df)
    assert [row[-1] for row in rows(fitted.transform(df))] == pytest.approx(expected)


def test_row_and_feature_sampling_is_per_tree_and_deterministic(spark, vectors):
    fit = FitSpec(
        replace(SETTINGS, n_estimators=5, subsample=0.5, colsample_bytree=0.4)
    )
    (ensemble,) = train(vectors, len(FEATURE_NAMES), [fit])
    root_sizes = [tree.nodes["n"][0] for tree in ensemble.trees]
    features_per_tree = [set(tree.nodes["feature"]) - {-1} for tree in ensemble.trees]
    assert all(115 < n < 185 for n in root_sizes) and len(set(root_sizes)) > 1
    assert max(map(len, features_per_tree)) <= 2 < len(set.union(*features_per_tree))
    (repartitioned_ensemble,) = train(vectors.repartition(3), len(FEATURE_NAMES), [fit])
    assert_same_rows(
        node_rows(spark, repartitioned_ensemble), node_rows(spark, ensemble)
    )


def test_subsampled_trees_are_independent_of_block_count(spark, vectors):
    vectors_with_duplicates = vectors.withColumn("label", F.round(col("label") / 8))
    fits = [FitSpec(replace(SETTINGS, gamma=0.0, subsample=0.8))]
    (two_block_ensemble,) = train(vectors_with_duplicates, len(FEATURE_NAMES), fits)
    (four_block_ensemble,) = train(
        vectors_with_duplicates,
        len(FEATURE_NAMES),
        fits,
        limits=ResourceLimits(cells_worth_a_task=1),
    )
    assert_same_rows(
        node_rows(spark, four_block_ensemble), node_rows(spark, two_block_ensemble)
    )
    assert all(210 < tree.nodes["n"][0] < 270 for tree in two_block_ensemble.trees)


def test_training_recovers_from_cache_eviction(spark, vectors, monkeypatch):
    fits = [FitSpec(replace(SETTINGS, n_estimators=12, max_depth=2, subsample=0.7))]
    (baseline,) = train(vectors, len(FEATURE_NAMES), fits)
    original_grow = TreeGrower.grow

    def evict_cache_and_grow(grower, trees):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_grow(grower, trees)

    monkeypatch.setattr(TreeGrower, "grow", evict_cache_and_grow)
    (recovered,) = train(vectors, len(FEATURE_NAMES), fits)
    assert_same_rows(node_rows(spark, recovered), node_rows(spark, baseline))


def test_high_cardinality_features_are_binned_at_exact_quantiles(spark):
    df = spark.range(1, 1001).selectExpr(
        "array(double(id), double(id % 3)) AS features"
    )
    ((high_cardinality_edges, low_cardinality_edges),) = find_thresholds(
        df, 2, max_bins=4
    )
    assert high_cardinality_edges.tolist() == [
        250,
        500,
        750,
    ] and low_cardinality_edges.tolist() == [0, 1]


@pytest.mark.parametrize("n_values", [64, 65, 5000])
def test_dominant_value_gets_own_bin_and_remaining_bins_are_balanced(spark, n_values):
    dominant_values = [0, n_values // 3, n_values - 1]
    features = [
        when(col("id") < n_values, col("id")).otherwise(value)
        for value in dominant_values
    ]
    table = spark.range(200_000).select(
        array(*features).cast("array<double>").alias("features")
    )
    (thresholds,) = find_thresholds(table, 3, max_bins=64)
    for value, edges in zip(dominant_values, thresholds):
        bins = np.searchsorted(edges, np.arange(n_values))
        bin_sizes = np.bincount(bins)
        assert len(edges) == 63 and bin_sizes[bins[value]] == 1
        assert (
            len(bin_sizes) == 64
            and 1 <= bin_sizes.min()
            and bin_sizes.max() <= 2 * n_values / 63
        )


@pytest.mark.parametrize("labels", [[4.0], [1.0, 7.0]])
def test_predicts_mean_when_no_split_thresholds_exist(spark, labels):
    df = spark.createDataFrame(
        [(1, None, y) for y in labels], "same int, absent double, label double"
    )
    scored = BoostedTrees(n_estimators=2).fit(df).transform(df)
    assert {row.prediction for row in scored.collect()} == {4.0}


def test_training_requires_at_least_one_labeled_row(table):
    with pytest.raises(ValueError, match="no rows"):
        BoostedTrees(inputCols=FEATURE_NAMES).fit(
            table.withColumn("label", lit(float("nan")))
        )


@pytest.mark.parametrize("values", [{"max_depth": 0}, {"subsample": 1.5}, {"depth": 3}])
def test_rejects_invalid_settings(values):
    with pytest.raises(ValueError):
        Settings.from_values(values)


def test_predictions_and_learning_curve_match_brute_force(sample, table, model):
    x, y = sample
    staged_predictions = [np.full(len(y), y.mean())] + [
        brute_force.fit_boosted_trees(x, y, replace(SETTINGS, n_estimators=n))[1]
        for n in (1, 2, 3)
    ]
    scored = model.transform(table).select("label", "prediction")
    assert_same_rows(
        scored.collect(), list(zip(y.tolist(), staged_predictions[-1].tolist()))
    )
    curve = model.learning_curve(
        table.withColumn("set", lit("all")), "set", ["mae", "mse"]
    )
    expected = [
        (
            "all",
            n,
            len(y),
            float(np.abs(y - y_pred).mean()),
            float(np.square(y - y_pred).mean()),
        )
        for n, y_pred in enumerate(staged_predictions)
    ]
    assert_same_rows(curve.collect(), expected)


def test_logloss_decreases_for_binary_labels(table):
    binary_df = table.withColumns({"label": col("flag"), "set": lit("all")})
    fitted = BoostedTrees(inputCols=["opposite"], n_estimators=3).fit(binary_df)
    losses = [
        row[-1] for row in rows(fitted.learning_curve(binary_df, "set", ["logloss"]))
    ]
    base_rate = fitted.ensemble.start
    assert losses[0] == pytest.approx(
        -base_rate * np.log(base_rate) - (1 - base_rate) * np.log(1 - base_rate)
    )
    assert losses == sorted(losses, reverse=True)


def test_model_save_load_round_trip(spark, table, model, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded = BoostedTreesModel.load(str(tmp_path / "model"))
    assert loaded.settings() == SETTINGS and loaded.getInputCols() == FEATURE_NAMES
    assert rows(loaded.transform(table)) == rows(model.transform(table))
    assert rows(loaded.node_table(spark)) == rows(model.node_table(spark))


def test_paginated_scoring_matches_single_page_scoring(spark, vectors, model):
    nodes = model.node_table(spark).withColumn("model_id", explode(lit([5, 9])))
    max_tree_nodes = max(len(tree.nodes) for tree in model.ensemble.trees)
    single_page = ExternalModels(nodes, FEATURE_NAMES)
    paginated = ExternalModels(nodes, FEATURE_NAMES, 2 * max_tree_nodes)
    assert rows(paginated.predict(vectors)) == rows(single_page.predict(vectors))
    assert_same_rows(
        paginated.errors_by_tree(vectors).collect(),
        single_page.errors_by_tree(vectors).collect(),
    )


def test_pipeline_save_load_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [
            (kind, float(size), size + 10.0 * (kind == "A"))
            for kind in "Aa."
            for size in range(6)
        ],
        "kind string, size double, label double",
    )
    stages = [
        IndicatorEncoder(inputCols=["kind"]),
        ColumnScaler(inputCols=["size"]),
        CorrelationSelector(numFeatures=3),
        BoostedTrees(n_estimators=2),
    ]
    fitted = Pipeline(stages=stages).fit(df)
    fitted.save(str(tmp_path / "stages"))
    result = PipelineModel.load(str(tmp_path / "stages")).transform(df)
    assert result.columns == ["kind_a", "kind_.", "kind_A", "label", "prediction"]
    assert rows(result) == rows(fitted.transform(df))


def test_spark_cross_validator_can_tune_the_estimator(table):
    estimator = BoostedTrees(inputCols=FEATURE_NAMES, n_estimators=1)
    grid = ParamGridBuilder().addGrid(estimator.learning_rate, [0.01, 0.9]).build()
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        numFolds=2,
    )
    assert validator.fit(table).bestModel.settings().learning_rate == 0.9


def test_cross_validation_does_not_leak_held_out_fold(sample, vectors):
    x, y = sample
    grid = {"n_estimators": [1, 3], "max_depth": [2], "subsample": [0.8, 1.0, None]}
    candidates = dict(enumerate(search.expand_grid(grid), 1))
    max_bins = 6
    assert len(candidates) == 4
    expected = []
    for fold in range(3):
        train_df = vectors.filter(col("fold_no") != fold)
        fits = [FitSpec(settings) for settings in candidates.values()]
        for candidate_id, ensemble in zip(
            candidates, train(train_df, len(FEATURE_NAMES), fits, max_bins)
        ):
            mse = np.square(y - predict(ensemble, x))[fold::3].mean()
            mean_sampled_rows = np.mean([tree.nodes["n"][0] for tree in ensemble.trees])
            max_features_used = max(
                len(set(tree.nodes["feature"]) - {-1}) for tree in ensemble.trees
            )
            expected.append(
                (
                    candidate_id,
                    fold,
                    -float(mse),
                    float(mean_sampled_rows / 200),
                    max_features_used,
                )
            )
    scores = search.cross_validate(
        vectors, len(FEATURE_NAMES), candidates, 3, max_bins=max_bins
    )
    assert_same_rows(scores.collect(), expected)
    thresholds_per_fold = find_thresholds(
        vectors, len(FEATURE_NAMES), max_bins, held_out=range(3)
    )
    assert len({tuple(thresholds[0]) for thresholds in thresholds_per_fold}) > 1


def test_batches_cover_each_candidate_once():
    grid = {
        "n_estimators": [4, 9],
        "gamma": [0.1, 0.2, 0.3],
        "subsample": [0.8, 1.0, None],
    }
    batches = search.plan_batches(grid, n_folds=4, fits_per_batch=8)
    assert sorted(candidate_id for batch in batches for candidate_id in batch) == list(
        range(1, 13)
    )
    assert all(
        len({settings.subsample for settings in batch.values()}) == 1
        for batch in batches
    )
    assert sum(search.expand_grid(grid).values()) == 18
    assert (
        len(batches) == 4
        and len(search.plan_batches({**grid, "max_depth": [20]}, 4)) == 6
    )


@pytest.mark.parametrize(
    "max_paired_values", [2048, 0], ids=["pair counts", "repeated scans"]
)
def test_stumps_match_brute_force(sample, table, max_paired_values):
    x, y = sample
    imputed_df = assemble_features(table.fillna(-1.0), FEATURE_NAMES, label="label")
    stumps, _ = boost_stumps(imputed_df, 4, 0.3, max_paired_values)
    expected = brute_force.fit_stumps(np.nan_to_num(x, nan=-1), y, 4, 0.3)
    np.testing.assert_allclose(stumps, expected, rtol=1e-9)


@pytest.mark.parametrize(
    "max_paired_values", [2048, 0], ids=["pair counts", "repeated scans"]
)
def test_constant_features_produce_no_stumps(table, max_paired_values):
    constant_df = assemble_features(table, ["constant"], label="label")
    assert boost_stumps(constant_df, 4, 0.3, max_paired_values)[0] == []
