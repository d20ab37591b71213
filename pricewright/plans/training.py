"""Price model training jobs and evaluation reports."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial, reduce, wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, log, when

from pricewright.boosting.binning import DEFAULT_MAX_BINS
from pricewright.boosting.estimator import BoostedTrees, BoostedTreesModel
from pricewright.boosting.settings import Settings
from pricewright.boosting.stumps import boost_stumps
from pricewright.boosting.training import EmptyTrainingDataError
from pricewright.functions.metrics import mae, mape, r2
from pricewright.operators import evaluation
from pricewright.operators.columns import assemble_features
from pricewright.operators.distributions import histogram, kernel_density
from pricewright.operators.encoding import MAX_INDICATORS
from pricewright.operators.splitting import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    VALIDATION,
    split_train_validation_test,
)
from pricewright.plans.offers import (
    CATEGORIES,
    FROZEN_FEATURES,
    KEY,
    NUMBERS,
    PRICE,
    build_clean_table,
    build_feature_table,
    build_model_table,
    read_valid_offers,
)
from pricewright.plans.selection import select_features
from pricewright.plans.splits import (
    filter_usable_prices,
    filter_by_split,
    split_model_table,
)
from pricewright.plans.training_table import read_training_table
from pricewright.session import run_concurrently
from pricewright.sources.csv import write_csv
from pricewright.sources.scratch import materialized, scratch_folder
from pricewright.sources.tables import (
    read_table,
    create_small_table,
    write_table,
    write_tables,
)

BASELINE_SETTINGS = Settings()
TUNED_SETTINGS = Settings(
    n_estimators=70, max_depth=16, learning_rate=0.05, min_child_weight=10, gamma=0.5
)
STUMP_ROUNDS = 40
_PREDICTIONS_SCHEMA = "laptop_id long, actual double, predicted double, residual double"
_CURVE_SCHEMA = "split_name string, round int, n long, mean_only_mae double, mae double"

Report = Callable[..., DataFrame]


def empty_if_untrainable(schema: str) -> Callable[[Report], Report]:
    """Decorate a report to return an empty DataFrame instead of raising when there is no training data."""

    def decorator(report: Report) -> Report:
        @wraps(report)
        def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return report(spark, *args, **kwargs)
            except EmptyTrainingDataError:
                return create_small_table(spark, [], schema)

        return wrapper

    return decorator


def fit_price_model(
    split: DataFrame,
    settings: Settings,
    features: Sequence[str] = FROZEN_FEATURES,
    log_price: bool = False,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_MAX_BINS,
) -> BoostedTreesModel:
    """Fit a price model on the training split. Its ``predicted`` output column is always in euros."""
    estimator = BoostedTrees(
        inputCols=list(features),
        labelCol=PRICE,
        log_label=log_price,
        predictionCol="predicted",
        rawPredictionCol="log_predicted" if log_price else None,
        seed=seed,
        max_bins=max_bins,
        **asdict(settings),
    )
    return estimator.fit(filter_by_split(split, TRAIN))


def learning_curve(
    model: BoostedTreesModel, split: DataFrame, metrics: Sequence[str] = ("mae",)
) -> DataFrame:
    """Return training and validation error per boosting round, with the MAE of a mean-only baseline."""
    curve = model.learning_curve(
        filter_by_split(split, TRAIN, VALIDATION), "split_name", metrics
    )
    initial_mae = first("mae").over(Window.partitionBy("split_name").orderBy("round"))
    curve = curve.select(
        "split_name", "round", "n", initial_mae.alias("mean_only_mae"), *metrics
    )
    return curve.filter(col("round") > 0)


def store_model_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the catalogue's model table, including IDs, to a new CSV folder and return its path."""
    folder = scratch_folder(spark, "model")
    write_csv(build_model_table(read_valid_offers(spark, data_dir)), folder)
    return folder


def run_training_job(
    spark: SparkSession,
    table_csv: str,
    output_dir: str,
    settings: Settings = BASELINE_SETTINGS,
    log_price: bool = False,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_MAX_BINS,
    label: str = PRICE,
    key: str | None = None,
    splits: DataFrame | None = None,
) -> DataFrame:
    """Train a model on a numeric CSV table, then write and return its test set ``predictions``.

    All columns except the label and row key are features. The job also writes the ``model``, its
    ``learning_curve``, and the test set's ``metrics``, ``residual_histogram`` and
    ``residual_density``. With ``log_price``, the model and learning curve use the log scale and
    all other outputs are converted back to euros. Rows are split 80/10/10 unless ``splits``
    maps each ``laptop_id`` to a ``split_name``.
    """
    table = read_training_table(spark, table_csv, output_dir, label, key)
    if splits is None:
        split = split_train_validation_test(table.rows, [KEY], seed=seed)
    else:
        split = materialized(table.rows.join(splits.select(KEY, "split_name"), KEY))
    model = fit_price_model(split, settings, table.inputs, log_price, seed, max_bins)
    log_columns = [log(PRICE).alias("log_actual"), "log_predicted"] if log_price else []
    scored = model.transform(filter_by_split(split, TEST))
    scored = scored.select(KEY, col(PRICE).alias("actual"), *log_columns, "predicted")
    scored = scored.withColumn("residual", evaluation.residual())
    predictions = write_table(scored, f"{output_dir}/predictions")

    reports = {
        "metrics": partial(evaluation.evaluate, predictions),
        "learning_curve": partial(
            learning_curve, model, split, ["mae", "mse", "logloss"]
        ),
        "residual_histogram": partial(histogram, predictions, col("residual")),
        "residual_density": partial(kernel_density, predictions, col("residual")),
    }
    save_model = partial(table.save_model, model, f"{output_dir}/model")
    *tables, _ = run_concurrently(spark, *reports.values(), save_model)
    write_tables(spark, output_dir, dict(zip(reports, tables)))
    return predictions


@empty_if_untrainable(_PREDICTIONS_SCHEMA)
def baseline_training_job(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_MAX_BINS
) -> DataFrame:
    """Train a model with default hyperparameters and return its test set predictions."""
    model_csv = store_model_csv(spark, data_dir)
    output_dir = scratch_folder(spark, "training")
    return run_training_job(
        spark, model_csv, output_dir, BASELINE_SETTINGS, max_bins=max_bins
    )


@empty_if_untrainable(_PREDICTIONS_SCHEMA)
def tuned_training_job(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_MAX_BINS
) -> DataFrame:
    """Train the tuned model (deep, regularised trees) and return its test set predictions."""
    model_csv = store_model_csv(spark, data_dir)
    output_dir = scratch_folder(spark, "training")
    return run_training_job(
        spark, model_csv, output_dir, TUNED_SETTINGS, max_bins=max_bins
    )


@empty_if_untrainable(
    "laptop_id long, actual double, log_actual double, log_predicted double, predicted double, residual double"
)
def log_price_training_job(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_MAX_BINS
) -> DataFrame:
    """Train the tuned model on log price and return its test set predictions."""
    model_csv = store_model_csv(spark, data_dir)
    output_dir = scratch_folder(spark, "training")
    return run_training_job(
        spark, model_csv, output_dir, TUNED_SETTINGS, log_price=True, max_bins=max_bins
    )


def numeric_table_training_job(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_MAX_BINS
) -> DataFrame:
    """Return baseline test predictions for two alternative feature tables, using the catalogue's split.

    ``selected`` holds the features most correlated with price; ``measures`` holds additional measurements.
    """
    valid_offers = materialized(read_valid_offers(spark, data_dir))
    split = split_train_validation_test(filter_usable_prices(valid_offers), [KEY])
    tables = {
        "selected": build_feature_table(
            split, [*select_features(valid_offers), PRICE], keep=[KEY]
        ),
        "measures": read_table(spark, data_dir, "laptop_measures").join(
            split.select(KEY, PRICE), KEY
        ),
    }

    def train_and_predict(name: str, table: DataFrame) -> DataFrame:
        folder = scratch_folder(spark, name)
        job = empty_if_untrainable(_PREDICTIONS_SCHEMA)(run_training_job)
        write_csv(table, f"{folder}/table")
        scored = job(
            spark,
            f"{folder}/table",
            f"{folder}/training",
            max_bins=max_bins,
            splits=split,
        )
        n_features = lit(len(table.columns) - 2).alias("n_features")
        return scored.select(
            lit(name).alias("table_name"),
            KEY,
            n_features,
            "actual",
            "predicted",
            "residual",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(train_and_predict, *entry) for entry in tables.items())
        ),
    )


def residual_diagnostics(predictions: DataFrame) -> DataFrame:
    """Union the residuals of materialized predictions with their histogram and kernel density estimate.

    ``i`` is the laptop ID, bin index or point index. Columns that do not apply to a ``part`` are null.
    """
    residual = col("residual")
    bins, density_points = run_concurrently(
        predictions.sparkSession,
        partial(histogram, predictions, residual),
        partial(kernel_density, predictions, residual),
    )
    parts = {
        "residual": predictions.select(
            col(KEY).alias("i"), "actual", residual.alias("x")
        ),
        "histogram": bins.select(col("bin").alias("i"), "lo", "hi", "n", "density"),
        "density": density_points.select("i", "x", "density", "normal_density"),
    }
    tagged_parts = (
        df.select(lit(name).alias("part"), "*") for name, df in parts.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_parts
    )


@empty_if_untrainable(
    "part string, i long, actual double, x double, lo double, hi double, n long, density double, "
    "normal_density double"
)
def training_residual_diagnostics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TUNED_SETTINGS,
    max_bins: int = DEFAULT_MAX_BINS,
) -> DataFrame:
    """Train a model and return its test residuals with their histogram, density and zero-mean normal curve."""
    split = split_model_table(spark, data_dir)
    scored = fit_price_model(split, settings, max_bins=max_bins).transform(
        filter_by_split(split, TEST)
    )
    scored = scored.select(KEY, col(PRICE).alias("actual"), "predicted")
    return residual_diagnostics(
        materialized(scored.withColumn("residual", evaluation.residual()))
    )


@empty_if_untrainable(_CURVE_SCHEMA)
def baseline_learning_curve(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_MAX_BINS
) -> DataFrame:
    """Return the baseline model's training and validation error per round, to check for overfitting."""
    split = split_model_table(spark, data_dir)
    return learning_curve(
        fit_price_model(split, BASELINE_SETTINGS, max_bins=max_bins), split
    )


@empty_if_untrainable(_CURVE_SCHEMA)
def tuned_learning_curve(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_MAX_BINS
) -> DataFrame:
    """Return the tuned model's training and validation error per round, to check for convergence."""
    split = split_model_table(spark, data_dir)
    return learning_curve(
        fit_price_model(split, TUNED_SETTINGS, max_bins=max_bins), split
    )


@empty_if_untrainable(
    "tree int, node long, n long, feature string, threshold double, gain double, leaf_value double"
)
def tuned_trees(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_MAX_BINS
) -> DataFrame:
    """Write the tuned model as a node table and return its trees, excluding the base score."""
    model = fit_price_model(
        split_model_table(spark, data_dir), TUNED_SETTINGS, max_bins=max_bins
    )
    nodes = write_table(model.node_table(spark), scratch_folder(spark, "nodes"))
    return nodes.filter(col("tree") > 0)


def boosted_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an additive model of decision stumps to show each feature's price contribution in euros."""
    split = split_model_table(spark, data_dir)
    train_df = assemble_features(
        filter_by_split(split, TRAIN), FROZEN_FEATURES, label=PRICE
    )
    stumps, ensemble = boost_stumps(
        train_df, STUMP_ROUNDS, BASELINE_SETTINGS.learning_rate
    )
    stumps_df = create_small_table(
        spark,
        [
            (round_no, FROZEN_FEATURES[feature_index], *rest)
            for round_no, (feature_index, *rest) in enumerate(stumps, 1)
        ],
        "round int, feature string, threshold double, left_step double, right_step double",
    )
    model = BoostedTreesModel(ensemble, inputCols=FROZEN_FEATURES, labelCol=PRICE)
    curve = model.learning_curve(
        filter_by_split(split, TRAIN, VALIDATION), "split_name"
    )
    mae_by_round = curve.groupBy("round").agg(
        *(
            F.max(when(col("split_name") == name, col("mae"))).alias(f"{name}_mae")
            for name in (TRAIN, VALIDATION)
        )
    )
    return stumps_df.join(mae_by_round, "round")


@empty_if_untrainable(
    "feature_set string, n_features int, n_test long, mean_only_mae double, mae double, mape double, r2 double"
)
def feature_set_comparison(
    spark: SparkSession,
    data_dir: str,
    max_bins: int = DEFAULT_MAX_BINS,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Evaluate the baseline model on three feature sets to measure the effect of keeping only 20 features."""
    valid_offers = materialized(read_valid_offers(spark, data_dir))
    split = split_train_validation_test(filter_usable_prices(valid_offers), [KEY])
    all_columns = build_clean_table(
        valid_offers.select(*NUMBERS, *CATEGORIES.values()), max_indicators
    ).columns
    feature_sets = {
        "frozen": FROZEN_FEATURES,
        "selected": select_features(filter_by_split(split, TRAIN)),
        "all": [name for name in all_columns if name != PRICE],
    }

    def evaluate_feature_set(name: str, features: Sequence[str]) -> DataFrame:
        table = build_feature_table(split, [*features, PRICE], keep=["split_name"])
        model = fit_price_model(table, BASELINE_SETTINGS, features, max_bins=max_bins)
        actual = col(PRICE)
        predicted = col("predicted")
        return model.transform(filter_by_split(table, TEST)).agg(
            lit(name).alias("feature_set"),
            lit(len(features)).alias("n_features"),
            count("*").alias("n_test"),
            mae(actual, lit(model.ensemble.start)).alias("mean_only_mae"),
            mae(actual, predicted).alias("mae"),
            mape(actual, predicted).alias("mape"),
            r2(actual, predicted).alias("r2"),
        )

    results = run_concurrently(
        spark,
        *(partial(evaluate_feature_set, *entry) for entry in feature_sets.items()),
    )
    return reduce(DataFrame.union, results)
