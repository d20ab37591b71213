"""End-to-end pipeline from raw CSV files to price predictions, with stage outputs cached for reruns."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.boosting.binning import DEFAULT_MAX_BINS
from pricewright.boosting.estimator import BoostedTreesModel
from pricewright.boosting.settings import Settings
from pricewright.operators import evaluation
from pricewright.operators.encoding import MAX_INDICATORS
from pricewright.operators.selection import (
    collect_selected_names,
    build_selection_ranking,
)
from pricewright.operators.splitting import (
    DEFAULT_SEED,
    TEST,
    split_train_validation_test,
)
from pricewright.plans.features import (
    LINE_KEY,
    accept_deliveries,
    load_encoder,
    save_vocabulary,
)
from pricewright.plans.ingest import restore_deliveries
from pricewright.plans.offers import PRICE, build_feature_table
from pricewright.plans.selection import price_correlations
from pricewright.plans.splits import filter_usable_prices, filter_by_split
from pricewright.plans.training import (
    TUNED_SETTINGS,
    empty_if_untrainable,
    fit_price_model,
)
from pricewright.sources.csv import write_csv
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.stages import folder_fingerprint, run_stage
from pricewright.sources.tables import write_table


def run_end_to_end_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = TUNED_SETTINGS,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_MAX_BINS,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Build and select features, train a model, and return the saved predictions.

    Each stage writes to its own folder: ``features``, ``selection``, ``split``, ``training`` and
    ``scoring``. Reruns skip a completed stage unless the input files or its settings have changed.
    """
    input_fingerprint = folder_fingerprint(spark, input_dir)

    def run_cached_stage(
        name: str, depends_on: tuple, build: Callable[..., None], *inputs: object
    ) -> str:
        folder = f"{output_dir}/{name}"
        return run_stage(
            spark,
            folder,
            (input_fingerprint, *depends_on),
            partial(build, spark, *inputs),
        )

    features = run_cached_stage(
        "features", (), _build_features, input_dir, max_indicators
    )
    selection = run_cached_stage("selection", (), _select_features, features)
    split = run_cached_stage("split", (seed,), _split_dataset, features, seed)
    training = run_cached_stage(
        "training",
        (seed, settings, max_bins),
        _train_model,
        selection,
        split,
        settings,
        seed,
        max_bins,
    )
    scoring = run_cached_stage(
        "scoring", (seed, settings, max_bins), _score_model, split, training
    )
    return spark.read.parquet(f"{scoring}/predictions")


@empty_if_untrainable(
    "file_id long, line_no long, split_name string, actual double, predicted double"
)
def raw_to_predictions_job(
    spark: SparkSession,
    data_dir: str,
    max_bins: int = DEFAULT_MAX_BINS,
    max_indicators: int = MAX_INDICATORS,
) -> DataFrame:
    """Return the split and predicted price of every priced record in the archived deliveries."""
    input_dir = restore_deliveries(spark, data_dir)
    output_dir = scratch_folder(spark, "end-to-end")
    return run_end_to_end_job(
        spark, input_dir, output_dir, max_bins=max_bins, max_indicators=max_indicators
    )


def _build_features(
    spark: SparkSession, input_dir: str, max_indicators: int, folder: str
) -> None:
    valid_df = accept_deliveries(spark, input_dir, folder)
    save_vocabulary(valid_df, f"{folder}/vocabulary")
    encoder = load_encoder(spark, f"{folder}/vocabulary", max_indicators)
    write_csv(encoder.transform(valid_df), f"{folder}/clean")


def _select_features(spark: SparkSession, features: str, folder: str) -> None:
    correlations = price_correlations(spark.read.parquet(f"{features}/offers"))
    write_table(build_selection_ranking(correlations, PRICE), f"{folder}/ranking")


def _split_dataset(spark: SparkSession, features: str, seed: int, folder: str) -> None:
    priced_offers = filter_usable_prices(spark.read.parquet(f"{features}/offers"))
    write_table(
        split_train_validation_test(priced_offers, LINE_KEY, seed=seed),
        f"{folder}/offers",
    )


def _train_model(
    spark: SparkSession,
    selection: str,
    split: str,
    settings: Settings,
    seed: int,
    max_bins: int,
    folder: str,
) -> None:
    selected_features = collect_selected_names(
        spark.read.parquet(f"{selection}/ranking")
    )[:-1]
    features_df = build_feature_table(
        spark.read.parquet(f"{split}/offers"),
        [*selected_features, PRICE],
        ["split_name"],
    )
    model = fit_price_model(
        features_df, settings, selected_features, False, seed, max_bins
    )
    model.write().overwrite().save(f"{folder}/model")


def _score_model(spark: SparkSession, split: str, training: str, folder: str) -> None:
    model = BoostedTreesModel.load(f"{training}/model")
    passthrough_cols = [*LINE_KEY, "split_name"]
    features_df = build_feature_table(
        spark.read.parquet(f"{split}/offers"),
        [*model.getInputCols(), PRICE],
        passthrough_cols,
    )
    scored_df = model.transform(features_df).select(
        *passthrough_cols, col(PRICE).alias("actual"), "predicted"
    )
    predictions = write_table(scored_df, f"{folder}/predictions")
    write_table(
        evaluation.evaluate(filter_by_split(predictions, TEST)), f"{folder}/metrics"
    )
