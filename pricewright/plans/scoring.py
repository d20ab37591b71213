"""Batch scoring of offers with saved or externally trained models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pricewright.boosting.estimator import BoostedTreesModel
from pricewright.boosting.node_tables import MAX_TREES, ExternalModels
from pricewright.operators.columns import assemble_features
from pricewright.plans.features import LINE_KEY
from pricewright.plans.ingest import restore_deliveries
from pricewright.plans.offers import (
    FROZEN_FEATURES,
    KEY,
    OFFER_CSV,
    PRICE,
    checked_offers,
    build_feature_table,
    select_invalid_rows,
    build_model_table,
    read_valid_offers,
    valid_offers,
    select_valid_rows,
)
from pricewright.plans.splits import filter_usable_prices, split_model_table
from pricewright.plans.training import (
    BASELINE_SETTINGS,
    empty_if_untrainable,
    fit_price_model,
)
from pricewright.session import run_concurrently
from pricewright.sources.deliveries import read_deliveries
from pricewright.sources.scratch import scratch_folder
from pricewright.sources.tables import read_table, write_table


def save_baseline_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the baseline model on the catalogue, save it to a new directory and return the path."""
    model_dir = scratch_folder(spark, "baseline")
    fit_price_model(split_model_table(spark, data_dir), BASELINE_SETTINGS).save(
        model_dir
    )
    return model_dir


def predict_offer_prices(
    offers: DataFrame, model: BoostedTreesModel, keep: list[str]
) -> DataFrame:
    """Parse raw offers and score the valid ones with ``price_valid_offers``."""
    return price_valid_offers(valid_offers(offers), model, keep)


def price_valid_offers(
    valid: DataFrame, model: BoostedTreesModel, keep: list[str]
) -> DataFrame:
    """Score valid offers and return the ``keep`` columns with ``actual`` and ``predicted`` prices."""
    features_df = build_feature_table(valid, [*model.getInputCols(), PRICE], keep)
    return model.transform(features_df).select(
        *keep, col(PRICE).alias("actual"), "predicted"
    )


def run_scoring_job(
    spark: SparkSession, input_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score raw CSV files with a saved model, then write and return the ``predictions`` table.

    The output has one row per record, with a null prediction where ``valid`` is false. Also writes
    ``files`` (the file id lookup), ``rejected_lines`` and ``faulty_headers``. Reruns overwrite the output.
    """
    deliveries = read_deliveries(spark, input_dir, OFFER_CSV, checked_offers)
    key_cols = [*LINE_KEY, KEY]
    model, *_ = run_concurrently(
        spark,
        partial(BoostedTreesModel.load, model_dir),
        partial(write_table, deliveries.files, f"{output_dir}/files"),
        partial(write_table, deliveries.rejects, f"{output_dir}/rejected_lines"),
        partial(deliveries.report_faulty_headers, f"{output_dir}/faulty_headers"),
    )
    scored_df = price_valid_offers(
        select_valid_rows(deliveries.records), model, key_cols
    )
    invalid_df = select_invalid_rows(deliveries.records).select(
        *key_cols, lit(False).alias("valid"), col("price_euros").alias("actual")
    )
    predictions = invalid_df.unionByName(
        scored_df.withColumn("valid", lit(True)), allowMissingColumns=True
    )
    return write_table(predictions, f"{output_dir}/predictions")


@empty_if_untrainable(
    "file_id long, line_no long, valid boolean, actual double, predicted double"
)
def score_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archived deliveries with a baseline model trained on the catalogue."""
    model_dir = save_baseline_model(spark, data_dir)
    input_dir = restore_deliveries(spark, data_dir)
    return run_scoring_job(
        spark, input_dir, model_dir, scratch_folder(spark, "scoring")
    ).drop(KEY)


def apply_saved_models(
    spark: SparkSession, data_dir: str, max_trees: int = MAX_TREES
) -> DataFrame:
    """Score all valid catalogue offers with each external model."""
    model_table = build_model_table(read_valid_offers(spark, data_dir))
    features_df = assemble_features(model_table, FROZEN_FEATURES, laptop_id=KEY)
    return _load_delivered_models(spark, data_dir, max_trees).predict(features_df)


def saved_model_curves(
    spark: SparkSession, data_dir: str, max_trees: int = MAX_TREES
) -> DataFrame:
    """Evaluate external models on the current catalogue after each tree, to show which trees reduce error."""
    model_table = build_model_table(
        filter_usable_prices(read_valid_offers(spark, data_dir))
    )
    features_df = assemble_features(model_table, FROZEN_FEATURES, label=PRICE)
    return _load_delivered_models(spark, data_dir, max_trees).errors_by_tree(
        features_df
    )


def _load_delivered_models(
    spark: SparkSession, data_dir: str, max_trees: int
) -> ExternalModels:
    return ExternalModels(
        read_table(spark, data_dir, "saved_trees"), FROZEN_FEATURES, max_trees=max_trees
    )
