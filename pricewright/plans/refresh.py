"""Model refresh: retrain on the updated catalogue and publish the best-performing model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit

from pricewright.boosting.binning import DEFAULT_MAX_BINS
from pricewright.boosting.estimator import BoostedTreesModel
from pricewright.boosting.node_tables import MAX_TREES, ExternalModels
from pricewright.boosting.settings import Settings
from pricewright.operators import evaluation
from pricewright.operators.columns import assemble_features
from pricewright.operators.splitting import DEFAULT_SEED, TEST, VALIDATION
from pricewright.plans.catalogue import run_upsert_job
from pricewright.plans.offers import (
    FROZEN_FEATURES,
    OFFER_SCHEMA,
    PRICE,
    build_model_table,
    valid_offers,
)
from pricewright.plans.splits import filter_by_split, split_priced_rows
from pricewright.plans.training import (
    TUNED_SETTINGS,
    empty_if_untrainable,
    fit_price_model,
)
from pricewright.sources.scratch import materialized, scratch_folder
from pricewright.sources.tables import table_path, write_table

FRESH = "fresh"


def run_model_refresh_job(
    spark: SparkSession,
    offers: str,
    feed: str,
    saved_trees: str,
    output_dir: str,
    settings: Settings = TUNED_SETTINGS,
    seed: int = DEFAULT_SEED,
    max_bins: int = DEFAULT_MAX_BINS,
    max_trees: int = MAX_TREES,
) -> DataFrame:
    """Upsert a feed into the offers, retrain, compare with external models, and publish the best.

    The inputs are Parquet tables. All candidates are evaluated on the same validation and test sets,
    and the ``metrics`` table is written and returned. Among models that score every validation row,
    the one with the lowest validation MAE is selected. Ties are broken by lowest model id, with the
    retrained model last. The best model and its feature list are saved as ``model`` for the scoring jobs.
    """
    merged_df = run_upsert_job(
        spark, *map(spark.read.parquet, (offers, feed)), scratch_folder(spark, "upsert")
    )
    valid_df = valid_offers(merged_df.select(*OFFER_SCHEMA.names))
    split_df = build_model_table(split_priced_rows(valid_df, seed), ["split_name"])
    new_model = fit_price_model(split_df, settings, seed=seed, max_bins=max_bins)
    external_models = ExternalModels(
        spark.read.parquet(saved_trees), FROZEN_FEATURES, max_trees=max_trees
    )
    eval_df = materialized(
        _evaluate_models(
            filter_by_split(split_df, VALIDATION, TEST), new_model, external_models
        )
    )

    fully_scored_df = filter_by_split(eval_df, VALIDATION).filter(
        col("n_scored") == col("n")
    )
    sort_keys = [
        F.round("mae", evaluation.MAE_DIGITS).asc_nulls_last(),
        asc_nulls_last("model_id"),
    ]
    best_model_id = fully_scored_df.orderBy(*sort_keys).first().model_id
    best_model = new_model
    if best_model_id is not None:
        column_params = {
            "inputCols": FROZEN_FEATURES,
            "labelCol": PRICE,
            "predictionCol": "predicted",
        }
        best_model = BoostedTreesModel(
            external_models.as_ensemble(best_model_id), **column_params
        )
    best_model.write().overwrite().save(f"{output_dir}/model")

    metrics = eval_df.select(
        coalesce(col("model_id").cast("string"), lit(FRESH)).alias("candidate"),
        *eval_df.drop("model_id").columns,
        col("model_id").eqNullSafe(best_model_id).alias("chosen"),
    )
    return write_table(metrics, f"{output_dir}/metrics")


def _evaluate_models(
    holdout_df: DataFrame, new_model: BoostedTreesModel, external_models: ExternalModels
) -> DataFrame:
    """Compute metrics per ``model_id`` and split. The retrained model has a null ``model_id``."""
    features_df = assemble_features(
        holdout_df, FROZEN_FEATURES, split_name="split_name", actual=PRICE
    )
    new_predictions = new_model.transform(holdout_df).select(
        "split_name", col(PRICE).alias("actual"), "predicted"
    )
    predictions = external_models.predict(features_df).unionByName(
        new_predictions, allowMissingColumns=True
    )
    return predictions.groupBy("model_id", "split_name").agg(
        count("*").alias("n"),
        count("predicted").alias("n_scored"),
        *evaluation.build_finite_metric_aggregates(["mae", "mape", "r2"]),
    )


@empty_if_untrainable(
    "candidate string, split_name string, n long, n_scored long, mae double, mape double, r2 double, "
    "chosen boolean"
)
def model_refresh_job(
    spark: SparkSession, data_dir: str, settings: Settings = TUNED_SETTINGS
) -> DataFrame:
    """Compare a model trained on the updated catalogue with external models and flag the published one."""
    input_paths = (
        table_path(data_dir, name) for name in ("laptops", "laptop_feed", "saved_trees")
    )
    return run_model_refresh_job(
        spark, *input_paths, scratch_folder(spark, "refresh"), settings
    )
