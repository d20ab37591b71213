"""Train/validation/test splits of the catalogue, with folds, scaling and histograms based on the training set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log

from pricewright.operators import splitting
from pricewright.operators.distributions import histogram
from pricewright.operators.scaling import ColumnScaler
from pricewright.operators.splitting import DEFAULT_SEED, TRAIN
from pricewright.plans.offers import (
    FROZEN_FEATURES,
    KEY,
    PRICE,
    build_model_table,
    read_valid_offers,
    with_snake_case_names,
)
from pricewright.sources.scratch import materialized, scratch_folder
from pricewright.sources.tables import read_table

N_FOLDS = 4


def has_usable_price() -> Column:
    """Check for a finite, positive price, required to train on either the raw or log scale. Never null."""
    price = col(PRICE)
    return price.isNotNull() & (price > 0) & (price < float("inf"))


def filter_usable_prices(df: DataFrame) -> DataFrame:
    return df.filter(has_usable_price())


def filter_by_split(split_df: DataFrame, *split_names: str) -> DataFrame:
    return split_df.filter(col("split_name").isin(*split_names))


def split_priced_rows(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Filter to rows with a usable price, materialize them for reuse and split them 80/10/10."""
    return splitting.split_train_validation_test(
        materialized(filter_usable_prices(df)), [KEY], seed=seed
    )


def split_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model table, including ``split_name``, from catalogue offers with a usable price."""
    return build_model_table(
        split_priced_rows(read_valid_offers(spark, data_dir)), [KEY, "split_name"]
    )


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign exactly 20% of all offers to a holdout set."""
    keys = read_table(spark, data_dir, "laptops").select(KEY)
    return splitting.split_holdout(keys, [KEY], seed=seed)


def train_val_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the shuffled position and split assignment of each offer with a usable price."""
    order = splitting.ShuffledOrder(_read_priced_keys(spark, data_dir), [KEY], seed)
    split_name = splitting.block_label_at(
        col("position"), splitting.three_way_sizes(order.n_rows)
    )
    return order.with_position().withColumn("split_name", split_name)


def assign_kfolds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each training row to a cross-validation fold."""
    return splitting.assign_train_folds(
        _read_priced_keys(spark, data_dir), [KEY], N_FOLDS, seed=seed
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training set, save it, and standardise the features of all three splits."""
    split_df = split_model_table(spark, data_dir)
    scaler = ColumnScaler(inputCols=FROZEN_FEATURES).fit(
        filter_by_split(split_df, TRAIN)
    )
    scaler.save(scratch_folder(spark, "scaler"))
    return with_snake_case_names(scaler.transform(split_df))


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of training prices in ten equal-width bins to show their skew."""
    return _train_price_histogram(spark, data_dir, col(PRICE))


def log_target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of log training prices in ten equal-width bins to check for reduced skew."""
    return _train_price_histogram(spark, data_dir, log(PRICE))


def _read_priced_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialized(
        filter_usable_prices(read_valid_offers(spark, data_dir)).select(KEY)
    )


def _train_price_histogram(
    spark: SparkSession, data_dir: str, price_expr: Column
) -> DataFrame:
    split_df = split_priced_rows(read_valid_offers(spark, data_dir).select(KEY, PRICE))
    return histogram(filter_by_split(split_df, TRAIN), price_expr).drop("density")
