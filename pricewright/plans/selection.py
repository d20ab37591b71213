"""Feature selection by correlation with price, and detection of redundant features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, count, isnotnull, lit, when

from pricewright.operators import correlation
from pricewright.operators.columns import select_columns
from pricewright.operators.encoding import MAX_INDICATORS
from pricewright.operators.joins import attach_columns
from pricewright.operators.selection import (
    N_SELECTED,
    collect_selected_names,
    rank_features_by_correlation,
    select_top_features,
    build_selection_ranking,
)
from pricewright.operators.sparse_correlation import (
    encoded_correlation_matrix,
    sparse_correlation_matrix,
)
from pricewright.operators.splitting import assign_train_folds
from pricewright.plans.features import run_feature_job
from pricewright.plans.ingest import restore_deliveries
from pricewright.plans.offers import (
    CATEGORIES,
    FROZEN_FEATURES,
    KEY,
    NUMBERS,
    PRICE,
    build_feature_table,
    read_valid_offers,
)
from pricewright.plans.splits import N_FOLDS, filter_usable_prices
from pricewright.session import run_concurrently
from pricewright.sources.csv import read_numeric_csv, write_csv
from pricewright.sources.scratch import materialized, scratch_folder
from pricewright.sources.tables import read_table, create_small_table, write_table


def price_correlations(
    valid_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each clean table column's correlation with price directly from valid offers."""
    return correlation.target_correlations(
        valid_df, PRICE, list(NUMBERS), CATEGORIES, group_cols
    )


def select_features(valid_df: DataFrame, k: int = N_SELECTED) -> list[str]:
    """Return the ``k`` clean table columns most correlated with price, weakest first."""
    return collect_selected_names(
        build_selection_ranking(price_correlations(valid_df), PRICE, k)
    )[:-1]


def run_selection_job(
    spark: SparkSession, clean_csv: str, output_dir: str, k: int = N_SELECTED
) -> DataFrame:
    """Select features from a clean CSV table, then write and return the ``chosen`` table.

    The result lists the top ``k`` features, weakest first, followed by the price. Also writes the full
    ``correlations`` matrix, the ``ranking`` of all columns, ``chosen_correlations`` and ``table``,
    a CSV of the selected columns that can be used as input for training and hyperparameter search.
    """
    clean_df = read_numeric_csv(spark, clean_csv)
    matrix = write_table(
        sparse_correlation_matrix(clean_df), f"{output_dir}/correlations"
    )
    price_corr_df = matrix.filter(col("col_b") == PRICE).withColumnRenamed(
        "col_a", "feature"
    )
    ranking = write_table(
        build_selection_ranking(price_corr_df, PRICE, k), f"{output_dir}/ranking"
    )
    selected_cols = collect_selected_names(ranking)
    selected_df = ranking.filter("selected").select(
        _position_in_list(selected_cols, "feature").alias("position"),
        "feature",
        "abs_r",
    )
    result_df, *_ = run_concurrently(
        spark,
        partial(write_table, selected_df, f"{output_dir}/chosen"),
        partial(
            write_table,
            _select_submatrix(matrix, selected_cols),
            f"{output_dir}/chosen_correlations",
        ),
        partial(
            write_csv,
            select_columns(clean_df, selected_cols or [PRICE]),
            f"{output_dir}/table",
        ),
    )
    return result_df


def feature_selection_job(
    spark: SparkSession, data_dir: str, max_indicators: int = MAX_INDICATORS
) -> DataFrame:
    """Build the clean table from the archived deliveries and run feature selection on it."""
    features_dir = scratch_folder(spark, "features")
    run_feature_job(
        spark,
        restore_deliveries(spark, data_dir),
        features_dir,
        max_indicators=max_indicators,
    )
    return run_selection_job(
        spark, f"{features_dir}/clean", scratch_folder(spark, "selection")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the catalogue's clean table without building that table."""
    valid_df = materialized(
        read_valid_offers(spark, data_dir).select(*NUMBERS, *CATEGORIES.values())
    )
    return encoded_correlation_matrix(valid_df, list(NUMBERS), CATEGORIES)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clean table columns by correlation with price and flag the top 20 features."""
    return build_selection_ranking(
        price_correlations(read_valid_offers(spark, data_dir)), PRICE
    )


def selected_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the selected features and price to identify redundant features."""
    valid_df = materialized(read_valid_offers(spark, data_dir).drop(KEY))
    columns = collect_selected_names(
        build_selection_ranking(price_correlations(valid_df), PRICE)
    )
    return _select_submatrix(
        correlation.correlation_matrix(build_feature_table(valid_df, columns)), columns
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of price and the additional measures, which have missing values."""
    prices = read_table(spark, data_dir, "laptops").select(KEY, "price_euros")
    measures = attach_columns(
        read_table(spark, data_dir, "laptop_measures"), prices, KEY
    )
    return correlation.correlation_matrix(measures.drop(KEY))


def check_frozen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the frozen features with the top-ranked features of the current catalogue."""
    ranking = rank_features_by_correlation(
        price_correlations(read_valid_offers(spark, data_dir)), PRICE
    )
    frozen_df = create_small_table(spark, zip(FROZEN_FEATURES), "feature string")
    is_frozen = col("feature").isin(FROZEN_FEATURES)
    is_selected = col("rank") <= N_SELECTED
    status = (
        when(is_frozen & is_selected, "kept")
        .when(is_frozen, "stale")
        .when(is_selected, "new")
    )
    comparison_df = ranking.join(frozen_df, "feature", "full").filter(
        is_frozen | is_selected
    )
    return comparison_df.select("feature", status.alias("status"), "abs_r", "rank")


def top_features_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 features most correlated with price for each manufacturer."""
    valid_df = read_valid_offers(spark, data_dir).filter(isnotnull("company"))
    top_features_df = select_top_features(
        price_correlations(valid_df, ["company"]), PRICE, by=["company"]
    )
    return top_features_df.select("company", "rank", "feature", "n", "r")


def selection_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features per cross-validation training set to assess selection stability.

    Each row is aggregated once, within its fold; each training set merges the moments of three folds.
    """
    folds = assign_train_folds(
        materialized(filter_usable_prices(read_valid_offers(spark, data_dir))),
        [KEY],
        N_FOLDS,
    )
    fold_moments = correlation.target_moments(
        folds, PRICE, list(NUMBERS), CATEGORIES, ["fold_no"]
    )
    train_moments = correlation.leave_each_fold_out(fold_moments, "fold_no", N_FOLDS)
    correlations = correlation.correlations_from_moments(train_moments, ["fold_no"])
    times_selected = (
        count("*")
        .over(Window.partitionBy("feature"))
        .cast("int")
        .alias("times_selected")
    )
    top_features_df = select_top_features(correlations, PRICE, by=["fold_no"])
    return top_features_df.select("fold_no", "rank", "feature", "abs_r", times_selected)


def _position_in_list(names: Sequence[str], column: str) -> Column:
    return array_position(lit(list(names)).cast("array<string>"), col(column)).cast(
        "int"
    )


def _select_submatrix(matrix: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter a correlation matrix to ``columns`` and add their 1-based positions in that list."""
    position_cols = [
        _position_in_list(columns, f"col_{side}").alias(f"position_{side}")
        for side in "ab"
    ]
    indexed_df = matrix.select("col_a", "col_b", *position_cols, "n", "r")
    return indexed_df.filter((col("position_a") > 0) & (col("position_b") > 0))
