"""Error analysis of past model runs, based on their logged predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    isnotnull,
    isnull,
    rank,
    signum,
    when,
)

from pricewright.functions.metrics import mae, mape
from pricewright.operators import evaluation
from pricewright.operators.distributions import (
    histogram,
    kernel_density,
    count_points_per_cell,
)
from pricewright.operators.joins import lookup_join
from pricewright.operators.splitting import TEST
from pricewright.plans.offers import (
    FROZEN_FEATURES,
    KEY,
    build_feature_table,
    grouped_company,
    read_valid_offers,
    with_snake_case_names,
)
from pricewright.plans.splits import filter_by_split
from pricewright.sources.tables import read_table, repartition_small_scan

RUN_AND_SPLIT = ["run_id", "split_name"]
CELL_SIZE_EUROS = 100.0
_EURO_COLUMNS = {"actual": "actual_euros", "predicted": "predicted_euros"}


def convert_predictions_to_euros(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the finite predictions of price models, converting log-scale values to euros.

    ``side`` is the sign of the residual, computed before conversion so rounding cannot affect it.
    """
    price_runs = runs.filter(col("label_kind").isin("price", "log_price")).select(
        "run_id", (col("label_kind") == "log_price").alias("is_log")
    )
    price_predictions = lookup_join(
        evaluation.filter_finite_predictions(predictions), price_runs, ["run_id"]
    )
    euro_exprs = {
        name: when(col("is_log"), exp(name)).otherwise(col(name))
        for name in _EURO_COLUMNS
    }
    converted = price_predictions.withColumns(
        {**euro_exprs, "side": signum(evaluation.residual()).cast("int")}
    )
    return evaluation.filter_finite_predictions(converted).drop("is_log")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per run and split, on each run's label scale."""
    return evaluation.evaluate(_read_predictions(spark, data_dir), RUN_AND_SPLIT)


def euro_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price prediction with its residual in euros."""
    residuals = _read_euro_predictions(spark, data_dir).withColumn(
        "residual", evaluation.residual()
    )
    report = residuals.select(
        "estimate_id", "run_id", KEY, "split_name", *_EURO_COLUMNS, "residual"
    )
    return report.withColumnsRenamed(_EURO_COLUMNS)


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all price models by their rounded test MAE in euros."""
    report = evaluation.compute_rounded_metrics(
        filter_by_split(_read_euro_predictions(spark, data_dir), TEST), ["run_id"]
    )
    return report.withColumn("rank", rank().over(Window.orderBy("mae")))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join test predictions to laptop features for error analysis.

    Predictions with a null join key bypass the join. Nothing downstream depends on the join's
    partitioning, so adaptive query execution can split skewed partitions.
    """
    features = with_snake_case_names(
        build_feature_table(
            read_valid_offers(spark, data_dir), FROZEN_FEATURES, keep=[KEY]
        )
    )
    predictions = filter_by_split(_read_euro_predictions(spark, data_dir), TEST)
    joined = predictions.filter(isnotnull(KEY)).join(features, KEY, "left")
    joined = joined.unionByName(
        predictions.filter(isnull(KEY)), allowMissingColumns=True
    )
    report = joined.select(
        "estimate_id", "run_id", *features.columns, *_EURO_COLUMNS, "side"
    )
    return report.withColumnsRenamed(_EURO_COLUMNS)


def actual_vs_predicted_grid(
    spark: SparkSession, data_dir: str, cell_size_euros: float = CELL_SIZE_EUROS
) -> DataFrame:
    """Compute a 2D histogram of actual versus predicted price, using square cells."""
    axes = {"actual_lo": col("actual"), "predicted_lo": col("predicted")}
    return count_points_per_cell(
        _read_euro_predictions(spark, data_dir), RUN_AND_SPLIT, cell_size_euros, **axes
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of residuals per run and split, with ten equal-width bins."""
    predictions = evaluation.filter_finite_predictions(
        _read_predictions(spark, data_dir)
    )
    return histogram(predictions, evaluation.residual(), RUN_AND_SPLIT)


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel density of residuals per run and split, with a zero-mean normal for reference."""
    return kernel_density(
        repartition_small_scan(_read_predictions(spark, data_dir)),
        evaluation.residual(),
        RUN_AND_SPLIT,
    )


def approx_residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the residual density for plotting, at about the cost of a histogram."""
    predictions = _read_predictions(spark, data_dir)
    densities = kernel_density(
        predictions, evaluation.residual(), RUN_AND_SPLIT, approximate=True
    )
    return densities.drop("normal_density")


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price model's test error by company and by laptop type.

    Errors are pre-aggregated per laptop so that frequently scored laptops do not skew the join.
    """
    actual = col("actual")
    predicted = col("predicted")
    metrics = {
        "mae": mae(actual, predicted),
        "mape": mape(actual, predicted),
        "mean_residual": avg(evaluation.residual()),
    }
    laptop_metrics = (
        filter_by_split(_read_euro_predictions(spark, data_dir), TEST)
        .groupBy("run_id", KEY)
        .agg(
            count("*").alias("n"),
            *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    laptops = read_table(spark, data_dir, "laptops").withColumn(
        "company", grouped_company()
    )
    segments = laptop_metrics.join(laptops, KEY).unpivot(
        ["run_id", "n", *metrics], ["company", "type_name"], "attribute", "segment"
    )
    weighted_means = [
        (F.sum(col("n") * col(name)) / F.sum("n")).alias(name) for name in metrics
    ]
    non_null_segments = segments.filter(isnotnull("segment"))
    return non_null_segments.groupBy("run_id", "attribute", "segment").agg(
        F.sum("n").alias("n"), *weighted_means
    )


def staged_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and log-loss per run and split after each logged boosting round."""
    return evaluation.compute_learning_curves(
        read_table(spark, data_dir, "round_estimates"), RUN_AND_SPLIT
    )


def best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's round with the lowest validation error, and measure overfitting after it."""
    return evaluation.select_best_rounds(
        staged_learning_curves(spark, data_dir), ["run_id"]
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_estimates")


def _read_euro_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return convert_predictions_to_euros(
        _read_predictions(spark, data_dir), read_table(spark, data_dir, "model_runs")
    )
