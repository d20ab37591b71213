"""Model evaluation. Prediction inputs have the columns ``actual`` and ``predicted``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    isnotnull,
    posexplode,
    rank,
    stddev_pop,
    struct,
    when,
)

from pricewright.functions import metrics
from pricewright.functions.numbers import is_finite
from pricewright.operators.splitting import TRAIN, VALIDATION

METRICS = {
    "mae": metrics.mae,
    "mse": metrics.mse,
    "mape": metrics.mape,
    "r2": metrics.r2,
    "residual_std": metrics.residual_std,
    "logloss": metrics.logloss,
}
REGRESSION_METRICS = ("mae", "mse", "mape", "r2", "residual_std")
# Round scores before comparing them, so floating-point summation order cannot break a tie.
_SCORE_DIGITS = 9
MAE_DIGITS = 6


def residual() -> Column:
    """Return actual minus predicted, which is positive when the model underpredicts."""
    return col("actual") - col("predicted")


def filter_finite_predictions(scorings: DataFrame) -> DataFrame:
    return scorings.filter(is_finite(col("actual")) & is_finite(col("predicted")))


def evaluate(
    scorings: DataFrame,
    by: Sequence[str | Column] = (),
    names: Sequence[str] = REGRESSION_METRICS,
) -> DataFrame:
    """Compute ``n`` and the named metrics over each group's finite rows in a single aggregation."""
    agg_exprs = [
        METRICS[name](col("actual"), col("predicted")).alias(name) for name in names
    ]
    return (
        filter_finite_predictions(scorings)
        .groupBy(*by)
        .agg(count("*").alias("n"), *agg_exprs)
    )


def build_finite_metric_aggregates(names: Sequence[str]) -> list[Column]:
    """Build metric aggregates that ignore non-finite rows, for use alongside unfiltered counts."""
    both_finite = is_finite(col("actual")) & is_finite(col("predicted"))
    masked_cols = [when(both_finite, col(column)) for column in ("actual", "predicted")]
    return [METRICS[name](*masked_cols).alias(name) for name in names]


def compute_rounded_metrics(scorings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MAE, MAPE in percent and R2, rounded half to even for display."""
    return evaluate(scorings, by, ["mae", "mape", "r2"]).select(
        *by,
        "n",
        bround("mae", 2).alias("mae"),
        bround(100 * col("mape"), 4).alias("mape_percent"),
        bround("r2", 2).alias("r2"),
    )


def compute_learning_curves(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute MAE and log loss per ``round`` from the ``staged`` array of per-round predictions."""
    exploded = predictions.select(
        *by, "actual", posexplode("staged").alias("index", "predicted")
    )
    return evaluate(
        exploded, [*by, (col("index") + 1).alias("round")], ["mae", "logloss"]
    )


def select_best_rounds(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's earliest round with the lowest validation MAE, alongside its last round."""
    mae_by_round = curves.groupBy(*by, "round").agg(
        *(
            F.max(when(col("split_name") == name, col("mae"))).alias(name)
            for name in (TRAIN, VALIDATION)
        )
    )
    sort_key = struct(F.round(VALIDATION, MAE_DIGITS), "round", VALIDATION, TRAIN)
    best_and_last = (
        mae_by_round.filter(isnotnull(VALIDATION))
        .groupBy(*by)
        .agg(
            F.min(sort_key).alias("best"),
            F.max(struct("round", VALIDATION)).alias("last"),
        )
    )
    return best_and_last.select(
        *by,
        col("best.round").alias("best_round"),
        col("best")[VALIDATION].alias("best_mae"),
        col("best")[TRAIN].alias("train_mae"),
        col("last.round").alias("last_round"),
        col("last")[VALIDATION].alias("last_mae"),
    )


def summarise_folds(
    fold_scores: DataFrame, candidate_col: str, n_folds: int
) -> DataFrame:
    """Pivot fold scores per candidate. The mean and standard deviation are null if a score is missing."""
    scores = fold_scores.filter(col("fold_no").between(0, n_folds - 1))
    has_all_folds = count("score") == n_folds
    return scores.groupBy(candidate_col).agg(
        count("score").cast("int").alias("n_folds"),
        *(
            F.max(when(col("fold_no") == fold, col("score"))).alias(f"score_{fold}")
            for fold in range(n_folds)
        ),
        when(has_all_folds, avg("score")).alias("mean_score"),
        when(has_all_folds, stddev_pop("score")).alias("std_score"),
    )


def rank_candidates(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` by descending ``mean_score`` per search. Ties share a rank; null scores get null."""
    window = Window.partitionBy(*by).orderBy(
        F.round("mean_score", _SCORE_DIGITS).desc_nulls_last()
    )
    return candidates.withColumn(
        "rank", when(isnotnull("mean_score"), rank().over(window))
    )
