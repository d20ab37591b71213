"""Regression metrics as aggregate expressions for batch, grouped or streaming ``agg`` calls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    every,
    greatest,
    lit,
    log,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

# Lower bounds for the MAPE denominator and for the argument of the log-loss logarithms.
MAPE_FLOOR = 2.0**-52
LOGLOSS_FLOOR = 1e-16


def is_constant(value: Column) -> Column:
    """Check whether all values are equal. Unlike a zero-variance test, this has no rounding error."""
    return F.min(value) == F.max(value)


def mae(actual: Column, predicted: Column) -> Column:
    return avg(F.abs(actual - predicted))


def mse(actual: Column, predicted: Column) -> Column:
    return avg((actual - predicted) * (actual - predicted))


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error as a fraction. A label of 0 can make it huge."""
    return avg(F.abs(actual - predicted) / greatest(F.abs(actual), lit(MAPE_FLOOR)))


def r2(actual: Column, predicted: Column) -> Column:
    """Compute R-squared. A constant label scores 1 if predicted exactly, otherwise 0."""
    constant_label_score = every(actual == predicted).cast("double")
    score = 1 - try_divide(mse(actual, predicted), var_pop(actual))
    return when(is_constant(actual), constant_label_score).otherwise(score)


def residual_std(actual: Column, predicted: Column) -> Column:
    """Compute the population standard deviation of the residuals."""
    residual = actual - predicted
    return when(is_constant(residual), 0.0).otherwise(stddev_pop(residual))


def logloss(actual: Column, predicted: Column) -> Column:
    """Compute binary cross-entropy. Only meaningful for labels of 0 and 1."""
    log_prob_pos = log(greatest(predicted, lit(LOGLOSS_FLOOR)))
    log_prob_neg = log(greatest(1 - predicted, lit(LOGLOSS_FLOOR)))
    return avg(-(actual * log_prob_pos + (1 - actual) * log_prob_neg))
