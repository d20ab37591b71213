"""Mergeable second moments of two variables, used to compute Pearson's r.

A row of moments holds the count ``n``; the ``_min``, ``_max``, ``_mean`` and centred sum of
``_squares`` for each of ``x`` and ``y``; and the centred sum of ``products``. Means are stored
relative to the minimum to avoid precision loss from a large constant offset. Comparing min and max
detects constant variables exactly, which the sum of squares cannot because of rounding error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from pricewright.functions.numbers import finite_or_null, is_finite

SIDES = ("x", "y")
SIDE_STATS = ("min", "max", "mean", "squares")
MOMENTS = [
    "n",
    *(f"{side}_{stat}" for side in SIDES for stat in SIDE_STATS),
    "products",
]
R_DIGITS = 9


def compute_pair_moments(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's moments of ``x`` and ``y`` over the rows where both are finite."""
    both_finite = is_finite(col("x")) & is_finite(col("y"))
    pairs = pairs.withColumns({side: when(both_finite, col(side)) for side in SIDES})
    n = count("x")
    agg_exprs = [n]
    for side in SIDES:
        agg_exprs += [
            F.min(side),
            F.max(side),
            avg(side) - F.min(side),
            var_pop(side) * n,
        ]
    agg_exprs.append(covar_pop("x", "y") * n)
    return pairs.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in zip(MOMENTS, agg_exprs))
    )


def merge_moments(partial_moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Combine the moments of disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    window = Window.partitionBy(*by)
    n = col("n")
    for side in SIDES:
        rebased_mean = (
            col(f"{side}_min") - F.min(f"{side}_min").over(window) + col(f"{side}_mean")
        )
        partial_moments = partial_moments.withColumn(f"{side}_mean", rebased_mean)
    means = {side: col(f"{side}_mean") for side in SIDES}
    deltas = {
        f"{side}_gap": mean
        - try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
        for side, mean in means.items()
    }
    agg_exprs = [F.sum(n)]
    for side, mean in means.items():
        delta = col(f"{side}_gap")
        agg_exprs += [
            F.min(f"{side}_min"),
            F.max(f"{side}_max"),
            try_divide(F.sum(n * mean), F.sum(n)),
            F.sum(col(f"{side}_squares") + n * delta * delta),
        ]
    agg_exprs.append(F.sum(col("products") + n * col("x_gap") * col("y_gap")))
    aliased_exprs = [expr.alias(name) for name, expr in zip(MOMENTS, agg_exprs)]
    return partial_moments.withColumns(deltas).groupBy(*by).agg(*aliased_exprs)


def pearson_r() -> Column:
    """Compute the rounded Pearson's r from a row of moments; null if either variable is constant."""
    both_vary = (col("x_min") < col("x_max")) & (col("y_min") < col("y_max"))
    r = try_divide(col("products"), sqrt("x_squares") * sqrt("y_squares"))
    return when(both_vary, F.round(finite_or_null(r), R_DIGITS))
