"""Scalable aggregations for histograms, kernel density estimates (KDE) and scatter plots.

Histograms and KDEs scan their input twice: once for each group's range, and once to aggregate by
bin or grid point. Partial aggregation before the shuffle keeps large groups from causing skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from pricewright.functions.metrics import is_constant
from pricewright.functions.numbers import floor_to_multiple, is_finite, normal_density
from pricewright.operators.joins import null_safe_join, with_group_summary
from pricewright.sources.scratch import checkpoint_dataframe

N_BINS = 10
N_POINTS = 200
# The KDE grid extends this many bandwidths beyond the minimum and maximum.
CURVE_MARGIN = 3
# Densities below this threshold are reported as 0.
MIN_DENSITY = 1e-15
# Kernel tails below this height can be truncated: even summed, they do not affect a reported density.
_NEGLIGIBLE_HEIGHT = MIN_DENSITY * 2.0**-53
# Approximating a bin's values by their mean has a relative error below z*z / (8 * 48 * 48) at a
# distance of z bandwidths. That is under 0.5% wherever a kernel contributes visibly.
_BINS_PER_BANDWIDTH = 48


def histogram(
    df: DataFrame, value: Column, by: Sequence[str] = (), bins: int = N_BINS
) -> DataFrame:
    """Compute an equal-width histogram of each group's finite values.

    Returns ``bin``, ``lo``, ``hi``, ``n`` and ``density``. Empty bins are included, the last bin
    contains the maximum, and a constant group uses a range of width 1.
    """
    values = _select_finite_values(df, value, by)
    x = col("value")
    start = col("start")
    width = col("width")
    padding = when(is_constant(x), 0.5).otherwise(0.0)
    ranges = values.groupBy(*by).agg(
        (F.min(x) - padding).alias("start"),
        (((F.max(x) + padding) - (F.min(x) - padding)) / bins).alias("width"),
        count("*").alias("n_values"),
    )
    ranges = checkpoint_dataframe(ranges.filter(col("n_values") > 0))
    bin_number = (
        least(floor(try_divide(x - start, width)), lit(bins - 1)).cast("int") + 1
    )
    counts = (
        with_group_summary(values, ranges, by)
        .groupBy(*by, bin_number.alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(1), lit(bins))))
    n = coalesce("count", lit(0))
    return null_safe_join(all_bins, counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (start + (col("bin") - 1) * width).alias("lo"),
        (start + col("bin") * width).alias("hi"),
        n.alias("n"),
        try_divide(n / col("n_values"), width).alias("density"),
    )


def kernel_density(
    df: DataFrame,
    value: Column,
    by: Sequence[str] = (),
    points: int = N_POINTS,
    approximate: bool = False,
) -> DataFrame:
    """Evaluate each group's Gaussian KDE (Scott's rule) at ``points`` evenly spaced values of ``x``.

    ``normal_density`` is a reference normal PDF with mean 0 and the group's standard deviation.
    Groups need at least two distinct values. With ``approximate``, values are binned first, so
    kernel evaluation does not scale with the row count; the error stays below 1% of the peak.
    """
    values = _select_finite_values(df, value, by)
    grid_params = checkpoint_dataframe(_compute_kde_grid_params(values, by, points))
    kernels = with_group_summary(values, grid_params, by).withColumn("weight", lit(1))
    start = col("start")
    step = col("step")
    bandwidth = col("bandwidth")
    if approximate:
        bin_index = floor((col("value") - start) / bandwidth * _BINS_PER_BANDWIDTH)
        kernels = kernels.groupBy(*by, start, step, bandwidth, "reach", bin_index).agg(
            (start + avg(col("value") - start)).alias("value"),
            count("*").alias("weight"),
        )

    grid_position = (col("value") - start) / step
    first_index = greatest(floor(grid_position - col("reach")), lit(0)).cast("int")
    last_index = least(ceil(grid_position + col("reach")), lit(points - 1)).cast("int")
    x = start + col("i") * step
    kernel_sums = (
        kernels.withColumn("i", explode(sequence(first_index, last_index)))
        .groupBy(*by, "i")
        .agg(
            F.sum(col("weight") * normal_density(x - col("value"), bandwidth)).alias(
                "total"
            )
        )
    )
    grid_points = grid_params.withColumn(
        "i", explode(sequence(lit(0), lit(points - 1)))
    )
    return null_safe_join(grid_points, kernel_sums, [*by, "i"], "left").select(
        *by,
        "i",
        x.alias("x"),
        _zero_negligible_density(col("total") / col("n_values")).alias("density"),
        _zero_negligible_density(normal_density(x, col("deviation"))).alias(
            "normal_density"
        ),
    )


def count_points_per_cell(
    df: DataFrame, by: Sequence[str], cell_size: float, **axes: Column
) -> DataFrame:
    """Count points per square grid cell. Each axis becomes a column with the cell's lower edge."""
    edges = [
        floor_to_multiple(value, cell_size).alias(name) for name, value in axes.items()
    ]
    return df.groupBy(*by, *edges).agg(count("*").alias("n"))


def _select_finite_values(df: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    return df.select(*by, value.cast("double").alias("value")).filter(
        is_finite(col("value"))
    )


def _compute_kde_grid_params(
    values: DataFrame, by: Sequence[str], points: int
) -> DataFrame:
    """Compute each group's bandwidth, grid start, grid step and kernel cutoff radius in steps."""
    stats = values.groupBy(*by).agg(
        count("*").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        stddev_pop("value").alias("deviation"),
        (stddev_samp("value") * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
    )
    bandwidth = col("bandwidth")
    start = col("low") - CURVE_MARGIN * bandwidth
    step = (col("high") + CURVE_MARGIN * bandwidth - start) / (points - 1)
    log_peak_ratio = -log(bandwidth) - math.log(
        _NEGLIGIBLE_HEIGHT * math.sqrt(2 * math.pi)
    )
    radius = bandwidth * sqrt(2 * greatest(log_peak_ratio, lit(0.0))) / step
    non_constant = stats.filter((col("low") < col("high")) & (col("deviation") > 0))
    return non_constant.withColumns(
        {"start": start, "step": step, "reach": radius}
    ).drop("low", "high")


def _zero_negligible_density(density: Column) -> Column:
    return when(density >= MIN_DENSITY, density).otherwise(0.0)
