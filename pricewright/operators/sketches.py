"""Approximate column profiling in a single scan, shuffling only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricewright.operators.columns import named
from pricewright.operators.profiling import value_or_null, aggregate_column_stats

# Pre-aggregate sketches into this many groups so that no task has to merge one from every partition.
MERGE_GROUPS = 256
# 2**15 HyperLogLog registers give a standard error of about 0.6%.
HLL_REGISTER_BITS = 15


def _merge_group() -> Column:
    return (spark_partition_id() % MERGE_GROUPS).alias("_merge_group")


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``non_null`` count and approximate distinct count."""
    values = {f"hash_{i}": value_or_null(field) for i, field in enumerate(df.schema)}
    hashes = [
        when(value.isNotNull(), xxhash64(value)).alias(name)
        for name, value in values.items()
    ]
    sketches = (
        df.select(_merge_group(), *hashes)
        .groupBy("_merge_group")
        .agg(
            *(count(name).alias(f"n_{name}") for name in values),
            *(hll_sketch_agg(name, HLL_REGISTER_BITS).alias(name) for name in values),
        )
    )
    column_stats = {
        column: {
            "non_null": coalesce(F.sum(f"n_{name}"), lit(0)),
            "approx_distinct": hll_sketch_estimate(hll_union_agg(name)),
        }
        for column, name in zip(df.columns, values)
    }
    return aggregate_column_stats(sketches, column_stats)


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return values estimated to make up at least ``share`` of a column's ``n_total`` non-null rows.

    The absolute error of each ``approx_n`` is at most ``error`` times ``n_total``.
    """
    if not 0 < error < share:
        raise ValueError("The error must be positive and smaller than the share.")
    n_reported = math.ceil(1 / (share - error))
    n_tracked = lit(max(math.ceil(4 / error), n_reported))
    sketches = df.groupBy(_merge_group()).agg(
        count(named(column)).alias("n"),
        call_function("approx_top_k_accumulate", named(column), n_tracked).alias(
            "sketch"
        ),
    )
    # Group by a constant because Spark cannot combine an empty set of top-k sketches.
    merged = sketches.groupBy(lit(True)).agg(
        F.sum("n").alias("n_total"),
        call_function("approx_top_k_combine", col("sketch"), n_tracked).alias("sketch"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(n_reported))
    return (
        merged.select(inline(top_k), "n_total")
        .filter(col("item").isNotNull() & (col("count") >= share * col("n_total")))
        .toDF(column, "approx_n", "n_total")
    )


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles 0 to 100 of each numeric column, with rank error at most ``n / accuracy``.

    Percentiles 0 and 100 are the exact minimum and maximum. Columns with no values produce no rows.
    Each merge group is summarized by ``accuracy`` evenly spaced quantiles, weighted by its count.
    """
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / accuracy}D' for i in range(accuracy))})"
    )
    summaries = []
    for name in columns:
        value = value_or_null(df.schema[name]).cast("double")
        quantiles = percentile_approx(value, midpoints, 2 * accuracy)
        stats = {
            "column_name": lit(name),
            "n": count(value),
            "low": F.min(value),
            "high": F.max(value),
        }
        summaries.append(
            struct(
                *(x.alias(label) for label, x in stats.items()),
                quantiles.alias("points"),
            )
        )
    group_summaries = (
        df.groupBy(_merge_group())
        .agg(array(*summaries).alias("all"))
        .select(inline("all"))
    )

    window = Window.partitionBy("column_name")
    cumulative_weight = F.sum("n").over(
        window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    )
    column_stats = {
        "low": F.min("low").over(window),
        "high": F.max("high").over(window),
        "total": F.sum("n").over(window),
    }
    quantiles = (
        group_summaries.withColumn("value", explode("points"))
        .drop("points")
        .withColumns({"so_far": cumulative_weight, **column_stats})
    )

    def covers_percentile(pct: Column) -> Column:
        target_rank = greatest(pct * col("total"), lit(1))
        return (100 * (col("so_far") - col("n")) < target_rank) & (
            target_rank <= 100 * col("so_far")
        )

    pct = col("pct")
    value = (
        when(pct == 0, col("low")).when(pct == 100, col("high")).otherwise(col("value"))
    )
    percentiles = quantiles.withColumn(
        "pct", explode(F.filter(sequence(lit(0), lit(100)), covers_percentile))
    )
    return percentiles.select(
        "column_name",
        pct,
        expr(f"total div {accuracy}").alias("n"),
        value.alias("value"),
    )
