"""Row numbers and running totals over groups too large for one task.

A window function sorts each group in a single task. Here rows are range-partitioned instead; each
partition is numbered independently and offset by the totals of the preceding partitions. Adaptive
query execution sizes the partitions, and no offset is needed if it coalesces them into one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from pricewright.operators.joins import lookup_join
from pricewright.sources.scratch import checkpoint_dataframe
from pricewright.sources.tables import n_partitions


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group."""
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    key_cols = [*by, "_slice"]
    if n_partitions(sorted_df) <= 1:
        position = row_number().over(Window.partitionBy(*key_cols).orderBy("_row"))
    else:
        stats = sorted_df.groupBy(*key_cols).agg(
            count("*").alias("_n"), F.min("_row").alias("_first")
        )
        offset = _partition_offset("_n", by) + 1 - col("_first")
        sorted_df = lookup_join(
            sorted_df,
            checkpoint_dataframe(stats.select(*key_cols, offset.alias("_shift"))),
            key_cols,
        )
        position = col("_row") + col("_shift")
    return sorted_df.select(*df.columns, position.cast("long").alias(output_col))


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total as ``<name>_so_far`` and group total as ``<name>_in_group``."""
    sorted_df = _range_partition_and_sort(df, [*by, *order_by])
    key_cols = [*by, "_slice"]
    window = Window.partitionBy(*key_cols)
    running_totals = {
        name: F.sum(expr).over(window.orderBy("_row"))
        for name, expr in measures.items()
    }
    group_totals = {name: F.sum(expr).over(window) for name, expr in measures.items()}
    if n_partitions(sorted_df) > 1:
        subtotals = sorted_df.groupBy(*key_cols).agg(
            *(F.sum(expr).alias(name) for name, expr in measures.items())
        )
        totals = subtotals.select(
            *key_cols,
            *(
                _partition_offset(name, by).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(Window.partitionBy(*by)).alias(f"_all_{name}")
                for name in measures
            ),
        )
        sorted_df = lookup_join(sorted_df, checkpoint_dataframe(totals), key_cols)
        running_totals = {
            name: col(f"_before_{name}") + running_totals[name] for name in measures
        }
        group_totals = {name: col(f"_all_{name}") for name in measures}
    return sorted_df.select(
        *df.columns,
        *(total.alias(f"{name}_so_far") for name, total in running_totals.items()),
        *(total.alias(f"{name}_in_group") for name, total in group_totals.items()),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, then checkpoint because sampled boundaries can change on recomputation."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint_dataframe(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _partition_offset(subtotal_col: str, by: Sequence[str]) -> Column:
    return F.sum(subtotal_col).over(Window.partitionBy(*by).orderBy("_slice")) - col(
        subtotal_col
    )
