"""Skew-resistant aggregations, joins and ranking for data with hot keys.

Each group is salted with a hash of its members. Salt buckets are pre-aggregated, so only partial
aggregates are merged in a single task. Rare keys are not replicated, and no key table is broadcast.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from pricewright.session import SHUFFLE_PARTITIONS
from pricewright.sources.scratch import materialized

AggregateSpec = tuple[Callable[[Column], Column], Column]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(salt_by), get_shuffle_partitions(df)).cast("int")
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, aggs: Mapping[str, AggregateSpec]
) -> DataFrame:
    """Add group-level aggregates (sum, min or max) to each row.

    The ``salt_by`` column distinguishes rows within a group. ``df`` is read twice, and rows with a
    null key are dropped.
    """
    salted_df = _add_salt(df, salt_by)
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(agg_fn(x).alias(name) for name, (agg_fn, x) in aggs.items())
    )
    window = Window.partitionBy(key)
    final_aggs = [
        agg_fn(col(name)).over(window).alias(name) for name, (agg_fn, _) in aggs.items()
    ]
    return salted_df.join(
        partial_df.select(key, "salt", *final_aggs), [key, "salt"]
    ).drop("salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table of any size.

    Each lookup row is replicated only to the salt buckets that contain its key. ``df`` is read twice.
    """
    salted_df = _add_salt(df, salt_by)
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], how).drop("salt")


def assign_slices(
    df: DataFrame, group: Column, stratum: Column, sort_hash: Column, n_slices: int
) -> DataFrame:
    """Prepare ``df`` for ranking each group by ``stratum``, then by the 64-bit ``sort_hash``.

    Adds ``draw`` (the hash) and ``slice``. The leading bits of the hash split each stratum into at
    least ``n_slices`` slices that are contiguous in rank order, so ranks do not depend on the slice count.
    """
    hash_prefix = shiftright("draw", 64 - max(1, (n_slices - 1).bit_length()))
    slice_key = struct(
        group.alias("group"), stratum.alias("stratum"), hash_prefix.alias("part")
    )
    sliced_df = df.withColumn("draw", sort_hash).withColumn("slice", slice_key)
    # Make the fields nullable to match a stored table, so joins avoid a cast and a second shuffle.
    return sliced_df.withColumn(
        "slice", col("slice").cast(sliced_df.schema["slice"].dataType.simpleString())
    )


def aggregate_slices(sliced_df: DataFrame, **sums: Column) -> DataFrame:
    """Return one row per slice: ``slice``, ``group``, ``rows_before`` (its offset in the group) and ``sums``."""
    sum_exprs = [F.sum(value).alias(name) for name, value in sums.items()]
    slice_stats_df = sliced_df.groupBy("slice").agg(count("*").alias("n"), *sum_exprs)
    window = Window.partitionBy("slice.group").orderBy("slice.stratum", "slice.part")
    offset = F.sum("n").over(window) - col("n")
    return slice_stats_df.select(
        "slice", "slice.group", offset.alias("rows_before"), *sums
    )


def with_rank(
    sliced_df: DataFrame, slice_stats_df: DataFrame, tiebreaker: Column
) -> DataFrame:
    """Add each row's 0-based ``rank`` within its group, plus its slice's columns, in one shuffle."""
    row_number = F.row_number().over(Window.partitionBy("slice").orderBy("draw", "tie"))
    numbered_df = (
        sliced_df.withColumn("tie", tiebreaker)
        .withColumn("in_slice", row_number)
        .join(slice_stats_df, "slice")
    )
    return numbered_df.withColumn("rank", col("rows_before") + col("in_slice") - 1)


def with_sorted_rank(df: DataFrame, sort_key: Column) -> DataFrame:
    """Add a global 0-based ``rank`` ordered by ``sort_key``, which must be unique.

    Range partitions are sorted in parallel. Only one offset per shuffle partition is broadcast.
    """
    sorted_df = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
    id_cols = {"range": spark_partition_id(), "number": monotonically_increasing_id()}
    numbered_df = materialized(sorted_df.withColumns(id_cols))
    partition_stats_df = numbered_df.groupBy("range").agg(
        count("*").alias("n"), F.min("number").alias("first")
    )
    offset = F.sum("n").over(Window.orderBy("range")) - col("n") - col("first")
    joined_df = numbered_df.join(
        broadcast(partition_stats_df.select("range", offset.alias("shift"))), "range"
    )
    return joined_df.select(*df.columns, (col("number") + col("shift")).alias("rank"))
