"""Sharding by jump consistent hashing (Lamping and Veach 2014), using only built-in Spark expressions.

A row's shard depends only on its key and the number of shards; no hash ring or lookup table is needed.
Going from n to n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pricewright.llm.frames import AliasedFrame
from pricewright.llm.skew import (
    assign_slices,
    get_shuffle_partitions,
    aggregate_slices,
    with_rank,
)

# The multiplier of the paper's 64-bit linear congruential generator (LCG).
MULTIPLIER = 2862933555777941757
# A key makes about ln(shards) jumps; the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128
_LOW_BITS = 2**32 - 1
_SLICES_PER_TASK = 4


def _advance(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute the next LCG state as 32-bit halves, since Spark raises an error on integer overflow."""
    multiplier_high = (MULTIPLIER >> 32) + 1
    multiplier_low = (MULTIPLIER & _LOW_BITS) - 2**32
    next_low = low * multiplier_low + 1
    next_high = (
        (high * multiplier_low).bitwiseAND(_LOW_BITS)
        + low * multiplier_high
        + shiftright(next_low, 32)
    )
    return next_high.bitwiseAND(_LOW_BITS).alias("high"), next_low.bitwiseAND(
        _LOW_BITS
    ).alias("low")


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``n_shards - 1``, matching the published algorithm."""
    if not 0 < n_shards < 2**31:
        raise ValueError(
            f"The number of shards must be from 1 to 2^31 - 1, not {n_shards}."
        )

    def jump(state: Column, _: Column) -> Column:
        jump_factor = lit(2.0**31) / (shiftright(state["high"], 1) + 1)
        next_shard = floor((state["shard"] + 1) * jump_factor)
        next_state = struct(
            *_advance(state["high"], state["low"]), next_shard.alias("shard")
        )
        return when(next_shard < n_shards, next_state).otherwise(state)

    lcg_state = _advance(shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_BITS))
    initial_state = struct(*lcg_state, lit(0).cast("long").alias("shard"))
    iterations = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(
        iterations, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Map a key of any type to a shard. Keys that cast to the same string share a shard, as do nulls."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(
    df: DataFrame, n_shards: int, *, id_col: str = "doc_id", key_col: str | None = None
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    The shard key is ``key_col``, which defaults to the id. Slots follow a deterministic pseudorandom
    order given by a hash of the id, so a shard with a hot key is still numbered in parallel. Rows
    with a null or duplicate id each get their own slot, and empty input gives empty output. The rows
    are shuffled once.
    """
    aliased = AliasedFrame(df)
    shard = shard_for_key(aliased[key_col or id_col], n_shards)
    sort_hash = xxhash64(lit("slot"), aliased[id_col].cast("string"))
    n_partitions = get_shuffle_partitions(df)
    n_slices = n_partitions if key_col else _SLICES_PER_TASK * n_partitions // n_shards
    sliced_df = assign_slices(aliased.table, shard, lit(0), sort_hash, n_slices)
    ranked_df = with_rank(
        sliced_df, aggregate_slices(sliced_df), aliased.content_hash()
    )
    return aliased.restore(ranked_df, {"shard": col("group"), "slot": col("rank")})


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new Parquet directory partitioned by shard, and read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
