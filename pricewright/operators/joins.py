"""Join helpers that handle skewed keys."""

import functools
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pricewright.operators.columns import named, positional_names, require_columns

BROADCAST_BYTES = 256 * 2**20
N_SALT_BUCKETS = 64
# Estimated size of a field in a Spark row, excluding variable-length data.
_FIELD_BYTES = 16
# Bloom filter sizing: keys per 64-bit cell, maximum number of cells, and bits set per key.
_KEYS_PER_CELL = 4
_MOST_CELLS = 2**21
_BITS_PER_KEY = 3
# Beyond this many keys, the filter's false positive rate reaches about 50%.
_MOST_FILTERED_KEYS = 32 * _MOST_CELLS


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a large fact table to a materialised lookup table with one row per key.

    The lookup is broadcast if its estimated size fits ``broadcast_bytes``, which avoids shuffling
    ``facts``. Otherwise the join is salted to spread a hot key over ``N_SALT_BUCKETS`` tasks.
    """
    row_bytes = lit(_FIELD_BYTES * len(lookup.columns)).cast("long")
    for name, data_type in lookup.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(named(name)), lit(0))
        elif data_type.startswith(("array", "map", "struct")):
            row_bytes += coalesce(
                _FIELD_BYTES * octet_length(to_json(named(name))), lit(0)
            )
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return null_safe_join(facts, broadcast(lookup), on, how)
    salt = pmod(
        xxhash64(*map(named, facts.columns), spark_partition_id()), N_SALT_BUCKETS
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(N_SALT_BUCKETS - 1)))
    )
    return null_safe_join(
        facts.withColumn("_salt", salt), salted_lookup, [*on, "_salt"], how
    ).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: Literal["inner", "left"]
) -> DataFrame:
    """Equi-join with null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {name: f"_other_{name}" for name in on}
    join_condition = [
        named(name).eqNullSafe(named(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_summary(
    facts: DataFrame, summary: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add summary columns with ``lookup_join``, or as literals for a global summary with no join key."""
    if by:
        return lookup_join(facts, summary, by)
    row = summary.first()
    literals = {
        f.name: lit(row and row[f.name]).cast(f.dataType) for f in summary.schema
    }
    return facts.filter(lit(row is not None)).withColumns(literals)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the materialised ``lookup``.

    Only possible matches need shuffling for a join with ``lookup``. The broadcast Bloom filter is
    capped at ``_MOST_CELLS`` cells; exceeding its capacity only raises the false positive rate.
    """
    n_cells = min(lookup.count() // _KEYS_PER_CELL + 1, _MOST_CELLS)
    cell = pmod(xxhash64(key), n_cells)
    bit_offsets = (
        pmod(xxhash64(key, lit(i)), 64).cast("int") for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    mask = functools.reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", one, n) for n in bit_offsets),
    )
    bloom_filter = lookup.groupBy(cell.alias("cell")).agg(bit_or(mask).alias("bits"))
    probed = df.withColumn("cell", cell).join(broadcast(bloom_filter), "cell", "left")
    may_match = col(key).isNotNull() & col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop("cell", "bits"), probed.filter(
        ~may_match
    ).drop("cell", "bits")


def attach_columns(
    df: DataFrame, other: DataFrame, key: str, *, stored: bool = False
) -> DataFrame:
    """Left-join ``other``'s columns on a key that is unique on both sides; unmatched rows get nulls.

    Raises ``ValueError`` on a column name collision. Set ``stored`` when both inputs can be re-read
    cheaply and deterministically. Definite non-matches then bypass the shuffle, provided the key is
    an integer and ``other`` has at most half as many rows as ``df`` and fits a Bloom filter.
    """
    require_columns(df, [key])
    require_columns(other, [key])
    new_names = [name for name in other.columns if name != key]
    existing_names = {name.lower() for name in df.columns}
    if collisions := [name for name in new_names if name.lower() in existing_names]:
        raise ValueError(f"Column names already taken: {collisions}")

    def join_other(left: DataFrame) -> DataFrame:
        return left.join(other, key, "left").select(
            *map(named, [*df.columns, *new_names])
        )

    if not (stored and _should_use_bloom_filter(df, other, key)):
        return join_other(df)
    aliases = positional_names(len(df.columns))
    key_alias = aliases[df.columns.index(key)]
    splits = split_by_bloom_filter(
        df.toDF(*aliases), other.select(named(key).alias(key_alias)), key_alias
    )
    possible_matches, unmatched = (split.toDF(*df.columns) for split in splits)
    return join_other(possible_matches).unionByName(unmatched, allowMissingColumns=True)


def _should_use_bloom_filter(df: DataFrame, other: DataFrame, key: str) -> bool:
    """Return whether a Bloom filter on ``other``'s keys can safely prune a large fraction of ``df``."""
    key_type = df.schema[key].dataType
    # Keys that are equal only after a cast, padding or collation can hash differently.
    if key_type != other.schema[key].dataType or not isinstance(key_type, IntegralType):
        return False
    return other.count() <= min(df.count() // 2, _MOST_FILTERED_KEYS)
