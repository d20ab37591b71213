"""Deterministic random splits with exact sizes, independent of input partitioning.

Rows are ordered by the MD5 digest of ``<seed>:<key>``, which any engine can reproduce, and that
order is divided into consecutive blocks. ``randomSplit`` guarantees neither exact sizes nor the
same assignment after repartitioning.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    isnull,
    least,
    lit,
    md5,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

DEFAULT_SEED = 42
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HOLDOUT = "holdout"

ROWS_PER_BUCKET = 100_000
# Each counting pass extends the digest prefix by this many hex digits, giving 4,096 sub-buckets.
_DIGITS_PER_PASS = 3
# Global row numbering broadcasts one offset per bucket, so it is capped at 16**5 buckets.
_NUMBERING_DIGITS = range(2, 6)
# Duplicates of a row are numbered in chunks of this size, which can be spread across tasks.
_COPIES_PER_RUN = 100_000


class ShuffledOrder:
    """A seeded random ordering of a table whose ``key`` columns form a unique, non-null key.

    Digests are uniformly distributed, so their prefixes give balanced buckets regardless of data
    skew. The table is scanned more than once; materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        seed: int = DEFAULT_SEED,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self._df = df
        self._key = list(key)
        self._rows_per_bucket = rows_per_bucket
        self._digest = md5(concat_ws(":", lit(seed), *self._key))
        self._top_buckets = self._buckets_within([""])
        self.n_rows = sum(size for _, size in self._top_buckets)

    def with_position(self) -> DataFrame:
        """Add each row's 1-based ``position`` in the ordering."""
        prefix_lengths = (
            n for n in _NUMBERING_DIGITS if self.n_rows <= self._rows_per_bucket * 16**n
        )
        bucket = substring("_digest", 1, next(prefix_lengths, _NUMBERING_DIGITS[-1]))
        bucketed_df = self._df.withColumn("_digest", self._digest).withColumn(
            "_bucket", bucket
        )
        offset = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
        offsets = (
            bucketed_df.groupBy("_bucket")
            .count()
            .select("_bucket", offset.alias("_before"))
        )
        row_number = F.row_number().over(
            Window.partitionBy("_bucket").orderBy("_digest", *self._key)
        )
        position = (col("_before") + row_number).alias("position")
        return bucketed_df.join(broadcast(offsets), "_bucket").select(
            *self._df.columns, position
        )

    def block_label(self, sizes: Mapping[Any, int]) -> Column:
        """Return each row's label for consecutive ``{label: size}`` blocks, or null past the last block.

        Rows are compared with the block boundary rows to avoid a global sort.
        """
        boundary_rows = self._rows_at(
            end for end in _get_block_end_positions(sizes).values() if end < self.n_rows
        )
        field_names = ["_digest", *self._key]
        sort_key = struct(self._digest.alias("_digest"), *self._key)

        def is_at_or_before(end: int) -> Column:
            if end not in boundary_rows:
                return lit(True)
            return sort_key <= struct(
                *(lit(v).alias(n) for n, v in zip(field_names, boundary_rows[end]))
            )

        return _first_matching_block_label(sizes, is_at_or_before)

    def _within(self, prefixes: Sequence[str]) -> DataFrame:
        prefix_length = len(prefixes[0])
        return (
            self._df.filter(self._digest.substr(1, prefix_length).isin(*prefixes))
            if prefix_length
            else self._df
        )

    def _buckets_within(self, prefixes: Sequence[str]) -> list[tuple[str, int]]:
        sub_bucket = self._digest.substr(1, len(prefixes[0]) + _DIGITS_PER_PASS)
        return sorted(
            map(tuple, self._within(prefixes).groupBy(sub_bucket).count().collect())
        )

    def _rows_at(self, positions: Iterable[int]) -> dict[int, tuple]:
        """Return the digest and key at each position, using counts to narrow the search to small buckets."""
        locations = {position: ("", position) for position in positions}
        if not locations:
            return {}
        buckets = self._top_buckets
        while True:
            locations = {
                position: _refine_bucket_position(*location, buckets)
                for position, location in locations.items()
            }
            prefixes = sorted({prefix for prefix, _ in locations.values()})
            if all(
                size <= self._rows_per_bucket
                for bucket_prefix, size in buckets
                if bucket_prefix in prefixes
            ):
                break
            buckets = self._buckets_within(prefixes)
            if buckets[0][0] == prefixes[0]:
                raise ValueError(f"The columns {self._key} are not a unique key.")
        rows = sorted(self._within(prefixes).select(self._digest, *self._key).collect())
        digests = [row[0] for row in rows]
        return {
            position: rows[bisect_left(digests, prefix) + rank - 1]
            for position, (prefix, rank) in locations.items()
        }


def _refine_bucket_position(
    prefix: str, rank: int, buckets: Sequence[tuple[str, int]]
) -> tuple[str, int]:
    """Map a rank within the ``prefix`` bucket to a sub-bucket and the rank within it."""
    sub_prefixes, sizes = zip(
        *(bucket for bucket in buckets if bucket[0].startswith(prefix))
    )
    offsets = [0, *accumulate(sizes)]
    index = bisect_left(offsets, rank) - 1
    return sub_prefixes[index], rank - offsets[index]


def _get_block_end_positions(sizes: Mapping[Any, int]) -> dict[Any, int]:
    """Return the last position of each non-empty block."""
    return {
        label: end
        for label, end in zip(sizes, accumulate(sizes.values()))
        if sizes[label]
    }


def _first_matching_block_label(
    sizes: Mapping[Any, int], is_at_or_before: Callable[[int], Column]
) -> Column:
    label = when(lit(False), lit(next(iter(sizes))))
    for value, end in _get_block_end_positions(sizes).items():
        label = label.when(is_at_or_before(end), lit(value))
    return label


def block_label_at(position: Column, sizes: Mapping[Any, int]) -> Column:
    """Return the label of the block containing ``position``, given consecutive ``{label: size}`` blocks."""
    return _first_matching_block_label(sizes, lambda end: position <= end)


def holdout_sizes(n_rows: int, percent: int = 20) -> dict[str, int]:
    """Return the train and holdout sizes, rounding the holdout up."""
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100.")
    n_holdout = (n_rows * percent + 99) // 100
    return {TRAIN: n_rows - n_holdout, HOLDOUT: n_holdout}


def three_way_sizes(n_rows: int, percent: int = 20) -> dict[str, int]:
    """Return train, validation and test sizes by halving the holdout; validation gets any extra row."""
    n_train, n_holdout = holdout_sizes(n_rows, percent).values()
    return {TRAIN: n_train, VALIDATION: (n_holdout + 1) // 2, TEST: n_holdout // 2}


def fold_sizes(n_rows: int, n_folds: int) -> dict[int, int]:
    """Return the size of each fold, distributing the remainder across the first folds."""
    size, remainder = divmod(n_rows, n_folds)
    return {fold: size + (fold < remainder) for fold in range(n_folds)}


def with_content_key(
    df: DataFrame, key_name: str, copies_per_run: int = _COPIES_PER_RUN
) -> DataFrame:
    """Add a surrogate key that is independent of storage layout and read order.

    The key is a 64-bit hash of the row's values and its index among duplicates. Duplicates are
    collapsed into counts before the shuffle and exploded back into rows after it.
    """
    columns = [f"_c{position}" for position in range(len(df.columns))]
    counts = df.toDF(*columns).groupBy(*columns).count()
    small_groups = counts.filter(col("count") <= copies_per_run).withColumn(
        "first", lit(1)
    )
    large_groups = counts.filter(col("count") > copies_per_run)
    chunks = large_groups.withColumn(
        "first", explode(sequence(lit(1), "count", lit(copies_per_run)))
    )
    copy_indices = sequence("first", least("count", col("first") + copies_per_run - 1))
    exploded_df = small_groups.union(chunks.repartition("first", *columns)).withColumn(
        "copy", explode(copy_indices)
    )
    key = xxhash64(*columns, *map(isnull, columns), "copy")
    return exploded_df.select(*columns, key).toDF(*df.columns, key_name)


def split_holdout(
    df: DataFrame, key: Sequence[str], percent: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: ``holdout`` for exactly ``percent`` of the rows, otherwise ``train``."""
    order = ShuffledOrder(df, key, seed)
    return df.withColumn(
        "split_name", order.block_label(holdout_sizes(order.n_rows, percent))
    )


def split_train_validation_test(
    df: DataFrame, key: Sequence[str], percent: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split_name``: ``validation`` or ``test`` for the held-out ``percent``, otherwise ``train``."""
    order = ShuffledOrder(df, key, seed)
    return df.withColumn(
        "split_name", order.block_label(three_way_sizes(order.n_rows, percent))
    )


def assign_train_folds(
    df: DataFrame,
    key: Sequence[str],
    n_folds: int,
    percent: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the training rows of ``split_holdout`` with a 0-based ``fold_no`` in equal consecutive blocks."""
    order = ShuffledOrder(df, key, seed)
    n_train = holdout_sizes(order.n_rows, percent)[TRAIN]
    folds_df = df.withColumn("fold_no", order.block_label(fold_sizes(n_train, n_folds)))
    return folds_df.filter(col("fold_no").isNotNull())
