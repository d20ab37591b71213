"""Compute candidate split thresholds and aggregate rows that fall into the same bins.

Models can be fitted on several training subsets at once, each holding out at most one fold.
A subset's thresholds and cells are computed from its own rows only.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    lit,
    posexplode_outer,
    substring,
    when,
    xxhash64,
)

from pricewright.functions.numbers import is_finite
from pricewright.operators.arrays import as_matrix
from pricewright.operators.ranking import with_running_totals
from pricewright.session import ship_package

DEFAULT_MAX_BINS = 64
# Every bin index, including the missing-value bin, must fit in one byte.
BIN_LIMIT = 255
# Candidate quantiles per bin, computed over both the rows and the distinct values.
_CANDIDATES_PER_BIN = 4

HeldOutFolds = Sequence[int | None]


def find_thresholds(
    df: DataFrame, n_features: int, max_bins: int, held_out: HeldOutFolds = (None,)
) -> list[list[np.ndarray]]:
    """Return edges for up to ``max_bins`` bins per subset and feature, at most one bin per distinct value.

    A value frequent enough to fill a bin gets its own, and the other values share the remaining bins.
    Missing values get an extra bin. Edges are computed from exact counts rather than a quantile
    sketch, so they are independent of partitioning and refitting produces the same trees.
    """
    if not 2 <= max_bins <= BIN_LIMIT:
        raise ValueError(f"max_bins must lie between 2 and {BIN_LIMIT}.")
    fold_cols = ["fold_no"] if any(fold is not None for fold in held_out) else []
    # With a non-outer explode, Catalyst infers a filter on all features and expands it for
    # every combination of their aliases, which takes exponential time.
    values_df = df.select(
        *fold_cols, posexplode_outer("features").alias("feature", "value")
    )
    counts_df = (
        values_df.groupBy(*fold_cols, "feature", "value")
        .count()
        .withColumn("subset", _explode_subsets(held_out))
    )
    if fold_cols:
        counts_df = counts_df.groupBy("subset", "feature", "value").agg(
            F.sum("count").alias("count")
        )
    totals_df = with_running_totals(
        counts_df,
        {
            "rows": col("count"),
            "values": is_finite(col("value")).eqNullSafe(True).cast("int"),
        },
        order_by=[asc_nulls_last("value")],
        by=["subset", "feature"],
    )

    def crosses_quantile(name: str, weight: Column) -> Column:
        n_quantiles = _CANDIDATES_PER_BIN * max_bins
        running_total = col(f"{name}_so_far")
        before, after = (
            floor(n * n_quantiles / col(f"{name}_in_group"))
            for n in (running_total - weight, running_total)
        )
        return after > before

    is_candidate = crosses_quantile("rows", col("count")) | crosses_quantile(
        "values", lit(1)
    )
    candidates = defaultdict(list)
    for row in totals_df.filter(when(is_finite(col("value")), is_candidate)).collect():
        candidates[row.subset, row.feature].append(row)
    return [
        [
            _compute_bin_edges(candidates[subset, feature], max_bins)
            for feature in range(n_features)
        ]
        for subset in range(len(held_out))
    ]


def _explode_subsets(held_out: HeldOutFolds) -> Column:
    """Return a column that explodes each row into the indices of the subsets it belongs to."""
    conditions = [
        lit(True) if fold is None else col("fold_no") != fold for fold in held_out
    ]
    return explode(
        array_compact(
            array(*(when(in_subset, i) for i, in_subset in enumerate(conditions)))
        )
    )


def _compute_bin_edges(candidates: Sequence[Row], max_bins: int) -> np.ndarray:
    """Compute edges by repeatedly bisecting the largest splittable bin, up to ``max_bins`` bins."""
    if not candidates:
        return np.empty(0)
    edge_by_rank = {
        row.rows_so_far - row["count"]: np.nextafter(row.value, -np.inf)
        for row in candidates
    }
    edge_by_rank |= {0: -np.inf} | {row.rows_so_far: row.value for row in candidates}
    ranks = np.array(sorted(edge_by_rank))
    last = len(ranks) - 1

    cuts, bin_heap = [], [(0, 0, last)]
    while bin_heap and len(cuts) < max_bins - 1:
        _, low, high = heapq.heappop(bin_heap)
        if high - low > 1:
            cut = (
                low
                + 1
                + np.abs(2 * ranks[low + 1 : high] - ranks[low] - ranks[high]).argmin()
            )
            cuts.append(cut)
            for start, end in ((low, cut), (cut, high)):
                heapq.heappush(bin_heap, (ranks[start] - ranks[end], start, end))
    if ranks[last] < candidates[0].rows_in_group:
        cuts.append(last)
    return np.array([edge_by_rank[rank] for rank in ranks[sorted(cuts)]])


def aggregate_cells(
    df: DataFrame,
    thresholds: Sequence[Sequence[np.ndarray]],
    held_out: HeldOutFolds,
    keep_labels_apart: bool,
) -> DataFrame:
    """Group by ``subset`` and ``bins``, returning the row count (``rows``) and ``label_sum``.

    Row sampling requires ``keep_labels_apart``, which also groups by ``key``, a deterministic hash
    of the bins and label, so that the rows within each group are interchangeable.
    """
    ship_package(df.sparkSession)
    n_features = len(thresholds[0])

    @arrow_udf("binary")
    def bin_features(features: pa.Array) -> pa.Array:
        x = as_matrix(features)
        bins = np.empty((len(x), len(thresholds), n_features), np.uint8)
        for subset, feature in np.ndindex(bins.shape[1:]):
            bins[:, subset, feature] = np.searchsorted(
                thresholds[subset][feature], x[:, feature]
            )
        row_type = pa.binary(len(thresholds) * n_features)
        return pa.Array.from_buffers(row_type, len(x), [None, pa.py_buffer(bins)]).cast(
            pa.binary()
        )

    binned_df = df.withColumn("bins", bin_features("features")).withColumn(
        "subset", _explode_subsets(held_out)
    )
    bins = substring("bins", col("subset") * n_features + 1, n_features)
    key_cols = [xxhash64(bins, "label").alias("key")] if keep_labels_apart else []
    grouped = binned_df.groupBy("subset", bins.alias("bins"), *key_cols)
    return grouped.agg(count("*").alias("rows"), F.sum("label").alias("label_sum"))
