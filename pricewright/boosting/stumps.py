"""Boost decision stumps, with every distinct value of every feature as a candidate threshold.

A stump shifts the residuals of all rows on one side by the same amount. The residual sum of any
feature value can therefore be updated from co-occurrence counts, which are computed in one pass
and reused in all rounds. When there are too many distinct values for a co-occurrence matrix, each
round re-aggregates the rows instead. Both strategies produce the same stumps.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, posexplode, when

from pricewright.boosting.splits import (
    TIE_TOLERANCE,
    argmax_with_tolerance,
    leaf_value,
    score,
)
from pricewright.boosting.trees import Ensemble, Tree, make_leaves
from pricewright.operators.arrays import as_matrix
from pricewright.operators.ranking import with_running_totals
from pricewright.session import ship_package
from pricewright.sources.scratch import checkpoint_dataframe

# Maximum number of distinct values in the co-occurrence matrix, which grows quadratically.
MAX_PAIRED_VALUES = 2048


class Stump(NamedTuple):
    """A tree that predicts ``left_step`` if ``features[feature] <= threshold``, else ``right_step``."""

    feature: int
    threshold: float
    left_step: float
    right_step: float

    def as_tree(self) -> Tree:
        nodes = make_leaves(
            [1, 2, 3], values=np.array([np.nan, self.left_step, self.right_step])
        )
        nodes["feature"][0], nodes["threshold"][0] = self.feature, self.threshold
        return Tree(nodes)


def boost_stumps(
    df: DataFrame,
    n_rounds: int,
    learning_rate: float,
    max_paired_values: int = MAX_PAIRED_VALUES,
) -> tuple[list[Stump], Ensemble]:
    """Fit stumps to ``label`` using the ``features`` array, which must have no missing values.

    No stumps are returned if every feature is constant. Ties are broken by the lowest feature
    index, then the smallest threshold.
    """
    base_prediction = df.agg(avg("label")).first()[0] or 0.0
    df = df.select("features", (col("label") - base_prediction).alias("residual"))
    value_stats = _sum_residuals_by_value(df).limit(max_paired_values + 1).toArrow()
    if len(value_stats) <= max_paired_values:
        stump_iter = _boost_from_pair_counts(df, value_stats, learning_rate)
    else:
        stump_iter = _boost_from_scans(df, learning_rate)
    stumps = list(islice(stump_iter, n_rounds))
    return stumps, Ensemble(base_prediction, [stump.as_tree() for stump in stumps])


def _sum_residuals_by_value(df: DataFrame) -> DataFrame:
    exploded_df = df.select(
        posexplode("features").alias("feature", "value"), "residual"
    )
    return exploded_df.groupBy("feature", "value").agg(
        count("*").alias("n"), F.sum("residual").alias("residual")
    )


def _boost_from_pair_counts(
    df: DataFrame, value_stats: pa.Table, learning_rate: float
) -> Iterator[Stump]:
    value_stats = value_stats.sort_by(
        [("feature", "ascending"), ("value", "ascending")]
    )
    feature, value, n, residual = (column.to_numpy() for column in value_stats.columns)
    # Row t of this matrix marks the values that candidate t sends left.
    left_mask = (feature[:, None] == feature) & (value[:, None] >= value)
    n_total = n[feature == 0].sum()
    g_total = residual[feature == 0].sum()
    candidates = np.flatnonzero(left_mask @ n < n_total)
    if not len(candidates):
        return
    left_mask = left_mask[candidates].astype(np.float64)
    n_left = left_mask @ n
    g_left = left_mask @ residual
    n_left_overlap = left_mask @ _count_value_pairs(df, feature, value) @ left_mask.T
    while True:
        best = argmax_with_tolerance(
            score(n_left, g_left) + score(n_total - n_left, g_total - g_left)
        )
        left_step = leaf_value(n_left[best], g_left[best], learning_rate)
        right_step = leaf_value(
            n_total - n_left[best], g_total - g_left[best], learning_rate
        )
        yield Stump(
            int(feature[candidates[best]]),
            value[candidates[best]],
            left_step,
            right_step,
        )
        g_left = (
            g_left
            - left_step * n_left_overlap[best]
            - right_step * (n_left - n_left_overlap[best])
        )
        g_total = (
            g_total - left_step * n_left[best] - right_step * (n_total - n_left[best])
        )


def _count_value_pairs(
    df: DataFrame, feature: np.ndarray, value: np.ndarray
) -> np.ndarray:
    """Return the co-occurrence matrix of all distinct (feature, value) entries, which must be sorted."""
    n_values = len(value)
    spans = [
        slice(*np.searchsorted(feature, [f, f + 1])) for f in range(feature[-1] + 1)
    ]

    def count_partition_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_values, n_values), np.int64)
        for batch in batches:
            columns = as_matrix(batch["features"]).T
            encoded_columns = [
                (span, np.searchsorted(value[span], x))
                for span, x in zip(spans, columns)
            ]
            for (span_a, a), (span_b, b) in combinations_with_replacement(
                encoded_columns, 2
            ):
                block = counts[span_a, span_b]
                block += np.bincount(
                    a * block.shape[1] + b, minlength=block.size
                ).reshape(block.shape)
        a, b = np.nonzero(counts)
        yield pa.record_batch([a, b, counts[a, b]], names=["a", "b", "n"])

    ship_package(df.sparkSession)
    partial_counts_df = df.select("features").mapInArrow(
        count_partition_pairs, "a long, b long, n long"
    )
    a, b, n = (
        c.to_numpy()
        for c in partial_counts_df.groupBy("a", "b").sum("n").toArrow().columns
    )
    counts = np.zeros((n_values, n_values))
    counts[a, b] = counts[b, a] = n
    return counts


def _boost_from_scans(df: DataFrame, learning_rate: float) -> Iterator[Stump]:
    n_left = col("rows_so_far")
    g_left = col("g_so_far")
    n_right = col("rows_in_group") - n_left
    g_right = col("g_in_group") - g_left
    while True:
        sum_cols = {"rows": col("n"), "g": col("residual")}
        running_totals_df = with_running_totals(
            _sum_residuals_by_value(df), sum_cols, ["value"], by=["feature"]
        )
        candidates_df = checkpoint_dataframe(
            running_totals_df.filter(n_right > 0).select(
                "feature",
                "value",
                leaf_value(n_left, g_left, learning_rate).alias("left_step"),
                leaf_value(n_right, g_right, learning_rate).alias("right_step"),
                (score(n_left, g_left) + score(n_right, g_right)).alias("score"),
            )
        )
        best_score = candidates_df.agg(F.max("score")).first()[0]
        if best_score is None:
            return
        tied_df = candidates_df.filter(col("score") >= best_score * (1 - TIE_TOLERANCE))
        stump = Stump(*tied_df.orderBy("feature", "value").drop("score").first())
        yield stump
        goes_left = col("features")[stump.feature] <= stump.threshold
        step = when(goes_left, stump.left_step).otherwise(stump.right_step)
        df = df.withColumn("residual", col("residual") - step)
