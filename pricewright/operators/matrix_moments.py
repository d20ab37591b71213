"""Map-side aggregation for the correlation matrix: reduces each partition to pairwise column moments."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricewright.operators.arrays import as_matrix
from pricewright.operators.moments import MOMENTS


class _Moments(NamedTuple):
    """Pairwise moments. Entry ``[i, j]`` describes column i over rows where i and j are both finite."""

    n: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of ``features`` into one row of moments per column pair ``a <= b``."""
    acc = None
    for batch in filter(len, batches):
        batch_moments = _compute_moments(as_matrix(batch["features"]))
        acc = batch_moments if acc is None else _merge_moments(acc, batch_moments)
    if acc is not None:
        a, b = (index.astype(np.int32) for index in np.nonzero(np.triu(acc.n)))
        stats = np.stack([acc.low, acc.high, acc.mean, acc.squares])
        moment_arrays = [
            acc.n[a, b].astype(np.int64),
            *stats[:, a, b],
            *stats[:, b, a],
            acc.products[a, b],
        ]
        yield pa.record_batch([a, b, *moment_arrays], names=["a", "b", *MOMENTS])


def _compute_moments(values: np.ndarray) -> _Moments:
    """Compute pairwise moments, batching columns that share the same missing-value pattern."""
    columns = np.ascontiguousarray(values.T)
    finite_mask = np.isfinite(columns)
    columns_by_pattern = defaultdict(list)
    for i, pattern in enumerate(np.packbits(finite_mask, axis=1)):
        columns_by_pattern[pattern.tobytes()].append(i)

    shape = (len(columns), len(columns))
    n = np.zeros(shape)
    stats = np.zeros((4, *shape))
    products = np.zeros(shape)
    stats[:2] = np.nan
    for x_indices, y_indices in combinations_with_replacement(
        columns_by_pattern.values(), 2
    ):
        row_mask = finite_mask[x_indices[0]] & finite_mask[y_indices[0]]
        if row_mask.any():
            x, x_stats = _centre_columns(columns[x_indices].compress(row_mask, axis=1))
            y, y_stats = _centre_columns(columns[y_indices].compress(row_mask, axis=1))
            a, b = np.ix_(x_indices, y_indices)
            n[a, b] = n[b, a] = x.shape[1]
            stats[:, a, b], stats[:, b, a] = x_stats[:, :, None], y_stats[:, None, :]
            products[a, b] = products[b, a] = x @ y.T
    return _Moments(n, *stats, products)


def _centre_columns(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean-centre finite columns in place; also return min, max, mean minus min and sum of squares."""
    low = columns.min(axis=1)
    high = columns.max(axis=1)
    columns -= low[:, None]
    mean = columns.mean(axis=1)
    columns -= mean[:, None]
    return columns, np.stack([low, high, mean, np.einsum("ij,ij->i", columns, columns)])


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    n = left.n + right.n
    low = np.fmin(left.low, right.low)
    left_mean, right_mean = (
        np.nan_to_num(moments.low - low + moments.mean) for moments in (left, right)
    )
    delta = right_mean - left_mean
    weight = right.n / np.maximum(n, 1)
    return _Moments(
        n,
        low,
        np.fmax(left.high, right.high),
        left_mean + delta * weight,
        left.squares + right.squares + left.n * weight * delta * delta,
        left.products + right.products + left.n * weight * delta * delta.T,
    )
