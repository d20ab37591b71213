"""Executor-side conversions between Arrow columns and NumPy arrays."""

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix, mapping null to NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), from_pandas=True))
