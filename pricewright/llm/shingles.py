"""Executor-side word shingling: shingle sets, MinHash signatures and exact Jaccard similarity."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricewright.llm.words import pieces, sorted_distinct, window_hashes, word_stream

SIGNATURE_TOKENS = 128
TOKEN_BYTES = 2
# Multiplying well-mixed 32-bit values by an odd number permutes them.
_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"minhash", seed=i) | 1] for i in range(SIGNATURE_TOKENS)],
    np.uint32,
)
_SHINGLES_PER_CHUNK = 2048
_CELLS_PER_CHUNK = 2**22


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_size`` words yields a single
    shingle, and a text with no words yields an empty set.
    """
    for chunk in pieces(texts):
        words = word_stream(pc.ascii_lower(texts[chunk]))
        hashes = window_hashes(words.codes, shingle_size)
        for start, word_codes in zip(words.bounds.tolist(), words.per_text()):
            if len(word_codes) >= shingle_size:
                yield sorted_distinct(
                    hashes[start : start + len(word_codes) - shingle_size + 1]
                )
            else:
                yield window_hashes(word_codes, max(len(word_codes), 1))


def signature(shingles: np.ndarray) -> bytes:
    """Compute the MinHash signature of a shingle set.

    Two signatures match at each token with probability equal to the sets' Jaccard similarity.
    """
    min_hashes = np.full(SIGNATURE_TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        permuted = _PERMUTATIONS * shingles[start : start + _SHINGLES_PER_CHUNK].astype(
            np.uint32
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(f"<u{TOKEN_BYTES}").tobytes()


def find_similar_pairs(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Return a boolean matrix marking pairs of non-empty sets with exact Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _intersection_sizes(sets, sizes)
    np.fill_diagonal(intersections, sizes)
    ratio = Fraction(threshold).limit_denominator(10**6)
    return (
        intersections * ratio.denominator
        >= (sizes[:, None] + sizes - intersections) * ratio.numerator
    )


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes.

    Multiplies the incidence matrix of sets and shared shingles by its transpose, in column chunks.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    adjacent_equal = shingles[1:] == shingles[:-1]
    equals_prev = np.append(False, adjacent_equal)
    equals_next = np.append(adjacent_equal, False)
    is_shared = equals_prev | equals_next
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = _CELLS_PER_CHUNK // len(sets)
    for offset in range(0, n_columns, chunk_size):
        start, end = np.searchsorted(columns, [offset, offset + chunk_size])
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - offset)), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
