"""Executor-side helpers for encoding texts as streams of 64-bit codes."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are processed in chunks of about this size to bound each task's temporary memory usage.
PIECE_BYTES = 2**19
ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class CodeStream(NamedTuple):
    """Concatenated codes for multiple texts; text i maps to ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray

    def per_text(self) -> Iterator[np.ndarray]:
        return (
            self.codes[start:end]
            for start, end in itertools.pairwise(self.bounds.tolist())
        )


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each at most ``PIECE_BYTES`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // PIECE_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(texts)]))


def word_stream(texts: pa.Array) -> CodeStream:
    """Split texts on ASCII whitespace and hash each distinct word once. Null text yields no words."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = hashes.take(encoded.indices.to_numpy())
    empty_indices = np.flatnonzero(codes == xxhash.xxh3_64_intdigest(b""))
    offsets = words.offsets.to_numpy()
    return CodeStream(
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def mix_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values in place."""
    hashes *= ODD_MULTIPLIER
    hashes ^= hashes >> 32
    return hashes


def window_hashes(codes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` codes, indexed by start position."""
    n_windows = max(len(codes) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes += codes[offset : offset + n_windows]
        mix_bits(hashes)
    return hashes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
