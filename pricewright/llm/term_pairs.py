"""Find term pairs that predict a label, using exact co-occurrence counts over all labelled texts.

A pair is scored by the weaker of two conditional G-tests, each testing one term against the label
among the texts that contain the other. A term therefore gains nothing from being paired with one
that predicts the label on its own.

Terms are split into groups, and each task counts co-occurrences between two groups, one term at a
time, so the full pair table is never materialised. Each group is shuffled once into its own
partition. Tasks come from Cartesian products of those partitions, so groups are reread but never
replicated.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, monotonically_increasing_id

from pricewright.sources.workspace import Workspace

# Approximate maximum number of term occurrences per group, which bounds task memory.
_GROUP_OCCURRENCES = 2**24
# Number of texts processed at a time, which keeps temporary arrays small.
_TEXTS_PER_CHUNK = 512
# More bands of groups mean fewer redundant reads, but the query plan has a join for each pair of bands.
_MAX_BANDS = 8


def _xlogx(count: np.ndarray) -> np.ndarray:
    return count * np.log(np.maximum(count, 1))


def _deviance(pos: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the maximum G statistic over all splits of ``total`` texts, ``pos`` of which have label 1."""
    return 2 * (_xlogx(total) - _xlogx(pos) - _xlogx(total - pos))


def _g_statistic(
    pos: np.ndarray, total: np.ndarray, all_pos: np.ndarray, all_total: np.ndarray
) -> np.ndarray:
    return (
        _deviance(all_pos, all_total)
        - _deviance(pos, total)
        - _deviance(all_pos - pos, all_total - total)
    )


def _abs_log_odds_ratio(
    pos: np.ndarray, total: np.ndarray, all_pos: np.ndarray, all_total: np.ndarray
) -> np.ndarray:
    """Return the absolute log odds ratio between a subset of texts and its complement."""
    neg, all_neg = total - pos, all_total - all_pos
    return np.abs(
        np.log(
            (pos + 0.5) * (all_neg - neg + 0.5) / ((neg + 0.5) * (all_pos - pos + 0.5))
        )
    )


def _min_support(
    positives: np.ndarray, totals: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a per-term lower bound on the co-occurrence count needed to exceed ``threshold``.

    Below this count, the G statistic falls short even if all shared texts have the same label.
    """
    support = np.ones(len(totals), np.int64)
    for _ in range(math.ceil(threshold)):
        extremes = np.stack(
            [
                np.minimum(support, positives),
                np.maximum(support - (totals - positives), 0),
            ]
        )
        support += (
            _g_statistic(extremes, support, positives, totals).max(axis=0) <= threshold
        )
    return support


def _pack_codes(chunks: pa.ChunkedArray, code_type: np.dtype) -> pa.Array:
    """Pack ``_encode_chunks`` output into one binary value per text, which Arrow gathers much faster than lists."""
    lengths, codes = (b"".join(field.to_pylist()) for field in chunks.flatten())
    bounds = np.append(0, np.cumsum(np.frombuffer(lengths, code_type), dtype=np.int64))
    buffers = [None, pa.py_buffer(code_type.itemsize * bounds), pa.py_buffer(codes)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _unpack_codes(
    packed: pa.Array, code_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = packed.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        // code_type.itemsize
    )
    return np.frombuffer(data, code_type, bounds[-1])[bounds[0] :], bounds - bounds[0]


def _encode_chunks(
    batch: pa.RecordBatch, term_ranks: np.ndarray, n_groups: int, code_type: np.dtype
) -> pa.StructArray:
    """Encode a batch as one struct per group, with its term ``codes`` and ``lengths`` (codes per text).

    A code is a term's index within its group, with the text's label in the lowest bit.
    """
    lengths = [bytearray() for _ in range(n_groups)]
    codes = [bytearray() for _ in range(n_groups)]
    for start in range(0, len(batch), _TEXTS_PER_CHUNK):
        chunk = batch.slice(start, _TEXTS_PER_CHUNK)
        ranks = term_ranks.take(chunk["terms"].flatten().to_numpy())
        text_ids = np.repeat(
            np.arange(len(chunk)), chunk["terms"].value_lengths().to_numpy()
        )[ranks >= 0]
        term_indices, groups = np.divmod(ranks[ranks >= 0], n_groups)
        encoded = (
            2 * term_indices + chunk["label"].to_numpy().astype(np.int32)[text_ids]
        ).astype(code_type)
        sizes = np.bincount(
            groups * len(chunk) + text_ids, minlength=n_groups * len(chunk)
        ).reshape(n_groups, -1)
        order = np.argsort(groups.astype(np.min_scalar_type(n_groups)), kind="stable")
        for group, group_codes in enumerate(
            np.split(encoded[order], np.cumsum(sizes.sum(axis=1))[:-1])
        ):
            lengths[group] += sizes[group].astype(code_type).tobytes()
            codes[group] += group_codes.tobytes()
    return pa.StructArray.from_arrays(
        [pa.array(field, pa.binary()) for field in (lengths, codes)],
        ["lengths", "codes"],
    )


def _count_cooccurrences(
    left: pa.Array, right: pa.Array, n_right: int, code_type: np.dtype
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each left term with its positive (label 1) and total co-occurrence counts for every right term."""
    codes, bounds = _unpack_codes(left, code_type)
    text_ids = np.repeat(np.arange(len(left), dtype=np.int32), np.diff(bounds))[
        np.argsort(codes, kind="stable")
    ]
    ends = np.cumsum(np.bincount(codes >> 1)).tolist()
    for term, (start, end) in enumerate(itertools.pairwise([0, *ends])):
        counts = np.zeros(2 * n_right, np.int64)
        for offset in range(start, end, _TEXTS_PER_CHUNK):
            right_codes, _ = _unpack_codes(
                right.take(text_ids[offset : min(offset + _TEXTS_PER_CHUNK, end)]),
                code_type,
            )
            np.add.at(counts, right_codes, 1)
        yield term, counts[1::2], counts[::2] + counts[1::2]


def compute_pair_salience(
    examples: DataFrame,
    positives: np.ndarray,
    totals: np.ndarray,
    min_statistic: float,
    salience_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each term's maximum salience over its pairs, or 0 if it has no qualifying pair.

    ``salience_fn`` scores a pair from its G statistic and log odds ratio. ``examples`` has ``label``
    and distinct ``terms``. For each term, ``positives`` counts the texts with label 1 and ``totals``
    counts all texts. Each statistic is penalised for multiple testing and must then exceed
    ``min_statistic``. Only pairs that provably cannot reach it are pruned (Tarone 1990).
    """
    max_salience = np.zeros(len(totals))
    upper_bounds = _deviance(positives, totals)
    ranked_terms = np.argsort(-upper_bounds, kind="stable")
    penalties = 2 * np.log(np.maximum(np.cumsum(np.arange(len(ranked_terms))), 1))
    terms = ranked_terms[upper_bounds[ranked_terms] > min_statistic + penalties]
    if len(terms) < 2:
        return max_salience
    penalty = penalties[min(len(terms), len(ranked_terms) - 1)]
    sc = examples.sparkSession.sparkContext
    threshold = min_statistic + penalty
    n_groups = max(
        math.isqrt(2 * sc.defaultParallelism),
        math.ceil(totals[terms].sum() / _GROUP_OCCURRENCES),
    )
    broadcast_stats = sc.broadcast((terms, positives[terms], totals[terms]))
    n_terms = len(totals)
    code_type = np.min_scalar_type(2 * math.ceil(len(terms) / n_groups))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_ranks = np.full(n_terms, -1, np.int32)
        term_ranks[broadcast_stats.value[0]] = np.arange(len(broadcast_stats.value[0]))
        for batch in filter(len, batches):
            keys = {
                "group": np.arange(n_groups, dtype=np.int32),
                "first": pa.repeat(batch["number"][0], n_groups),
            }
            yield pa.record_batch(
                {
                    **keys,
                    "chunk": _encode_chunks(batch, term_ranks, n_groups, code_type),
                }
            )

    def score_tile(tile: pa.Table) -> pa.Table:
        i, j = tile["i"][0].as_py(), tile["j"][0].as_py()
        left = _pack_codes(tile["left"], code_type)
        right = _pack_codes(tile["right"], code_type) if i < j else left
        left_terms, left_pos, left_totals = (
            values[i::n_groups] for values in broadcast_stats.value
        )
        right_terms, right_pos, right_totals = (
            values[j::n_groups] for values in broadcast_stats.value
        )
        if len(_unpack_codes(left, code_type)[0]) != left_totals.sum():
            raise RuntimeError(
                f"A task did not get exactly the texts of the term groups {i} and {j}."
            )
        min_support = _min_support(left_pos, left_totals, threshold)
        max_scores = np.zeros(n_terms)
        for term, pair_pos, pair_totals in _count_cooccurrences(
            left, right, len(right_terms), code_type
        ):
            left_counts = (left_pos[term], left_totals[term])
            right_idx = np.flatnonzero(pair_totals >= min_support[term])
            right_idx = right_idx[
                _g_statistic(pair_pos[right_idx], pair_totals[right_idx], *left_counts)
                > threshold
            ]
            if len(right_idx):
                pair = (pair_pos[right_idx], pair_totals[right_idx])
                right_counts = (right_pos[right_idx], right_totals[right_idx])
                statistic = (
                    np.minimum(
                        _g_statistic(*pair, *left_counts),
                        _g_statistic(*pair, *right_counts),
                    )
                    - penalty
                )
                scores = salience_fn(
                    statistic,
                    np.minimum(
                        _abs_log_odds_ratio(*pair, *left_counts),
                        _abs_log_odds_ratio(*pair, *right_counts),
                    ),
                )
                np.maximum.at(max_scores, right_terms[right_idx], scores)
                max_scores[left_terms[term]] = max(
                    max_scores[left_terms[term]], scores.max()
                )
        return pa.table(
            {"term": np.flatnonzero(max_scores), "share": max_scores[max_scores > 0]}
        )

    numbered_df = examples.select(
        "label", "terms", monotonically_increasing_id().alias("number")
    )
    groups_df = numbered_df.mapInArrow(
        encode_batches,
        "group int, first long, chunk struct<lengths: binary, codes: binary>",
    )
    with Workspace(examples.sparkSession, "term-pairs") as workspace:
        tiles_df = _build_tiles(groups_df, n_groups, workspace)
        scores_df = tiles_df.mapInArrow(
            lambda batches: _apply_to_partition(score_tile, batches),
            "term long, share double",
        )
        term_scores = workspace.store(
            scores_df.groupBy("term").agg(F.max("share").alias("share"))
        ).toArrow()
    max_salience[term_scores["term"].to_numpy()] = term_scores["share"].to_numpy()
    return max_salience


def _build_tiles(
    groups_df: DataFrame, n_groups: int, workspace: Workspace
) -> DataFrame:
    """Build one partition per group pair ``i <= j``, with their chunks in columns ``left`` and ``right``.

    A single Cartesian product of all groups would also read every mirrored pair only to discard it.
    Instead, consecutive groups form bands, and each band is joined only with itself and later bands.
    """
    band_size = math.ceil(n_groups / _MAX_BANDS)
    banded_df = workspace.store_partitioned(
        groups_df.withColumn("band", floor(col("group") / band_size)), "band"
    )
    bands = [
        banded_df.filter(col("band") == band)
        .drop("band")
        .repartitionById(min(band_size, n_groups - start), "group")
        for band, start in enumerate(range(0, n_groups, band_size))
    ]
    products = [
        left.toDF("i", "first", "left").join(
            right.toDF("j", "first", "right").hint("shuffle_replicate_nl"), "first"
        )
        for left, right in itertools.combinations_with_replacement(bands, 2)
    ]
    return functools.reduce(DataFrame.union, products).filter("i <= j")


def _apply_to_partition(
    func: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``func`` to all rows of a partition at once."""
    if partition_batches := list(batches):
        yield from func(pa.Table.from_batches(partition_batches)).to_batches()
