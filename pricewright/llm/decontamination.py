"""Detect benchmark items in a corpus, even when numbers, names or units have been substituted.

Items and documents are converted to templates (see ``templates``) and split into windows, which are
joined on their hashes. A fixed-size Bloom filter of the item windows prunes nearly all corpus windows
before the join, with no false negatives. Windows that match at the same offset form an alignment.
An alignment is valid if its slots are bound consistently: each value in the item must map to a
single value in the document, and distinct names must remain distinct.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    flatten,
    isnull,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricewright.llm.frames import AliasedFrame, select_aliased
from pricewright.llm.skew import salted_join
from pricewright.llm.templates import (
    NAME,
    TYPE_BITS,
    TextEncoding,
    iter_encodings,
    token_codes,
)
from pricewright.llm.tokens import token_stream
from pricewright.llm.words import ODD_MULTIPLIER, pieces, mix_bits, window_hashes
from pricewright.operators.joins import split_by_bloom_filter
from pricewright.session import ship_package
from pricewright.sources.workspace import Workspace

_WINDOW_SCHEMA = "id long, as_template boolean, length long, start long, window long, fillers array<long>"
# Each window sets two bits in one 64-bit cell of the Bloom filter. The size is capped at 64 MB;
# beyond that, the only effect is that more false positives reach the join.
_CELLS_PER_WINDOW, _MOST_CELL_BITS = 16, 23


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for leak detection.

    Windows have ``window`` tokens; a shorter item is a single window. A window with fewer than
    ``least_words`` non-placeholder tokens would match too many texts, so it is widened until it has
    that many or spans the whole item. An item needs ``least_words`` tokens to rule out chance
    matches. If its template is shorter than that or all placeholders, it is only matched verbatim.

    ``consistency`` is the minimum fraction of non-conflicting slot bindings in an alignment. An item
    has leaked if alignments cover at least ``least_tokens`` tokens or a ``least_share`` fraction of it.
    """

    window: int = 8
    least_words: int = 4
    consistency: float = 0.8
    least_tokens: int = 13
    least_share: float = 0.5

    def __post_init__(self):
        if not 1 <= self.least_words <= self.window:
            raise ValueError("least_words must be from 1 to the window's length.")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_col: str = "doc_id",
    item_id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``item_id``, the item's ``coverage`` and ``reparameterised``.

    A leak is reparameterised if any slot value differs from the item's. Case and punctuation are
    ignored. Ids are integers. Null texts and documents with a null id are skipped, and documents
    that share an id are treated as one. Each distinct item text is searched for once; among items
    with the same id or a null id, the highest coverage is reported.
    Empty inputs produce an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with Workspace(spark, "decontamination") as workspace:
        # Key items by the hash of their text; the original ids are restored at the end.
        keyed_items = _select_texts(items, item_id_col, text_col).withColumns(
            {"own_id": col("id"), "id": xxhash64("text")}
        )
        item_windows = workspace.store(
            _extract_item_windows(keyed_items.select("id", "text").distinct(), config)
        )
        width = size("fillers")
        width_aggs = [
            sort_array(collect_set(expr))
            for expr in (width, when(width == col("length"), width))
        ]
        n_windows, widths, full_item_widths = item_windows.agg(
            count("*"), *width_aggs
        ).first()
        bloom_filter = _build_bloom_filter(item_windows, n_windows)
        texts = _select_texts(docs, id_col, text_col).dropna()
        doc_windows = workspace.store(
            _extract_document_windows(
                texts, config, widths, full_item_widths, bloom_filter
            )
        )
        item_renames = {
            name: f"item_{name}"
            for name in ("id", "as_template", "length", "start", "fillers")
        }
        matches = salted_join(
            doc_windows,
            item_windows.withColumnsRenamed(item_renames),
            "window",
            "id",
            "inner",
        )
        leaks = workspace.store(
            _aggregate_leaks(
                matches.filter(col("as_template") == col("item_as_template")), config
            )
        )
        id_mapping = keyed_items.select(col("id").alias("item_id"), "own_id").distinct()
        resolved_leaks = salted_join(
            leaks, id_mapping, "item_id", "doc_id", "inner"
        ).withColumn("item_id", col("own_id"))
        max_aggs = [F.max(name).alias(name) for name in ("coverage", "reparameterised")]
        return workspace.keep(
            resolved_leaks.groupBy("doc_id", "item_id").agg(*max_aggs)
        )


def flag_leaks(
    docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the columns of each row's highest-coverage leak.

    Ties are broken by the smallest item id. Clean rows get nulls and a coverage of 0.
    """
    aliased_docs = AliasedFrame(docs)
    output_cols = {
        "contaminated": col("n_items").isNotNull(),
        "n_items": coalesce("n_items", lit(0)),
        "item_id": col("best.item_id"),
        "coverage": coalesce("best.coverage", lit(0.0)),
        "reparameterised": col("best.reparameterised"),
    }
    best_match = F.min(
        struct(
            -col("coverage"),
            isnull("item_id"),
            "item_id",
            "coverage",
            "reparameterised",
        )
    )
    leaks_per_doc = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return aliased_docs.restore(
        _join_by_id(aliased_docs, id_col, leaks_per_doc, "left"), output_cols
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Drop the documents listed in ``leaks``, leaving all other rows unchanged."""
    aliased_docs = AliasedFrame(docs)
    return aliased_docs.restore(
        _join_by_id(
            aliased_docs, id_col, leaks.select("doc_id").distinct(), "left_anti"
        )
    )


def _join_by_id(
    docs: AliasedFrame, id_col: str, leaks: DataFrame, how: str
) -> DataFrame:
    """Join on document id. A Bloom filter lets null ids and nearly all clean rows bypass the join."""
    candidates, clean_docs = split_by_bloom_filter(
        docs.table.withColumn("doc_id", docs[id_col].cast("long")), leaks, "doc_id"
    )
    return candidates.join(leaks, "doc_id", how).unionByName(
        clean_docs, allowMissingColumns=True
    )


def _select_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = select_aliased(df, id=id_col, text=text_col).select(
        col("id").cast("long"), col("text").cast("string")
    )
    return texts.dropna(subset="text")


def _read(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, TextEncoding]]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            for encoding in iter_encodings(
                token_stream(batch["text"][chunk], token_codes)
            ):
                yield batch["id"][chunk].to_numpy(), encoding


def _build_window_batch(
    ids: np.ndarray,
    encoding: TextEncoding,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of hashed windows, dropping those that cross a text boundary."""
    text_idx = np.searchsorted(encoding.bounds, starts, "right") - 1
    in_bounds = ends <= encoding.bounds[text_idx + 1]
    starts, widths, text_idx = (
        starts[in_bounds],
        (ends - starts)[in_bounds],
        text_idx[in_bounds],
    )
    offsets = np.append(0, np.cumsum(widths))
    positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], widths)
    return pa.record_batch(
        {
            "id": ids[text_idx],
            "as_template": np.full(len(starts), encoding.as_template),
            "length": np.diff(encoding.bounds)[text_idx],
            "start": starts - encoding.bounds[text_idx],
            "window": hashes[in_bounds].view(np.int64),
            "fillers": pa.ListArray.from_arrays(
                offsets, encoding.fillers[positions].view(np.int64)
            ),
        }
    )


def _hash_spans(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each span using prefix sums, so the cost is independent of span width."""
    bases = (ODD_MULTIPLIER, pow(ODD_MULTIPLIER, -1, 2**64))
    symbols = symbols[: ends.max(initial=0)]
    powers, inverse_powers = (
        np.cumprod(np.full(len(symbols), base, np.uint64)) for base in bases
    )
    prefix_sums = np.pad(np.cumsum(mix_bits(symbols.copy()) * powers), (1, 0))
    return mix_bits(
        mix_bits((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
    )


def _widen_windows(
    encoding: TextEncoding, config: MatchConfig, full_item_widths: Sequence[int] = ()
) -> np.ndarray:
    """Return the start and end offsets of the spans that replace windows with too few words.

    Each such window is extended to the right, and separately to the left, until it has enough words.
    This depends only on the span's contents, so an item and its copy produce the same spans. A window
    is also emitted at each of the ascending ``full_item_widths`` at which it still has too few words,
    since it may match an entire item of that width.
    """
    window = config.window
    min_words = config.least_words
    word_positions = np.flatnonzero(encoding.fillers == 0)
    cum_words = _cumulative_word_counts(encoding)
    starts = np.flatnonzero(cum_words[window:] - cum_words[:-window] < min_words)
    right_starts = starts[cum_words[starts] + min_words <= len(word_positions)]
    left_starts = starts[cum_words[starts + window] >= min_words]
    spans = [
        (right_starts, word_positions[cum_words[right_starts] + min_words - 1] + 1),
        (
            word_positions[cum_words[left_starts + window] - min_words],
            left_starts + window,
        ),
    ]
    for width in full_item_widths:
        if width > window:
            starts = starts[starts + width < len(cum_words)]
            starts = starts[cum_words[starts + width] - cum_words[starts] < min_words]
            spans.append((starts, starts + width))
    return np.concatenate(spans, axis=1)


def _cumulative_word_counts(encoding: TextEncoding) -> np.ndarray:
    return np.append(0, np.cumsum(encoding.fillers == 0))


def _extract_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, encoding in _read(batches):
            item_starts = encoding.bounds[:-1]
            lengths = np.diff(encoding.bounds)
            for width in range(config.least_words, config.window + 1):
                hashes = window_hashes(encoding.symbols, width)
                starts = (
                    np.arange(len(hashes))
                    if width == config.window
                    else item_starts[lengths == width]
                )
                yield _build_window_batch(
                    ids, encoding, hashes[starts], starts, starts + width
                )
            has_few_words = (
                np.diff(_cumulative_word_counts(encoding)[encoding.bounds])
                < config.least_words
            )
            full_item_spans = np.stack([item_starts, item_starts + lengths])[
                :, has_few_words & (lengths > config.window)
            ]
            starts, ends = np.unique(
                np.hstack([_widen_windows(encoding, config), full_item_spans]), axis=1
            )
            yield _build_window_batch(
                ids, encoding, _hash_spans(encoding.symbols, starts, ends), starts, ends
            )

    n_words = size(F.filter("fillers", lambda filler: filler == 0))
    min_words = when(size("fillers") == col("length"), 1).otherwise(config.least_words)
    return items.mapInArrow(generate_windows, _WINDOW_SCHEMA).filter(
        n_words >= min_words
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter: a hash's high bits select the cell, its two low 6-bit groups the bits."""
    cell_bits = min((_CELLS_PER_WINDOW * (n_windows + 1)).bit_length(), _MOST_CELL_BITS)
    bitmask = F.expr(
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63))"
    )
    cell_idx = shiftrightunsigned("window", 64 - cell_bits).alias("cell")
    nonzero_cells = (
        windows.groupBy(cell_idx).agg(bit_or(bitmask).alias("bits")).toArrow()
    )
    cells = np.zeros(2**cell_bits, np.uint64)
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )
    return cells


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    cells = bloom_filter.take(
        (hashes >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    )
    indices = np.flatnonzero(cells)
    cells, hashes = cells[indices], hashes[indices]
    return indices[(cells >> (hashes & 63)) & (cells >> (hashes >> 6 & 63)) & 1 == 1]


def _extract_document_windows(
    texts: DataFrame,
    config: MatchConfig,
    widths: Sequence[int],
    full_item_widths: Sequence[int],
    bloom_filter: np.ndarray,
) -> DataFrame:
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filter)
    regular_widths = [width for width in widths if width <= config.window]
    extended_widths = [width for width in widths if width > config.window]

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, encoding in _read(batches):
            for width in regular_widths:
                hashes = window_hashes(encoding.symbols, width)
                starts = _probe_bloom_filter(bloom_broadcast.value, hashes)
                yield _build_window_batch(
                    ids, encoding, hashes[starts], starts, starts + width
                )
            if extended_widths and encoding.as_template:
                spans = _widen_windows(encoding, config, full_item_widths)
                starts, ends = spans[:, np.isin(spans[1] - spans[0], extended_widths)]
                hashes = _hash_spans(encoding.symbols, starts, ends)
                hits = _probe_bloom_filter(bloom_broadcast.value, hashes)
                yield _build_window_batch(
                    ids, encoding, hashes[hits], starts[hits], ends[hits]
                )

    return texts.mapInArrow(generate_windows, _WINDOW_SCHEMA).drop("length")


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _aggregate_leaks(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Aggregate window matches into leaks by alignment, then encoding. Text length bounds group size."""
    pair_keys = ["id", "item_id"]
    encoding_keys = ["as_template", "item_length"]
    covered_positions = sequence("item_start", col("item_start") + size("fillers") - 1)
    bindings = F.filter(
        arrays_zip("item_fillers", "fillers"), lambda slot: slot["item_fillers"] != 0
    )
    alignments = (
        matches.repartition(*pair_keys)
        .groupBy(*pair_keys, *encoding_keys, col("start") - col("item_start"))
        .agg(
            _collect_array_union(covered_positions).alias("covered"),
            _collect_array_union(bindings).alias("fillings"),
        )
    )

    name_bindings = F.filter(
        "fillings", lambda slot: slot["fillers"].bitwiseAND(TYPE_BITS) == NAME
    )
    n_conflicts = _count_duplicates(col("fillings.item_fillers")) + _count_duplicates(
        name_bindings["fillers"]
    )
    is_consistent = (
        size("fillings") - n_conflicts >= size("fillings") * config.consistency
    )
    has_substitution = exists(
        "fillings", lambda slot: slot["item_fillers"] != slot["fillers"]
    )
    coverage_by_encoding = (
        alignments.filter(is_consistent)
        .groupBy(*pair_keys, *encoding_keys)
        .agg(
            size(_collect_array_union(col("covered"))).alias("n_covered"),
            F.max(has_substitution).alias("changed"),
        )
    )

    coverage = col("n_covered") / col("item_length")
    is_leak = (col("n_covered") >= config.least_tokens) | (
        coverage >= config.least_share
    )
    return (
        coverage_by_encoding.filter(is_leak)
        .groupBy(*pair_keys)
        .agg(
            F.max(coverage).alias("coverage"), F.max("changed").alias("reparameterised")
        )
        .withColumnRenamed("id", "doc_id")
    )
