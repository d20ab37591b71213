"""Mixing sources to target weights by systematic sampling (Madow 1949), in built-ins only.

Every document of a source expects the same number of copies: the source's target over its size.
The expected copies are summed along the source, one random offset is added, and a document is
emitted once for each whole number that its stretch of the sum crosses. So it gets its expectation
rounded down or up. Documents are lined up by size, which makes the rounding errors of neighbours
cancel: a source misses its target by about one document at most, whatever its size.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from pricewright.llm.frames import AliasedFrame
from pricewright.llm.skew import (
    assign_slices,
    get_shuffle_partitions,
    aggregate_slices,
    with_rank,
    with_sorted_rank,
)
from pricewright.operators.joins import null_safe_join
from pricewright.sources.scratch import materialized

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_SIZE_CLASSES_PER_DOUBLING = 8
# If all of a hot source's documents are equally long, it is still cut into a slice per so many tasks.
_TASKS_PER_SLICE = 8
# Sums of expected copies are fixed-point numbers, so that they are exact at any length.
_RATE, _RANK = "decimal(20,12)", "decimal(15,0)"


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("long")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add the ``weight`` of the source in ``group``, to a table with one row per source."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "Give at least one weight, and only finite ones that are not negative."
        )
    listed = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        place = array_position(
            array(*(col("group").eqNullSafe(source) for source in weights)), True
        )
        return sources.withColumn("weight", coalesce(get(listed, place - 1), lit(0.0)))
    ranked = with_sorted_rank(sources, asc_nulls_last("group"))
    return ranked.withColumn(
        "weight", listed[(col("rank") % len(values)).cast("int")]
    ).drop("rank")


def _with_targets(
    sources: DataFrame, weights: Weights, budget: float, max_repeats: float
) -> DataFrame:
    """Share the budget by weight, and what exceeds a source's cap among the other sources.

    Each target is the lesser of the cap and weight times a common level. A pass takes all sources
    that the level fills out of the sharing, which raises it. This is Newton's method, so a few
    passes do for any number of sources, and each brings back one row of exact sums per weight.
    """
    weighted = materialized(_with_weights(sources, weights))
    size, level = col("source_size"), 0.0
    while True:
        cap = size * float(max_repeats)
        share = col("weight") * level
        sums = weighted.groupBy("weight").agg(
            F.sum(size).alias("words"),
            F.sum(when(share >= cap, size).otherwise(0)).alias("full_words"),
            count_if(share < cap).alias("n_open"),
        )
        per_weight = sums.collect()
        left = budget * sum(row.words for row in per_weight) - max_repeats * sum(
            row.full_words for row in per_weight
        )
        open_weight = math.fsum(row.weight * row.n_open for row in per_weight)
        if not open_weight or left / open_weight <= level:
            return weighted.select("group", size, least(cap, share).alias("target"))
        level = left / open_weight


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the row's ``copies``.

    ``weights`` maps sources to weights, others getting none; or it is a list that is dealt out
    again and again to the sources in code point order, null last. They share ``budget`` times the
    corpus's words, but no source gets more than ``max_repeats`` times its own.

    Null is a source like any other. A null text has size 0, and a source without words gets no
    copies. Rows with a null or repeated id are drawn like any others. The result depends only on
    the rows and ``seed``. There may be any number of sources, such as one per web host.
    """
    carried = AliasedFrame(docs)
    planned = _build_mix_plan(
        carried, weights, budget, max_repeats, seed, id_col, source_col, text_col
    )
    return carried.restore(
        planned, {c: col(c) for c in ("size", "source_size", "target", "copies")}
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mixed corpus: each row, unchanged, as many times as ``plan_mix`` says."""
    carried = AliasedFrame(docs)
    planned = _build_mix_plan(
        carried, weights, budget, max_repeats, seed, id_col, source_col, text_col
    )
    return carried.restore(
        planned.withColumn("copy", explode(array_repeat(lit(0), "copies")))
    )


def _build_mix_plan(
    docs: AliasedFrame,
    weights: Weights,
    budget: float,
    max_repeats: float,
    seed: int,
    id_col: str,
    source_col: str,
    text_col: str,
) -> DataFrame:
    if not (0 <= budget < math.inf and 0 < max_repeats <= 10**6):
        raise ValueError(
            "The budget must be finite and not negative, and max_repeats must be in (0, 10^6]."
        )
    sized = docs.table.withColumn("size", word_count(docs[text_col]))
    size_class = floor(log2(col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING)
    draw = xxhash64(lit(seed), docs[id_col].cast("string"))
    n_parts = get_shuffle_partitions(sized) // _TASKS_PER_SLICE
    sliced = assign_slices(sized, docs[source_col], size_class, draw, n_parts)

    slices = materialized(aggregate_slices(sliced, words=col("size")))
    sources = slices.groupBy("group").agg(F.sum("words").alias("source_size"))
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = pmod(xxhash64(lit(seed), lit("offset"), "group"), 10**9) / 10**9
    targets = _with_targets(sources, weights, budget, max_repeats).withColumns(
        {"rate": rate.cast(_RATE), "offset": offset.cast(_RATE)}
    )
    ranked = with_rank(
        sliced, null_safe_join(slices, targets, ["group"], "inner"), docs.content_hash()
    )

    def boundaries_passed(n_documents: Column) -> Column:
        return floor(col("offset") + col("rate") * n_documents.cast(_RANK))

    copies = boundaries_passed(col("rank") + 1) - boundaries_passed(col("rank"))
    return ranked.withColumn("copies", copies.cast("int"))
