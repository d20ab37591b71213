"""Exact top-k inner product search using term-at-a-time scoring (Turtle and Flood 1995).

Candidates and queries are hash-partitioned into blocks of bounded size, and each pair of query and
candidate blocks (a tile) is processed in one task. The task builds posting lists from its
candidates, accumulates each query's weighted postings into a dense score array, and selects the top
k with a partial sort. Only those results are shuffled and merged. Nothing is broadcast.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pricewright.llm.frames import select_aliased
from pricewright.session import ship_package

_INTEGER_LIMIT = 2.0**63


def quantise_vectors(
    vectors: DataFrame, scale: float, *, id_col: str, vector_col: str
) -> DataFrame:
    """Convert dense vectors to sparse rows of ``id``, ``terms`` and integer ``weights`` floor(scale * x).

    A term is a component's index. Vectors that are null, or contain a null or non-finite
    component, are dropped.
    """
    df = select_aliased(vectors, id=id_col, vector=vector_col)
    vector = col("vector").cast("array<double>")
    components = transform(
        vector, lambda x, i: struct(i.alias("term"), floor(x * scale).alias("weight"))
    )
    entries = F.filter(components, lambda component: component["weight"] != 0)
    sparse_df = df.filter(forall(vector, _is_finite)).select(
        "id", entries.alias("entries")
    )
    return sparse_df.select(
        "id", col("entries.term").alias("terms"), col("entries.weight").alias("weights")
    )


def _is_finite(x: Column) -> Column:
    return F.abs(x.cast("double")) < float("inf")


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    exclude_own: bool = True,
    block_entries: int = 2**19,
    id_col: str = "id",
    terms_col: str = "terms",
    weights_col: str = "weights",
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Input rows have an integer id and equal-length arrays of integer terms and of weights. Scores are
    exact 64-bit integers if all weights are integers, and doubles otherwise; weights large enough to
    overflow an integer score raise an error. A candidate with no shared terms scores 0, ties are
    broken by ascending id, and ``exclude_own`` skips candidates with the query's id.

    Rows with a null or non-finite value, or with mismatched array lengths, are dropped. Queries are
    deduplicated by id, while duplicate candidates are ranked separately. Each block contains about
    ``block_entries`` terms.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}.")
    ship_package(queries.sparkSession)
    inputs = [
        select_aliased(df, id=id_col, terms=terms_col, weights=weights_col)
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["weights"].dataType.elementType, IntegralType)
        for df in inputs
    )
    score_type = "long" if is_integral else "double"
    query_df, cand_df = (_select_valid_rows(df, score_type) for df in inputs)
    n_query_blocks = _count_blocks(query_df, block_entries)
    n_cand_blocks = _count_blocks(cand_df, block_entries)
    deduped_df = (
        query_df.groupBy("id")
        .agg(F.min(struct("terms", "weights")).alias("row"))
        .select("id", "row.*")
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        blocked_df = df.withColumn(
            block_col, pmod(xxhash64("id"), n_blocks).cast("int")
        )
        replicated_df = blocked_df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        return replicated_df.groupBy("query_block", "candidate_block")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k, exclude_own)

    tile_top_k_df = (
        group_by_tile(
            deduped_df, "query_block", n_query_blocks, "candidate_block", n_cand_blocks
        )
        .cogroup(
            group_by_tile(
                cand_df, "candidate_block", n_cand_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(search_tile, f"query_id long, id long, score {score_type}")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return tile_top_k_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def _select_valid_rows(df: DataFrame, score_type: str) -> DataFrame:
    has_valid_entries = forall("terms", lambda term: term.isNotNull()) & forall(
        "weights", _is_finite
    )
    return df.filter(
        col("id").isNotNull() & (size("terms") == size("weights")) & has_valid_entries
    ).select(
        col("id").cast("long").alias("id"),
        col("terms").cast("array<long>").alias("terms"),
        col("weights").cast(f"array<{score_type}>").alias("weights"),
    )


def _count_blocks(df: DataFrame, block_entries: int) -> int:
    return (df.agg(F.sum(size("terms") + 1)).first()[0] or 0) // block_entries + 1


def _to_coo_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, terms and weights of all entries in coordinate (COO) format."""
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    return (
        terms.value_parent_indices().to_numpy(),
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )


def _iter_query_scores(queries: pa.Table, candidates: pa.Table) -> Iterator[np.ndarray]:
    """Yield each query's inner products with all candidates."""
    candidate_rows, terms, weights = _to_coo_arrays(candidates)
    query_rows, query_terms, query_weights = _to_coo_arrays(queries)
    if weights.dtype.kind == "i":
        max_norms = [
            np.sqrt(np.bincount(rows, values.astype(float) ** 2).max(initial=0))
            for rows, values in ((candidate_rows, weights), (query_rows, query_weights))
        ]
        if max_norms[0] * max_norms[1] >= _INTEGER_LIMIT:
            raise OverflowError(
                "These weights are too large for scores of 64 bits; pass them as doubles."
            )

    term_order = np.argsort(terms, kind="stable")
    candidate_rows, terms, weights = (
        candidate_rows[term_order],
        terms[term_order],
        weights[term_order],
    )
    starts, ends = (
        np.searchsorted(terms, query_terms, side).tolist() for side in ("left", "right")
    )
    postings = zip(starts, ends, query_weights.tolist())
    for n_terms in np.bincount(query_rows, minlength=len(queries)):
        scores = np.zeros(len(candidates), weights.dtype)
        for start, end, weight in itertools.islice(postings, n_terms):
            np.add.at(scores, candidate_rows[start:end], weights[start:end] * weight)
        yield scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    score_type = candidates["weights"].type.value_type
    schema = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": score_type})
    if not len(queries) or not len(candidates):
        return schema.empty_table()
    candidates = candidates.sort_by("id")
    ids, results = candidates["id"].to_numpy(), []
    for query_id, scores in zip(
        queries["id"].to_pylist(), _iter_query_scores(queries, candidates)
    ):
        eligible = ids != query_id if exclude_own else slice(None)
        top_k = _top_k_indices(scores[eligible], k)
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[eligible][top_k],
                scores[eligible][top_k],
            )
        )
    return pa.table([np.concatenate(column) for column in zip(*results)], schema=schema)
