"""Near-duplicate detection using a chosen-path similarity join on word shingles and connected components.

1. A single scan computes a fingerprint and a MinHash signature of each document's shingle set.
   Later steps treat documents with identical sets as one.
2. ``chosen_path`` generates groups of candidate documents.
3. Each group's texts are shuffled into tiles of bounded size, where all pairs are compared on their
   full sets. A tile emits one edge per document rather than every matching pair.
4. A group too large for one tile is first compared in random overlapping tiles, which connects a
   large cluster of duplicates in linear time. To avoid missing edges, its anchors are then compared
   with all its members, also in tiles. Anchors are a vertex cover of the missing edges: every such
   edge has an anchor as an endpoint. There are few of them both in clusters of duplicates and among
   pages that share a template but otherwise differ.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pricewright.llm.chosen_path import find_candidate_groups
from pricewright.llm.components import connected_components
from pricewright.llm.frames import AliasedFrame, select_aliased
from pricewright.llm.shingles import iter_shingle_sets, signature, find_similar_pairs
from pricewright.llm.skew import with_group_totals, salted_join
from pricewright.llm.words import pieces
from pricewright.operators.joins import split_by_bloom_filter
from pricewright.session import ship_package
from pricewright.sources.scratch import materialized
from pricewright.sources.workspace import Workspace

# Fixed overhead added to each document's text size, to bound the number of documents and pairs per tile.
_BYTES_PER_DOCUMENT = 4096
# Counting a group's shingles costs about as much as comparing it with this many tiles of anchors.
_TILES_WORTH_A_COUNT = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search parameters for near-duplicate detection.

    ``recall`` is the minimum probability of finding a pair with similarity exactly at ``threshold``;
    the probability rises steeply above it. Nodes with at most ``node_size`` documents stop branching,
    and each tile holds at most about ``tile_bytes`` of text. Neither limit causes matches to be dropped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    node_size: int = 256
    tile_bytes: int = 6 * 2**20
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        if min(self.shingle_words, self.node_size, self.tile_bytes) < 1:
            raise ValueError(
                "shingle_words, node_size and tile_bytes must be positive."
            )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    Two documents share an edge if the Jaccard similarity of their shingles is at least the threshold.
    Each connected component is identified by its smallest id, and that document is kept.

    Null or blank texts have no shingles and no edges. Rows with a null id have no edges either; they
    get a null component and are kept. Duplicate rows get the same result. Rows with the same id but
    different texts may be treated as one document.
    """
    ship_package(docs.sparkSession)
    texts = select_aliased(docs, doc=id_col, text=text_col).select(
        col("doc").cast("long"), col("text").cast("string")
    )
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        exact_groups = _group_exact_duplicates(texts, similarity, workspace)
        signatures = exact_groups.filter(col("signature").isNotNull()).select(
            "doc", "signature"
        )
        candidate_groups = find_candidate_groups(
            signatures,
            similarity.threshold,
            similarity.recall,
            similarity.node_size,
            similarity.seed,
            workspace,
        )
        components = _find_verified_components(
            candidate_groups, texts, similarity, workspace
        )
        roots = components.select(col("high").alias("first"), col("low").alias("root"))
        labelled = salted_join(exact_groups.drop("signature"), roots, "first", "doc")
        component_id = coalesce("root", "first")
        return workspace.keep(
            labelled.select(
                col("doc").alias("doc_id"),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, deduplicated by id."""
    components = find_near_duplicates(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    aliased = AliasedFrame(docs)
    id_stats = components.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    affected_ids = materialized(id_stats.filter(~col("kept") | (col("n_rows") > 1)))
    keyed_docs = aliased.table.withColumn("doc_id", aliased[id_col].cast("long"))
    candidates, unaffected = split_by_bloom_filter(keyed_docs, affected_ids, "doc_id")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(aliased.content_hash())
    )
    deduplicated = candidates.withColumn("twin", row_number).filter(col("twin") == 1)
    retained = deduplicated.join(
        affected_ids.filter(~col("kept")), "doc_id", "left_anti"
    )
    return aliased.restore(unaffected).union(aliased.restore(retained))


def _group_exact_duplicates(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``first``, the smallest id with the same shingle set.

    ``signature`` is populated only for that first document.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shingle_sets = iter_shingle_sets(batch["text"], similarity.shingle_words)
            columns = zip(
                *(
                    (len(s), xxhash.xxh3_128_digest(s), signature(s))
                    for s in shingle_sets
                )
            )
            yield pa.record_batch(
                [batch["doc"], *map(pa.array, columns)],
                ["doc", "n_shingles", "fingerprint", "signature"],
            )

    sketches = workspace.store(
        texts.mapInArrow(
            compute_sketches,
            "doc long, n_shingles long, fingerprint binary, signature binary",
        )
    )
    exact_groups = with_group_totals(
        sketches, "fingerprint", "doc", {"first": (F.min, col("doc"))}
    )
    is_matchable = (col("n_shingles") > 0) & col("doc").isNotNull()
    return workspace.store(
        exact_groups.select(
            "doc",
            "n_shingles",
            when(is_matchable, col("first")).otherwise(col("doc")).alias("first"),
            when(is_matchable & (col("doc") == col("first")), col("signature")).alias(
                "signature"
            ),
        )
    )


def _find_verified_components(
    groups: DataFrame,
    all_texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Verify matches within the candidate groups and return their connected components as star graphs."""
    doc_bytes = octet_length("text").cast("long") + _BYTES_PER_DOCUMENT
    prefiltered, _ = split_by_bloom_filter(all_texts, groups, "doc")
    candidate_texts = (
        prefiltered.repartition("doc").join(groups, "doc", "left_semi").distinct()
    )
    texts = workspace.store(candidate_texts.withColumn("load", doc_bytes))
    member_sizes = groups.join(texts.select("doc", "load"), "doc")
    members = workspace.store(
        with_group_totals(
            member_sizes, "leader", "doc", {"group_load": (F.sum, col("load"))}
        )
    )

    is_oversized = col("group_load") > similarity.tile_bytes
    n_tiles = when(
        is_oversized, _count_half_tiles(col("group_load"), similarity)
    ).otherwise(1)
    tile_ids = array_distinct(
        array(*(pmod(xxhash64(lit(i), "doc"), n_tiles) for i in range(2)))
    )
    assignments = members.select(
        "doc", col("doc").alias("label"), "leader", explode(tile_ids).alias("tile")
    )
    components = connected_components(
        _compare_within_tiles(assignments, texts, similarity), workspace
    )

    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return components
    anchored = _reduce_anchors(
        _anchor_outside_main_component(oversized, components, workspace),
        texts,
        similarity,
        workspace,
    )
    new_edges = workspace.store(
        _compare_within_tiles(
            _anchors_against_all(anchored, similarity), texts, similarity
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.unionByName(new_edges), workspace)
    )


def _count_half_tiles(n_bytes: Column, similarity: SimilarityConfig) -> Column:
    return ceil(2 * n_bytes / similarity.tile_bytes)


def _anchor_outside_main_component(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Mark the members outside their group's largest component as anchors.

    A missing edge connects two components, so at least one endpoint is outside the largest.
    """
    roots = components.select(col("high").alias("doc"), col("low").alias("root"))
    labelled = workspace.store(
        members.join(roots, "doc", "left").withColumn("label", coalesce("root", "doc"))
    )
    component_sizes = labelled.groupBy("leader", "label").agg(
        F.sum("load").alias("load")
    )
    largest = component_sizes.groupBy("leader").agg(
        F.max(struct("load", "label")).alias("main")
    )
    anchor_cols = {
        "anchor": col("label") != col("main.label"),
        "anchor_load": col("group_load") - col("main.load"),
    }
    return workspace.store(
        salted_join(labelled, largest, "leader", "doc")
        .withColumns(anchor_cols)
        .drop("root", "main")
    )


def _reduce_anchors(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """In groups with many anchors, use the members with few unique shingles instead if they total fewer bytes."""
    is_costly = col("anchor_load") > _TILES_WORTH_A_COUNT * similarity.tile_bytes
    costly = members.filter(is_costly)
    if costly.isEmpty():
        return members
    candidates = _filter_by_shared_shingles(
        texts.join(costly, "doc", "left_semi"), similarity
    ).withColumn("shared", lit(True))
    flagged = workspace.store(
        costly.join(candidates, "doc", "left").fillna({"shared": False})
    )
    shared_load = (F.sum, when(col("shared"), col("load")).otherwise(0))
    anchor_cols = {
        "anchor": when(
            col("shared_load") < col("anchor_load"), col("shared")
        ).otherwise(col("anchor")),
        "anchor_load": least("shared_load", "anchor_load"),
    }
    updated = with_group_totals(
        flagged, "leader", "doc", {"shared_load": shared_load}
    ).withColumns(anchor_cols)
    return members.filter(~is_costly).unionByName(updated.select(members.columns))


def _filter_by_shared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``doc`` that could be the smaller document of a matching pair within ``texts``.

    At threshold t, at most (1 - t) / (1 + t) of the shingles in the smaller of two similar sets are
    unique to it. Frequent shingles are aggregated map-side before the shuffle and never joined back.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"]):
                sets = [
                    s.view(np.int64)
                    for s in iter_shingle_sets(
                        batch["text"][chunk], similarity.shingle_words
                    )
                ]
                yield batch[chunk].drop_columns("text").append_column(
                    "shingles", pa.array(sets, pa.list_(pa.int64()))
                )

    keyed = texts.select("doc", xxhash64("text").alias("content"), "text")
    shingle_sets = keyed.drop("doc").mapInArrow(
        extract_shingles, "content long, shingles array<long>"
    )
    exploded = shingle_sets.select(
        "content", size("shingles").alias("size"), explode("shingles").alias("shingle")
    )
    doc_freqs = exploded.groupBy("shingle").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("content", "size"))
    )
    unique_counts = (
        doc_freqs.filter(col("n") == 1)
        .groupBy("content", "size")
        .agg(count("*").alias("n_own"))
    )
    max_unique = ceil(
        col("size") * (1 - similarity.threshold) / (1 + similarity.threshold)
    )
    return (
        keyed.join(
            unique_counts.filter(col("n_own") > max_unique), "content", "left_anti"
        )
        .select("doc")
        .distinct()
    )


def _anchors_against_all(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each oversized group to a tile grid, replicating anchors along rows and all members along columns."""
    n_rows, n_columns = (
        _count_half_tiles(col(c), similarity) for c in ("anchor_load", "group_load")
    )
    row = pmod(xxhash64("doc"), n_rows)
    column = pmod(xxhash64("leader", "doc"), n_columns)
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile_ids = when(col("anchor"), array_union(row_tiles, column_tiles)).when(
        n_rows > 0, column_tiles
    )
    return members.select("doc", "label", "leader", explode(tile_ids).alias("tile"))


def _compare_within_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare all pairs within each tile and return edges between the labels of connected documents."""

    def iter_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            shingle_sets = iter_shingle_sets(batch["text"], similarity.shingle_words)
            yield from zip(
                batch["tile"].to_pylist(), batch["label"].to_pylist(), shingle_sets
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            list(rows)
            for _, rows in itertools.groupby(iter_documents(batches), itemgetter(0))
        )
        edges = itertools.chain.from_iterable(
            _find_spanning_links(tile, similarity.threshold) for tile in tiles
        )
        while edge_batch := list(itertools.islice(edges, 2**14)):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
                ["high", "low"],
            )

    tiled_texts = assignments.join(texts, "doc").select(
        xxhash64("leader", "tile").alias("tile"), "label", "text"
    )
    return (
        tiled_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "high long, low long")
    )


def _find_spanning_links(
    tile: list[tuple[int, int, np.ndarray]], threshold: float
) -> set[tuple[int, int]]:
    """Return edges from each label to the smallest label in its connected component within the tile."""
    _, labels, shingle_sets = zip(*sorted(tile, key=itemgetter(1)))
    adjacency = find_similar_pairs(shingle_sets, threshold)
    roots = np.arange(len(shingle_sets), dtype=np.int32)
    while True:
        new_roots = np.where(adjacency, roots, len(shingle_sets)).min(axis=1)
        if np.array_equal(new_roots, roots):
            return {
                (label, labels[i])
                for label, i in zip(labels, roots.tolist())
                if label != labels[i]
            }
        roots = new_roots[new_roots]
