import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import chosen_path, near_duplicates, reports, shingles
from pricewright.llm.components import connected_components
from pricewright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from pricewright.sources.tables import read_table, create_small_table
from pricewright.sources.workspace import Workspace
from tests.llm import corpus


def reference_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    }


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: reference_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_hashed_shingle_sizes_and_overlaps_match_reference():
    texts = [
        "",
        None,
        " \t\n",
        "A b",
        "a\vB ",
        "É a",
        "é a",
        "a\xa0b",
        "a b " * 9,
        "b a " * 9,
        corpus.generate_text(1, 50),
    ]
    hashed = list(shingles.iter_shingle_sets(pa.array(texts), 4))
    expected = [reference_shingles(text, 4) for text in texts]
    assert [len(shingle_set) for shingle_set in hashed] == [
        len(shingle_set) for shingle_set in expected
    ]
    assert shingles.find_similar_pairs(hashed[3:], 1.0).tolist() == [
        [a == b for b in expected[3:]] for a in expected[3:]
    ]


def test_jaccard_threshold_is_inclusive():
    shingle_sets = [np.arange(n, dtype=np.uint64) for n in (100, 80, 79)]
    assert shingles.find_similar_pairs(shingle_sets, 0.8)[0].tolist() == [
        True,
        True,
        False,
    ]


def test_candidate_recall_at_threshold_meets_target(spark):
    rng, signatures = np.random.default_rng(4), []
    for pair in range(1000):
        hashes = rng.integers(0, 2**63, 100).astype(np.uint64)
        signatures += [
            (2 * pair, shingles.signature(hashes[:90])),
            (2 * pair + 1, shingles.signature(hashes[10:])),
        ]
    signatures_df = create_small_table(spark, signatures, "doc long, signature binary")
    with Workspace(spark, "test") as workspace:
        groups = chosen_path.find_candidate_groups(
            signatures_df, 0.8, 0.99, 256, 0, workspace
        ).collect()
    assert (
        all(row.leader == row.doc // 2 * 2 for row in groups) and len(groups) >= 2 * 980
    )
    assert chosen_path.trees_for(0.8, 0.9) < chosen_path.trees_for(0.8, 0.9999)


def test_connected_components_on_path_and_star_graphs(spark):
    shuffled_ids = random.Random(5).sample(range(100, 130), 30)
    edges = [
        *itertools.pairwise(range(20)),
        *itertools.pairwise(shuffled_ids),
        *((999, i) for i in range(200, 260)),
    ]
    edges_df = create_small_table(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high long, low long"
    )
    with Workspace(spark, "test") as workspace:
        actual = sorted(map(tuple, connected_components(edges_df, workspace).collect()))
    ranges = [(0, 20), (100, 130), (200, 260)]
    assert actual == [
        (vertex, root) for root, end in ranges for vertex in range(root + 1, end)
    ] + [(999, 200)]


def test_dense_clusters_chains_and_shared_passages_match_brute_force_with_small_nodes_and_tiles(
    spark,
):
    rng = random.Random(6)
    base_text = corpus.generate_text(1, 150)
    passage = corpus.generate_text(2, 60)
    texts = [apply_random_edits(base_text, rng.randint(0, 5), rng) for _ in range(90)]
    texts += [
        f"{passage} {corpus.generate_text(100 + i, rng.randint(3, 80))}"
        for i in range(70)
    ]
    texts += itertools.accumulate(
        range(12),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=corpus.generate_text(3, 150),
    )
    texts += [
        None,
        "",
        " ",
        "two words",
        "TWO  words",
        corpus.generate_text(4, 60_000),
        corpus.generate_text(4, 55_000),
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(shingle_words=4, node_size=5, tile_bytes=60_000)
    clusters_df = find_near_duplicates(corpus.texts_table(spark, texts), config)
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        dict(enumerate(texts)), 4
    )


def test_templated_pages_skip_all_pairs_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    template = corpus.generate_text(8, 170)
    texts = [f"{template} {corpus.generate_text(200 + i, 32)}" for i in range(200)]
    texts += [
        f"{texts[5]} more",
        f"{texts[9]} less",
        f"{template} {corpus.generate_text(9, 18)}",
    ]
    original_compare = near_duplicates._anchors_against_all
    anchor_ids = set()

    def record_anchors(members_df, config):
        anchor_ids.update(row.doc for row in members_df.filter("anchor").collect())
        return original_compare(members_df, config)

    monkeypatch.setattr(near_duplicates, "_anchors_against_all", record_anchors)
    monkeypatch.setattr(near_duplicates, "_TILES_WORTH_A_COUNT", 0)
    clusters_df = find_near_duplicates(
        corpus.texts_table(spark, texts),
        SimilarityConfig(node_size=20, tile_bytes=60_000),
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        dict(enumerate(texts)), 5
    )
    assert anchor_ids == {5, 9, 200, 201, 202}


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = corpus.generate_text(7, 80)
    edge_cases = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (None, text),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs_df = corpus.with_clashing_columns(
        create_small_table(spark, edge_cases, "doc_id long, text string")
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 0, 3, 5, 6, 7]
    corpus.assert_clashing_columns_preserved(deduped_df)


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)


def test_near_duplicate_report_matches_brute_force(spark, small_data):
    texts = {
        row.doc_id: row.text
        for row in read_table(spark, small_data, "documents").collect()
    }
    actual = sorted(
        map(tuple, reports.near_duplicate_components(spark, small_data).collect())
    )
    assert actual == brute_force_clusters(texts, 4) and not all(
        is_canonical for *_, is_canonical in actual
    )
