import random

import pytest

from pricewright.llm import reports
from pricewright.llm.equivalent_sql import NEAREST_EMBEDDINGS
from pricewright.llm.search import quantise_vectors, top_k_search
from pricewright.sources.tables import create_small_table
from tests.helpers import assert_same_rows, rows, run_sql
from tests.llm import corpus

SPARSE_VECTOR_SCHEMA = "id long, terms array<int>, weights array<long>"


def test_multi_block_search_matches_brute_force_with_ties_and_negative_scores(spark):
    rng = random.Random(8)
    vectors = {
        i: {t: rng.randint(-2, 2) for t in rng.sample(range(12), rng.randint(0, 5))}
        for i in range(-50, 150)
    }
    vectors_df = create_small_table(
        spark,
        [(i, list(v), list(v.values())) for i, v in vectors.items()],
        SPARSE_VECTOR_SCHEMA,
    )
    expected = []
    for query_id in range(-50, 150, 2):
        scores = {
            i: sum(w * v.get(t, 0) for t, w in vectors[query_id].items())
            for i, v in vectors.items()
            if i != query_id
        }
        top_k = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:7]
        expected += [(query_id, rank, *hit) for rank, hit in enumerate(top_k, 1)]
    assert_same_rows(
        rows(
            top_k_search(
                vectors_df.filter("id % 2 = 0"), vectors_df, 7, block_entries=150
            )
        ),
        expected,
    )


def test_quantisation_rounds_down_and_drops_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    dense_vectors = [
        (1, [0.5, 0.0001, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [nan]),
        (5, [-inf]),
        (6, []),
    ]
    vectors_df = corpus.with_clashing_columns(
        create_small_table(spark, dense_vectors, "vec_id long, v array<float>")
    )
    assert rows(
        quantise_vectors(vectors_df, 1024, id_col="vec_id", vector_col="v")
    ) == [(1, [0, 2], [512, -1]), (6, [], [])]


def test_handles_edge_case_rows_fewer_than_k_candidates_and_empty_input(spark):
    edge_cases = [
        (1, [0], [2]),
        (1, [0], [2]),
        (2, [0, 0], [1, 3]),
        (3, [0], [None]),
        (None, [0], [9]),
        (4, [0], []),
    ]
    vectors_df = create_small_table(spark, edge_cases, SPARSE_VECTOR_SCHEMA)
    empty_df = create_small_table(spark, [], SPARSE_VECTOR_SCHEMA)
    assert rows(top_k_search(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 8),
        (2, 1, 1, 8),
        (2, 2, 1, 8),
    ]
    assert (
        top_k_search(vectors_df, empty_df).count()
        == top_k_search(empty_df, vectors_df).count()
        == 0
    )


def test_scores_fractional_weights_as_doubles_and_rejects_integer_overflow(spark):
    fractional_df = create_small_table(
        spark, [(1, [5], [0.5])], "id long, terms array<int>, weights array<double>"
    )
    assert rows(top_k_search(fractional_df, fractional_df, exclude_own=False)) == [
        (1, 1, 1, 0.25)
    ]
    overflow_df = create_small_table(
        spark, [(1, [0], [2**40]), (2, [0], [2**40])], SPARSE_VECTOR_SCHEMA
    )
    with pytest.raises(Exception, match="too large"):
        top_k_search(overflow_df, overflow_df).collect()


def test_embeddings_report_matches_equivalent_sql(spark, small_data):
    report_df = reports.nearest_embeddings(spark, small_data)
    assert report_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        report_df.collect(), run_sql(small_data, NEAREST_EMBEDDINGS).fetchall()
    )
