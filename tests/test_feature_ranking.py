"""Test that feature correlation and ranking stay distributed regardless of vocabulary size."""

import numpy as np
import pytest

from pricewright.operators.correlation import target_correlations
from pricewright.operators.selection import (
    rank_features_by_correlation,
    select_top_features,
    build_selection_ranking,
)
from pricewright.session import session_options
from pricewright.sources.tables import create_small_table
from tests.helpers import physical_plan

NO_COALESCE_OPTIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_categorical_target_correlations_avoid_single_partition(spark):
    categories = np.arange(900) % 300
    prices = np.random.default_rng(1).normal(size=900)
    df = create_small_table(
        spark, zip(map(str, categories), prices.tolist()), "kind string, y double"
    )
    correlations = target_correlations(df, "y", categories={"kind": "kind"})
    expected = {
        f"kind_{category}": np.corrcoef(categories == category, prices)[0, 1]
        for category in range(300)
    }
    assert "SinglePartition" not in physical_plan(correlations)
    assert {row.feature: row.r for row in correlations.collect()} == pytest.approx(
        {**expected, "y": 1.0}, abs=1e-8
    )


def test_ranks_are_consecutive_across_partitions_with_ties_and_nulls(spark):
    correlations = {
        f"f{i:03}": None if i % 7 == 0 else (i % 41 - 20) / 20 for i in range(400)
    }
    rows = [(name, 9, r) for name, r in {**correlations, "y": 1.0}.items()]
    df = create_small_table(spark, rows, "feature string, n long, r double")
    expected_order = sorted(
        (name for name in correlations if correlations[name] is not None),
        key=lambda name: (-abs(correlations[name]), name),
    )
    with session_options(spark, NO_COALESCE_OPTIONS):
        ranks = sorted(
            rank_features_by_correlation(df, "y").select("rank", "feature").collect()
        )
        ranking = build_selection_ranking(df, "y", 5).collect()
    assert ranks == list(enumerate(expected_order, 1))
    assert (
        sorted(select_top_features(df, "y", 5).select("rank", "feature").collect())
        == ranks[:5]
    )
    positions = {
        name: position
        for position, name in enumerate([*reversed(expected_order), "y"], 1)
    }
    assert {row.feature: row.position for row in ranking} == {
        **dict.fromkeys(correlations),
        **positions,
    }
    assert {row.feature for row in ranking if row.selected} == {
        *expected_order[:5],
        "y",
    }
