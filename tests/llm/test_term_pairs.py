import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, struct, to_json

from pricewright.llm import term_pairs
from pricewright.session import ship_package
from pricewright.sources.scratch import materialized
from pricewright.sources.tables import create_small_table
from pricewright.sources.workspace import Workspace
from tests.helpers import physical_plan


def test_more_groups_find_same_pairs_without_increasing_shuffle_size(
    spark, monkeypatch
):
    ship_package(spark)
    has_term = np.random.default_rng(3).random((600, 1000)) < 0.5
    has_term[:5] = False
    labels = has_term[:, 10] ^ has_term[:, 777]
    records = [
        (float(label), np.flatnonzero(term_mask).tolist())
        for label, term_mask in zip(labels, has_term)
    ]
    examples_df = materialized(
        create_small_table(
            spark, records, "label double, terms array<int>"
        ).repartition(3)
    )
    shuffle_sizes = []
    original_repartition = type(examples_df).repartitionById

    def measure_and_repartition(df, *args):
        shuffle_sizes[-1] += df.agg(F.sum(length(to_json(struct("*"))))).first()[0]
        return original_repartition(df, *args)

    def compute_salience(n_groups: int) -> np.ndarray:
        shuffle_sizes.append(0)
        monkeypatch.setattr(
            term_pairs, "_GROUP_OCCURRENCES", has_term.sum() // n_groups + 1
        )
        return term_pairs.compute_pair_salience(
            examples_df,
            has_term[labels].sum(axis=0),
            has_term.sum(axis=0),
            10.8,
            lambda g, _: g,
        )

    monkeypatch.setattr(type(examples_df), "repartitionById", measure_and_repartition)
    two_group_scores = compute_salience(2)
    six_group_scores = compute_salience(6)
    assert np.flatnonzero(two_group_scores).tolist() == [10, 777] and np.array_equal(
        two_group_scores, six_group_scores
    )
    assert shuffle_sizes[1] < 1.1 * shuffle_sizes[0]


@pytest.mark.parametrize(
    "n_groups, n_bands, n_tasks", [(1, 1, 1), (3, 3, 6), (9, 5, 49)]
)
def test_each_group_pair_maps_to_one_partition_and_symmetric_bands_are_not_scanned(
    spark, n_groups, n_bands, n_tasks
):
    chunks = [
        (group, offset, f"{group}/{offset}")
        for group in range(n_groups)
        for offset in (0, 7)
    ]
    with Workspace(spark, "tiles") as workspace:
        tiles_df = term_pairs._build_tiles(
            create_small_table(spark, chunks, "group int, first long, chunk string"),
            n_groups,
            workspace,
        )
        partitions = tiles_df.rdd.glom().collect()
    assert len(partitions) == n_tasks
    assert sorted(
        sorted((row.left, row.right) for row in partition)
        for partition in partitions
        if partition
    ) == [
        [(f"{i}/0", f"{j}/0"), (f"{i}/7", f"{j}/7")]
        for i, j in itertools.combinations_with_replacement(range(n_groups), 2)
    ]
    assert physical_plan(tiles_df).split("Initial Plan")[0].count("FileScan") == n_bands
