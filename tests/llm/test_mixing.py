import math
import random
from collections import Counter, defaultdict

import pytest

from pricewright.llm import reports
from pricewright.llm.mixing import mix_sources, plan_mix
from pricewright.session import SHUFFLE_PARTITIONS, session_options
from pricewright.sources.tables import create_small_table
from tests.llm import corpus

SCHEMA = "doc_id long, source string, text string"


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped_sources
        )
        capped_targets = {
            s: max_repeats * sizes[s]
            for s in uncapped_sources
            if weights[s] * budget_per_weight > max_repeats * sizes[s]
        }
        targets |= capped_targets or {
            source: weights[source] * budget_per_weight for source in uncapped_sources
        }
        remaining_budget -= sum(capped_targets.values())
    return targets


def assert_meets_targets(plan_rows) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = {
        source: [5, 2, 1][rank % 3] for rank, source in enumerate(sorted_sources)
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_source_targets(sizes, weights, 1.5, 2).items():
        rows, sampling_rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert {row.copies for row in rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) <= 1
        assert abs(sum(row.copies * row.size for row in rows) - target) <= 1.2 * max(
            row.size for row in rows
        )


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "b", "Z", "é", "", None, "𝒜"], [20, 4, 1, 9, 3, 12, 2], k=1500
    )
    docs = [
        (i, source, "w " * int(rng.lognormvariate(3, 1)))
        for i, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "b", "a b"),
        (5, "b", None),
        (9000, "void", ""),
        (9001, "hot", "x\x0by\xa0z"),
        docs[0],
        docs[0],
    ]
    return create_small_table(spark, docs + edge_cases, SCHEMA)


def test_sources_meet_capped_targets(uneven):
    plan_df = plan_mix(uneven, **reports.MIX)
    plan_rows = plan_df.collect()
    assert len(plan_rows) == 1506 and [
        row.size for row in plan_rows if row.doc_id == 9001
    ] == [2]
    assert_meets_targets(plan_rows)
    corpus.assert_no_python_or_cross_joins(plan_df)


def test_mix_emits_planned_copies_regardless_of_partitioning(spark, uneven):
    planned_copies = Counter()
    for row in plan_mix(uneven, **reports.MIX).collect():
        planned_copies[row[:3]] += row.copies
    with session_options(spark, {SHUFFLE_PARTITIONS: "40"}):
        assert (
            Counter(
                map(tuple, mix_sources(uneven.repartition(3), **reports.MIX).collect())
            )
            == +planned_copies
        )
    assert (
        Counter(map(tuple, mix_sources(uneven, **reports.MIX, seed=1).collect()))
        != +planned_copies
    )


def test_thousands_of_sources_meet_targets_across_partitions(spark):
    rng = random.Random(3)
    docs = [
        (i, f"host{i % 3000}" if i % 50 else None, "w " * int(rng.paretovariate(1.5)))
        for i in range(4000)
    ]
    with session_options(
        spark,
        {
            SHUFFLE_PARTITIONS: "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert_meets_targets(
            plan_mix(create_small_table(spark, docs, SCHEMA), **reports.MIX).collect()
        )


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = create_small_table(
        spark, [(i, ["a", "b", None][i % 3], "one two") for i in range(30)], SCHEMA
    )
    mixed_df = mix_sources(corpus.with_clashing_columns(docs_df), {"a": 2, None: 1})
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 20, None: 10}
    corpus.assert_clashing_columns_preserved(mixed_df)


def test_handles_empty_input_and_long_texts_and_rejects_negative_weights(spark):
    assert mix_sources(create_small_table(spark, [], SCHEMA), [1]).count() == 0
    long_text_df = create_small_table(spark, [(1, "a", "word " * 300_000)], SCHEMA)
    assert plan_mix(long_text_df, [1], budget=3, max_repeats=2).select(
        "size", "copies"
    ).first() == (300_000, 2)
    with pytest.raises(ValueError):
        plan_mix(long_text_df, [-1])


def test_source_mix_report_meets_targets(spark, small_data):
    plan_rows = reports.source_mix(spark, small_data).collect()
    assert_meets_targets(plan_rows)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
